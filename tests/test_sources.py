"""Scanning, DOCX decoding, first pages and table sinks."""

import datetime
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formweave.session import new_run_dir
from formweave.sources.docx import PORTION_BYTES, PORTION_FILES, decode_documents, decoding, docx_decoder, docx_tables, load_docx_tables
from formweave.sources.pages import first_pages
from formweave.sources.scan import scan_documents, scan_folder
from formweave.sources.sinks import json_lines, read_json_lines, read_output, write_json, write_table

from tests.docx_builder import docx_bytes

TS = datetime.datetime(2025, 1, 2, 3, 4, 5)
FILES_SCHEMA = "path string, length bigint, modified_at timestamp, content binary"

# Made-up form content for the tests.
GRID = [
    [["Название мероприятия", "  Форум  "], ["Организатор", "ИТ\nкафедра"]],
    [["Формат", ""]],
    [["a", "b", "c"]],
]


def files_df(spark, items):
    return spark.createDataFrame([(p, len(c), TS, c) for p, c in items], FILES_SCHEMA)


def test_docx_tables_reads_cells_in_order():
    data = docx_bytes(GRID, paragraphs=["Просим согласовать."])
    assert docx_tables(data) == GRID


@pytest.mark.parametrize(("size", "most"), [(10, PORTION_FILES), (PORTION_BYTES // 2, 2), (PORTION_BYTES * 2, 1)])
def test_decoded_files_are_handed_on_before_the_batch_is_through(size, most):
    read = []
    decode = decoding({"docx": lambda content: (None, read.append(len(content)), [])})
    names = [f"{i}.docx" for i in range(PORTION_FILES + 5)]
    columns = [names, names, ["docx"] * len(names), [b"x" * size] * len(names)]
    found = decode(iter([pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["path", "file_name", "format", "content"])]))
    first = next(found)
    assert first.num_rows == len(read) == most
    assert [p for part in [first, *found] for p in part.column("path").to_pylist()] == names


def test_scan_keeps_only_exact_suffixes(spark):
    names = ["a/x.pdf", "a/B.PDF", "c.doc", "sub/d.docx", "_архив/~$e.docx", "f.Pdf", "g.docx.txt", "h.pdf"]
    got = scan_documents(files_df(spark, [(n, b"") for n in names])).select("path", "file_name", "format").collect()
    assert sorted(tuple(r) for r in got) == sorted(
        [("a/x.pdf", "x.pdf", "pdf"), ("sub/d.docx", "d.docx", "docx"), ("_архив/~$e.docx", "~$e.docx", "docx"), ("h.pdf", "h.pdf", "pdf")]
    )


def test_scan_filter_reaches_parquet(spark):
    from tests.conftest import data_dir

    df = scan_documents(spark.read.parquet(os.path.join(data_dir(), "form_files.parquet"))).select("path", "format")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(path,.docx)" in plan and "content" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_decode_keeps_failures_as_rows(spark):
    items = [
        ("ok.docx", docx_bytes(GRID)),
        ("empty.docx", b""),
        ("not-zip.docx", b"%PDF-1.5 not a package"),
        ("no-main.docx", docx_bytes([], main_part=False)),
        ("x.pdf", b"%PDF"),
    ]
    scanned = scan_documents(files_df(spark, items))
    rows = {r["path"]: r for r in decode_documents(scanned, {"docx": docx_decoder}).collect()}
    assert rows["ok.docx"]["tables"] == GRID and rows["ok.docx"]["error"] is None
    for bad in ("empty.docx", "not-zip.docx", "no-main.docx", "x.pdf"):
        assert rows[bad]["tables"] is None and rows[bad]["error"]
    assert rows["x.pdf"]["error"] == "no decoder for format pdf"


def test_load_docx_tables_stores_once(spark):
    scanned = scan_documents(files_df(spark, [("ok.docx", docx_bytes(GRID)), ("bad.docx", b"PK")]))
    location = new_run_dir(spark, "test_docx")
    docs = load_docx_tables(scanned, location)
    assert docs.count() == 2
    assert "mapinarrow" not in docs._jdf.queryExecution().executedPlan().toString().lower()


def test_first_pages(spark):
    scanned = scan_documents(files_df(spark, [("a.pdf", b""), ("b.pdf", b""), ("c.pdf", b""), ("d.pdf", b"")]))
    pages = spark.createDataFrame(
        [
            ("a.pdf", 1, "второй", None, None, TS),
            ("a.pdf", 0, "первый", [[["x"]]], None, TS),
            ("a.pdf", 0, "первый", [[["x"]]], None, TS),
            ("b.pdf", None, None, None, "bad header", TS),
            ("c.pdf", 0, None, None, None, TS),
            ("zz.pdf", 0, "чужой", None, None, TS),
        ],
        "path string, page_no int, text string, tables array<array<array<string>>>, error string, decoded_at timestamp",
    )
    got = {r["path"]: r for r in first_pages(scanned, pages).collect()}
    assert set(got) == {"a.pdf", "b.pdf", "c.pdf", "d.pdf"}
    assert (got["a.pdf"]["n_pages"], got["a.pdf"]["text"], got["a.pdf"]["tables"]) == (2, "первый", [[["x"]]])
    assert (got["b.pdf"]["n_pages"], got["b.pdf"]["error"], got["b.pdf"]["text"]) == (0, "bad header", "")
    assert (got["c.pdf"]["n_pages"], got["c.pdf"]["text"], got["c.pdf"]["tables"]) == (1, None, None)
    assert (got["d.pdf"]["n_pages"], got["d.pdf"]["text"], got["d.pdf"]["tables"]) == (0, "", [])


def test_scan_folder(spark, tmp_path):
    root = tmp_path / "inputs"
    (root / "2025 год" / "05 май").mkdir(parents=True)
    (root / "2025 год" / "05 май" / "а б.pdf").write_bytes(b"%PDF")
    (root / "2025 год" / "x.docx").write_bytes(docx_bytes(GRID))
    (root / "2025 год" / "y.PDF").write_bytes(b"%PDF")
    got = sorted((r["path"], r["format"]) for r in scan_folder(spark, str(root)).collect())
    assert got == [("2025 год/05 май/а б.pdf", "pdf"), ("2025 год/x.docx", "docx")]
    assert scan_folder(spark, str(tmp_path / "missing")).count() == 0
    content = {r["file_name"]: bytes(r["content"]) for r in scan_folder(spark, f"file://{root}").collect()}
    assert content == {"а б.pdf": b"%PDF", "x.docx": (root / "2025 год" / "x.docx").read_bytes()}


def test_folder_files_are_complete(spark, tmp_path):
    from formweave.sources.scan import folder_files

    names = ["a.pdf", "_a.pdf", ".a.docx", "~$a.docx", "_old/b.pdf", ".x/~y/c 100%.docx", "d.PDF", "e.txt", "_empty/f/no"]
    for i, name in enumerate(names):
        file = tmp_path / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(b"x" * i)
        os.utime(file, (1_700_000_000 + i + 0.75,) * 2)
    for root in (str(tmp_path), f"file:{tmp_path}/", f"file://{tmp_path}"):
        found = folder_files(spark, root).selectExpr("path", "file_name", "length", "unix_micros(modified_at)").collect()
        want = [(n, n.split("/")[-1], i, (1_700_000_000 + i) * 1_000_000) for i, n in enumerate(names[:6])]
        assert sorted(map(tuple, found)) == sorted(want)
    assert folder_files(spark, str(tmp_path / "missing")).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_write_table_is_lossless_and_replaces(spark, fmt):
    rows = [("a", " lead", "x\ny", ""), ("b", None, "trail ", None), ("c", "\\N", "\\\\", 'say "hi"')]
    df = spark.createDataFrame(rows, "k string, a string, b string, c string")
    location = new_run_dir(spark, "test_table")
    write_table(df.limit(1), location, fmt)
    write_table(df, location, fmt)
    back = read_output(spark, location, fmt)
    assert sorted(tuple(r) for r in back.select("k", "a", "b", "c").collect()) == sorted(rows)
    plain = spark.read.option("header", "true").option("multiLine", "true").format(fmt).load(location)
    assert plain.count() == len(rows) and plain.columns == df.columns


@pytest.mark.parametrize("moves", range(2))
def test_interrupted_replacement_leaves_one_whole_table(spark, monkeypatch, moves):
    from formweave.sources import sinks

    location = new_run_dir(spark, "test_interrupted")
    write_table(spark.range(5).repartition(7), location)
    move, done = sinks._move, []

    def failing(*args):
        if len(done) == moves:
            raise IOError("the job died here")
        done.append(args)
        move(*args)

    monkeypatch.setattr(sinks, "_move", failing)
    with pytest.raises(IOError):
        write_table(spark.range(10, 17).repartition(7), location)
    monkeypatch.undo()
    kept = range(10, 17) if moves else range(5)
    assert sorted(r.id for r in read_output(spark, location).collect()) == list(kept)
    write_table(spark.range(3), location)
    assert spark.read.parquet(location).count() == read_output(spark, location).count() == 3


def test_a_replacement_needs_two_moves(spark, monkeypatch):
    from formweave.sources import sinks

    location = new_run_dir(spark, "test_moves")
    write_table(spark.range(50), location)
    move, moves = sinks._move, []
    monkeypatch.setattr(sinks, "_move", lambda *args: (moves.append(args), move(*args)))
    write_table(spark.range(50).repartition(9), location)
    assert len(moves) == 2


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_no_rows_leave_nothing(spark, fmt):
    location = new_run_dir(spark, "test_nothing")
    df = spark.createDataFrame([("a",)], "k string")
    write_table(df, location, fmt)
    assert write_table(df.filter("false"), location, fmt) is None
    assert read_output(spark, location, fmt) is None


def test_main_part_above_64_megabytes_is_read():
    from formweave.sources.docx import docx_tables

    assert docx_tables(docx_bytes([[["a" * 70_000_000, "b"]]]))[0][0][1] == "b"


def test_empty_policies(spark):
    df = spark.createDataFrame([("a",)], "k string")
    location = new_run_dir(spark, "test_empty")
    write_table(df, location)
    assert write_table(df.filter("false"), location, on_empty="main") is None
    assert read_output(spark, location) is None
    write_table(df.filter("false"), location, on_empty="standalone")
    back = read_output(spark, location)
    assert back.count() == 0 and back.columns == ["k"]


def test_write_json(spark):
    from formweave.schema import FIELDS

    rec = {f: "" for f in FIELDS} | {"event_name": 'Форум "А"\\', "schedule": "10:00\tсбор\n"}
    df = spark.createDataFrame([("x.pdf", *[rec[f] for f in FIELDS])], ", ".join(["file_name string"] + [f"{f} string" for f in FIELDS]))
    location = new_run_dir(spark, "test_json")
    write_json(df, location)
    line = read_json_lines(spark, location).first()
    import json

    from formweave.sources.sinks import dumps_record

    assert line["file_name"] == "x.pdf"
    assert line["line"] == dumps_record("x.pdf", rec)
    assert list(json.loads(line["line"])["x.pdf"])[0] == "Event name"
    write_json(df.filter(F.lit(False)), location)
    assert read_json_lines(spark, location) is None
    assert json_lines(df).count() == 1


def test_staging_removal_refuses_foreign_paths(spark, tmp_path):
    from formweave.session import new_run_dir, remove_run_dir

    foreign = tmp_path / "kept"
    foreign.mkdir()
    with pytest.raises(ValueError):
        remove_run_dir(spark, str(foreign))
    assert foreign.exists()
    own = new_run_dir(spark, "test_staging")
    spark.createDataFrame([(1,)], "x int").write.parquet(own)
    remove_run_dir(spark, own)
    assert not os.path.exists(own.replace("file:", ""))
