"""Record assembly, dedupe, merge, reports and limits."""
from formweave.operators.records import dedupe_by_file_name, drop_failed, limit_documents, merge_results, pivot_records
from formweave.plans import jobs
from formweave.plans.extract import extract_all, extract_forms
from formweave.operators.routing import doc_type
from formweave.schema import DOCS_SCHEMA, FIELDS
from tests.conftest import data_dir

TABLE_ROW = [["Название мероприятия", None, None, "Форум"]]


def pdf_doc(path, tables=None, error=None, n_pages=1):
    return (path, path.rsplit("/", 1)[-1], "pdf", 0 if error else n_pages, None if error else "", tables, error)


def routed(spark, rows):
    d = spark.createDataFrame(rows, DOCS_SCHEMA)
    return d.withColumn("doc_type", doc_type(False)).withColumn("compat_doc_type", doc_type(True))


def test_dedupe_keeps_greatest_successful_path(spark, rules):
    header = [["Организатор", None, None, "Название мероприятия"]]
    rows = [
        pdf_doc("a/x.pdf", [header + [["Название мероприятия", None, None, "A"]]]),
        pdf_doc("b/x.pdf", [header + [["Название мероприятия", None, None, "B"]]]),
        pdf_doc("c/x.pdf", error="broken"),
        ("a/x.docx", "x.docx", "docx", None, None, [], None),
    ]
    got = {r["file_name"]: r for r in extract_forms(routed(spark, rows), rules).collect()}
    assert set(got) == {"x.pdf", "x.docx"}
    assert (got["x.pdf"]["path"], got["x.pdf"]["event_name"]) == ("b/x.pdf", "B")


def test_dedupe_of_a_hot_name_is_exact(spark):
    cols = ", ".join(["path string", "file_name string"] + [f"{f} string" for f in FIELDS])
    rows = [(f"d{i:05d}/hot.docx", "hot.docx", *[str(i)] * len(FIELDS)) for i in range(3000)]
    rows += [(f"d{i:05d}/n{i}.docx", f"n{i}.docx", *[""] * len(FIELDS)) for i in range(50)]
    df = spark.createDataFrame(rows, cols).repartition(16)
    out = {r["file_name"]: r for r in dedupe_by_file_name(df).collect()}
    assert len(out) == 51 and out["hot.docx"]["path"] == "d02999/hot.docx" and out["hot.docx"]["event_name"] == "2999"


def test_merge_right_wins(spark):
    left = spark.createDataFrame([("a", "1"), ("b", "2")], "file_name string, v string")
    right = spark.createDataFrame([("b", "3"), ("c", "4")], "file_name string, v string")
    assert sorted(tuple(r) for r in merge_results(left, right).collect()) == [("a", "1"), ("b", "3"), ("c", "4")]


def test_pivot_keeps_every_document_with_blank_fields(spark, rules):
    docs = routed(spark, [pdf_doc("p.pdf", n_pages=0), pdf_doc("q.pdf", error="bad header")])
    values = spark.createDataFrame([], "path string, field string, value string")
    got = {r["path"]: r for r in pivot_records(docs, values).collect()}
    assert got["p.pdf"]["doc_type"] == "empty_pdf" and got["q.pdf"]["error"] == "bad header"
    assert all(got[p][f] == "" for p in got for f in FIELDS)
    assert drop_failed(pivot_records(docs, values)).count() == 0


def test_limit_documents(spark):
    rows = [(f"p{i}.docx", f"p{i}.docx", "docx", None, None, [[["a"]], [["b"]], [["c"]], [["d"]]], None) for i in range(5, 0, -1)]
    rows.append(("p0.docx", "p0.docx", "docx", None, None, None, "bad"))
    d = spark.createDataFrame(rows, DOCS_SCHEMA)
    got = limit_documents(d, 3, "docx", 3).collect()
    assert [r["path"] for r in sorted(got, key=lambda r: r["path"])] == ["p0.docx", "p1.docx", "p2.docx"]
    assert {len(r["tables"]) for r in got if r["tables"] is not None} == {3}


def test_trial_run_gives_the_first_documents_of_the_whole_corpus(spark):
    decoded = jobs.load_docx_tables_job(spark, data_dir())
    wanted = limit_documents(decoded, 100, max_tables=3).select("path", "file_name", "tables", "error")
    found = jobs.limit_documents_job(spark, data_dir())
    assert sorted(found.collect(), key=lambda r: r.path) == wanted.collect()
