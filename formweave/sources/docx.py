"""Decoding DOCX packages into ordered cell grids on the executors.

A DOCX file is a zip package whose main part holds the document body as WordprocessingML.
Only the body's top-level tables are read: each table is a list of rows (``w:tr``), each row a
list of cells (``w:tc``), and a cell's text is its paragraphs' texts joined by ``"\\n"``. The
standard library's ``zipfile`` and ``xml.etree`` are enough, so nothing outside Python is needed
on the workers.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.schema import DOCS_SCHEMA
from formweave.session import ensure_importable

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
OFFICE_DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"
DEFAULT_MAIN_PART = "word/document.xml"
#: Files, and bytes of their content, that are decoded before their tables are handed on. Decoded tables take many
#: times a file's size, so a task's memory follows these and not the number of files in an Arrow batch.
PORTION_FILES, PORTION_BYTES = 64, 1 << 20

Grid = list[list[list[str]]]
Decoded = tuple[int | None, str | None, Grid | None]


def _main_part(package: zipfile.ZipFile) -> str:
    names = set(package.namelist())
    if "_rels/.rels" in names:
        rels = ET.fromstring(package.read("_rels/.rels"))
        for rel in rels.iter(REL + "Relationship"):
            if rel.get("Type") == OFFICE_DOCUMENT:
                target = rel.get("Target", "").lstrip("/")
                target = posixpath.normpath(target)
                if target in names:
                    return target
    if DEFAULT_MAIN_PART in names:
        return DEFAULT_MAIN_PART
    raise ValueError("package has no main document part")


def _paragraph_text(paragraph: ET.Element) -> str:
    parts: list[str] = []
    for run in paragraph.iter(W + "r"):
        for node in run:
            if node.tag == W + "t":
                parts.append(node.text or "")
            elif node.tag == W + "tab":
                parts.append("\t")
            elif node.tag in (W + "br", W + "cr"):
                parts.append("\n")
    return "".join(parts)


def _body_blocks(content: bytes) -> Iterator[ET.Element]:
    """The top-level blocks of a DOCX package's body in order; raises on an unreadable package.

    The main part is parsed as a stream, and each block is released once it is read, so memory
    follows the largest block and not the whole document.
    """
    open_elements: list[ET.Element] = []
    has_body = False
    with zipfile.ZipFile(io.BytesIO(content)) as package, package.open(_main_part(package)) as part:
        for event, element in ET.iterparse(part, events=("start", "end")):
            if event == "start":
                open_elements.append(element)
                has_body = has_body or len(open_elements) == 2 and element.tag == W + "body"
                continue
            open_elements.pop()
            if len(open_elements) == 2 and open_elements[1].tag == W + "body":
                yield element
                open_elements[1].remove(element)
    if not has_body:
        raise ValueError("main document part has no body")


def docx_tables(content: bytes, by_column: bool = False) -> Grid:
    """The top-level tables of a DOCX package as rows of cell texts; raises on an unreadable package.

    Rows list their cells as stored or, ``by_column``, one text for each grid column that they cover,
    so that merged cells do not shift those behind them.
    """
    rows = _column_rows if by_column else _table_rows
    return [rows(block) for block in _body_blocks(content) if block.tag == W + "tbl"]


def docx_paragraphs(content: bytes) -> str:
    """The texts of a DOCX package's paragraphs outside tables, one per line; raises on an unreadable package."""
    return "\n".join(_paragraph_text(block) for block in _body_blocks(content) if block.tag == W + "p")


def _cell_text(cell: ET.Element) -> str:
    return "\n".join(_paragraph_text(p) for p in cell.findall(W + "p"))


def _table_rows(table: ET.Element) -> list[list[str]]:
    return [[_cell_text(cell) for cell in row.findall(W + "tc")] for row in table.findall(W + "tr")]


def _count(element: ET.Element, property_path: str, least: int) -> int:
    """A number among the properties of a row or cell; ``least`` if it is absent, lower or not a number."""
    found = element.find(property_path)
    text = "" if found is None else found.get(W + "val", "")
    return max(int(text), least) if text.isdecimal() else least


def _column_rows(table: ET.Element) -> list[list[str]]:
    """Rows with a text for each grid column they cover.

    A cell that continues a vertical merge has the text of the cell where the merge starts. One
    without such a cell above it at the same column stands for itself.
    """
    rows: list[list[str]] = []
    merges: dict[int, str] = {}  # texts of the merges open in the row above, by grid column
    for row in table.findall(W + "tr"):
        texts: list[str] = []
        column = _count(row, f"{W}trPr/{W}gridBefore", 0)
        above, merges = merges, {}
        for cell in row.findall(W + "tc"):
            text, merge = _cell_text(cell), cell.find(f"{W}tcPr/{W}vMerge")
            if merge is not None:
                if merge.get(W + "val", "continue") == "continue":
                    text = above.get(column, text)
                merges[column] = text
            span = _count(cell, f"{W}tcPr/{W}gridSpan", 1)
            texts += [text] * span
            column += span
        rows.append(texts)
    return rows


def docx_decoder(content: bytes) -> Decoded:
    """Decoder for :func:`decode_documents`: DOCX files have tables only, no page count or text."""
    return None, None, docx_tables(content)


def docx_grid_decoder(content: bytes) -> Decoded:
    """Like :func:`docx_decoder`, with the texts of each row by grid column."""
    return None, None, docx_tables(content, by_column=True)


def docx_text_decoder(content: bytes) -> Decoded:
    """Decoder that reads a DOCX file like a page of text, without its tables."""
    return 1, docx_paragraphs(content), []


_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("file_name", pa.string()),
        ("format", pa.string()),
        ("n_pages", pa.int32()),
        ("text", pa.string()),
        ("tables", pa.list_(pa.list_(pa.list_(pa.string())))),
        ("error", pa.string()),
    ]
)


def _message(exc: BaseException) -> str:
    text = str(exc).strip()
    return f"{type(exc).__name__}: {text}" if text else type(exc).__name__


def _portions(batch: pa.RecordBatch) -> Iterator[Iterator[dict]]:
    """The rows of a batch in runs of at most ``PORTION_FILES`` files and about ``PORTION_BYTES`` of content.

    Rows become Python objects one by one as a run is read.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column("content")), 0).to_pylist()
    start = held = 0
    for at, size in enumerate(sizes):
        if at > start and (at - start == PORTION_FILES or held + size > PORTION_BYTES):
            yield _rows(batch, start, at)
            start, held = at, 0
        held += size
    if sizes:
        yield _rows(batch, start, len(sizes))


def _rows(batch: pa.RecordBatch, start: int, end: int) -> Iterator[dict]:
    return ({name: batch.column(name)[at].as_py() for name in batch.schema.names} for at in range(start, end))


def _decoded_row(row: dict, decoders: dict[str, Callable[[bytes], Decoded]]) -> dict:
    """The ``docs`` row of one file; every failure becomes its error."""
    out = {name: row[name] for name in ("path", "file_name", "format")}
    try:
        n_pages, text, tables = decoders[row["format"]](row["content"] or b"")
    except Exception as exc:
        return out | {"error": _message(exc)}
    return out | {"n_pages": n_pages, "text": text, "tables": tables}


def decoding(
    decoders: dict[str, Callable[[bytes], Decoded]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From batches of files to batches of ``docs`` rows, handed on portion by portion."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _portions(batch):
                yield pa.RecordBatch.from_pylist([_decoded_row(row, decoders) for row in rows], schema=_ARROW_SCHEMA)

    return decode


def spread_for_decoding(files: DataFrame) -> DataFrame:
    """Spread the files over every core by a hash of ``path`` when the scan yields fewer tasks.

    Decoding is CPU-bound and runs in the tasks that read the files. A large corpus is read in
    many splits and is decoded where it is read; a small one stored in few row groups would be
    decoded by one or two tasks, so it is first redistributed (hash partitioning on ``path`` is
    deterministic, so a retried task gets the same files).
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= cores:
        return files
    return files.repartition(cores, "path")


def decode_documents(
    files: DataFrame, decoders: dict[str, Callable[[bytes], Decoded]], spread: bool = True
) -> DataFrame:
    """Run a caller-supplied ``bytes -> (n_pages, text, tables)`` decoder per format over the corpus.

    ``files`` needs ``path``, ``file_name``, ``format`` and ``content``. Decoding runs in Arrow
    batches on the executors; an exception, or a format without a decoder, becomes that row's
    ``error`` (with ``tables`` null) and the job goes on. The bytes of formats without a decoder
    are not read. Output has the ``docs`` columns.
    Filters on ``files`` should be applied before this step: they do not move through it.
    With ``spread``, a corpus read in fewer tasks than cores is redistributed first
    (:func:`spread_for_decoding`).
    """
    known = F.coalesce(F.col("format").isin(list(decoders)), F.lit(False))
    message = F.concat(F.lit("no decoder for format "), F.coalesce("format", F.lit("None")))
    given = {"path": F.col("path"), "file_name": F.col("file_name"), "format": F.col("format"), "error": message}
    others = files.filter(~known).select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DOCS_SCHEMA]
    )
    return _decoded(files.filter(known), decoders, spread).unionByName(others)


def _decoded(files: DataFrame, decoders: dict[str, Callable[[bytes], Decoded]], spread: bool = True) -> DataFrame:
    """Decode files that all have a format with a decoder."""
    ensure_importable(files.sparkSession)
    inputs = files.select("path", "file_name", "format", "content")
    if spread:
        inputs = spread_for_decoding(inputs)
    return inputs.mapInArrow(decoding(dict(decoders)), DOCS_SCHEMA)


def decode_docx(files: DataFrame, decoder: Callable[[bytes], Decoded] = docx_decoder) -> DataFrame:
    """Decode the DOCX rows of a scanned corpus into cell grids (lazily, without storing)."""
    docx = files.filter(F.col("format") == "docx")
    return _decoded(docx, {"docx": decoder})


def load_docx_tables(files: DataFrame, location: str) -> DataFrame:
    """Decode every scanned DOCX file once, store the grids as Parquet at ``location``, and read them back.

    Storing the decoded table cuts the lineage back to the raw bytes, so later branches and
    reruns read compact cell grids instead of decoding the packages again.
    """
    decode_docx(files).write.mode("errorifexists").parquet(location)
    return files.sparkSession.read.schema(DOCS_SCHEMA).parquet(location)
