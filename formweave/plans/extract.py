"""The extraction job: scanned files and decoded pages in, one 13-field record per file name out.

Plan outline (one job, written once and read back):

1. ``scan_documents`` filters the file table by suffix; the filter reaches the Parquet scan.
2. DOCX bytes are decoded on the executors; PDF pages are reduced to first pages with
   map-side combined aggregates. Both become ``docs`` rows, routed per row, and are stored
   partitioned by layout tag so each branch reads only its own documents and columns.
3. Each branch explodes its documents into small rows (cells, label rows, lines, items),
   repartitions them once by ``path``, and resolves them with broadcast rule joins, windows and
   aggregates that all reuse that partitioning.
4. All branch values are pivoted into records in one ``groupBy(path)``; failures are dropped
   and one record per file name is kept with a map-side combined ``max_by``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.operators import lines as L
from formweave.operators import positional as P
from formweave.operators import tables as T
from formweave.operators.records import dedupe_by_file_name, drop_failed, pivot_records
from formweave.operators.routing import doc_type, standalone_type
from formweave.schema import FIELDS, NEW, NUMBERED, OLD, PDF_TABLE, PDF_TEXT
from formweave.sources.docx import decode_docx
from formweave.sources.pages import first_pages, first_pages_from_summary
from formweave.sources.scan import scan_documents


@dataclass
class Rules:
    """The three rule tables that define a form."""

    keyword_rules: DataFrame
    cell_rules: DataFrame
    item_rules: DataFrame


def build_docs(files: DataFrame, pages: DataFrame | None, summary: DataFrame | None = None) -> DataFrame:
    """All scanned documents as ``docs`` rows: decoded DOCX grids and PDF first pages.

    PDF first pages come from the decoded ``pages``, or from an already reduced page ``summary``
    (see :func:`~formweave.sources.pages.page_summary`) when one is given.
    """
    scanned = scan_documents(files)
    docx = decode_docx(scanned)
    pdfs = scanned.select("path", "file_name", "format")
    pdf = first_pages(pdfs, pages) if summary is None else first_pages_from_summary(pdfs, summary)
    return docx.unionByName(pdf)


def store_docs(files: DataFrame, pages: DataFrame | None, location: str, summary: DataFrame | None = None) -> DataFrame:
    """Build, route and store the documents once; returns the stored table.

    See :func:`store_routed`. Storing runs the decoding exactly once and cuts the lineage back to the raw bytes.
    """
    return store_routed(build_docs(files, pages, summary), location)


def store_routed(docs: DataFrame, location: str) -> DataFrame:
    """Store ``docs`` partitioned by the layout tags of the default, compat and standalone extraction.

    A branch's filter on any tag prunes to its own folders. Documents are dealt by layout before they are
    written, so the number of files follows the size of the data; large layouts are split again.
    """
    tags = {"doc_type": doc_type(False), "compat_doc_type": doc_type(True), "standalone_doc_type": standalone_type()}
    # Each tag is computed from the document alone, so none may replace another's input.
    routed = docs.select("*", *[tag.alias(name) for name, tag in tags.items()])
    routed.hint("rebalance", *tags).write.mode("errorifexists").partitionBy(*tags).parquet(location)
    return docs.sparkSession.read.schema(routed.schema).parquet(location)


def with_mode(docs: DataFrame, compat: bool) -> DataFrame:
    """Stored docs with ``doc_type`` set to the tag of the chosen mode."""
    if compat:
        return docs.withColumn("doc_type", F.col("compat_doc_type"))
    return docs


def positional_branch(docs: DataFrame, cell_rules: DataFrame) -> DataFrame:
    """Values of new and old DOCX forms (cells, first-missing rule, combined equipment)."""
    positional = docs.filter(F.col("doc_type").isin(NEW, OLD))
    kept = P.stop_at_first_missing(P.extract_cells(positional, cell_rules).repartition("path"))
    return P.positional_values(kept)


def table_branch(docs: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Values of table-style PDFs (label rows, keyword ranks, table-order fold)."""
    pdf = docs.filter(F.col("doc_type") == PDF_TABLE).select("path", "tables")
    pairs = T.label_value_rows(pdf).repartition("path")
    return T.fill_from_later_tables(T.match_labels(pairs, keyword_rules), keyword_rules)


def text_lines(docs: DataFrame, tag: str) -> DataFrame:
    """Lines of the first pages of documents tagged ``tag``, partitioned by ``path``."""
    pdf = docs.filter(F.col("doc_type") == tag).select("path", "text")
    return L.split_lines(pdf).repartition("path")


def text_branch(docs: DataFrame, keyword_rules: DataFrame, compat: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Values of free-text PDFs and, in compat mode, the documents the legacy extractor failed on."""
    tagged = L.tag_lines_by_prefix(text_lines(docs, PDF_TEXT), keyword_rules, compat)
    blocks = L.assemble_blocks(L.carry_field_forward(tagged), keep_empty_head=compat)
    values = L.last_value_wins(blocks)
    failed = tagged.filter(F.col("bad")).select("path").distinct() if compat else None
    return values, failed


def numbered_branch(docs: DataFrame, item_rules: DataFrame, compat: bool = False) -> DataFrame:
    """Values of numbered-item PDFs, helper fields included."""
    items = L.numbered_items(text_lines(docs, NUMBERED))
    mapped = L.map_item_codes(items, item_rules)
    return L.numbered_values(mapped, combine=() if compat else ("equipment",))


def branch_values(docs: DataFrame, rules: Rules, compat: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Resolved ``path, field, value`` rows of every branch, and the failed documents."""
    text_values, failed = text_branch(docs, rules.keyword_rules, compat)
    values = (
        positional_branch(docs, rules.cell_rules)
        .unionByName(table_branch(docs, rules.keyword_rules))
        .unionByName(text_values)
        .unionByName(numbered_branch(docs, rules.item_rules, compat))
    )
    return values, failed


def extract_all(docs: DataFrame, rules: Rules, compat: bool = False) -> DataFrame:
    """One record per document, every layout included (before failures are dropped)."""
    docs = with_mode(docs, compat)
    values, failed = branch_values(docs, rules, compat)
    return pivot_records(docs, values, failed)


def extract_forms(docs: DataFrame, rules: Rules, compat: bool = False, dedupe: bool = True) -> DataFrame:
    """The record table: failures dropped and, by default, one record per file name (greatest path)."""
    records = drop_failed(extract_all(docs, rules, compat))
    if dedupe:
        records = dedupe_by_file_name(records)
    return records.select("file_name", "path", "format", "doc_type", *FIELDS)
