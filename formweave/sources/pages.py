"""Reducing decoded PDF pages to one first-page row per scanned PDF."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.schema import GRID


def page_summary(pages: DataFrame) -> DataFrame:
    """Per path: first page (text, tables), distinct page count, decode error and latest decode time.

    Both aggregates are keyed so that a path with a very large share of the page rows is spread
    over many tasks: the first-page pick and the error are combined map-side before the shuffle,
    and the page count is taken over distinct ``(path, page_no)`` keys, which collapses the
    repeated copies of a page before they are counted.
    """
    first = pages.groupBy("path").agg(
        F.min_by(F.struct("text", "tables"), "page_no").alias("first"),
        F.max("error").alias("error"),
        F.max("decoded_at").alias("decoded_at"),
    )
    counts = (
        pages.filter(F.col("page_no").isNotNull())
        .select("path", "page_no")
        .distinct()
        .groupBy("path")
        .agg(F.count("*").cast("int").alias("n_pages"))
    )
    return first.join(counts, "path", "left")


def first_pages(files: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per scanned PDF: its first page's text and tables, page count and decode error.

    ``files`` is the output of :func:`~formweave.sources.scan.scan_documents`; ``pages`` has
    ``path, page_no, text, tables, error, decoded_at``. Page rows whose file was not scanned are
    ignored, repeated copies of a page count once, and a PDF without page rows gets
    ``n_pages = 0``, text ``""`` and no tables. The file bytes are never read.
    """
    return first_pages_from_summary(files, page_summary(pages))


def first_pages_from_summary(files: DataFrame, summary: DataFrame) -> DataFrame:
    """:func:`first_pages` from an already reduced :func:`page_summary` (for instance a stored one)."""
    pdfs = files.filter(F.col("format") == "pdf").select("path", "file_name", "format")
    summary = summary.select("path", "first", "error", "n_pages")
    joined = pdfs.join(summary, "path", "left")
    has_first = F.col("first").isNotNull()
    return joined.select(
        "path",
        "file_name",
        "format",
        F.coalesce(F.col("n_pages"), F.lit(0)).alias("n_pages"),
        F.when(has_first, F.col("first.text")).otherwise(F.lit("")).alias("text"),
        F.when(has_first, F.col("first.tables")).otherwise(F.array().cast(GRID)).alias("tables"),
        F.col("error"),
    )
