"""Turning resolved field values into records: pivot, failure filter, dedupe, merge and limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formweave.functions import annotate_event_format, annotate_responsible, combine_equipment
from formweave.schema import (
    EQUIPMENT_PARTS,
    ERROR,
    EXTRA_FIELD,
    FAILED_TYPES,
    FIELDS,
    NUMBERED,
    NUMBERED_FORM_DEPARTMENT,
    OLD,
    PHONE_FIELD,
    RECORD_COLUMNS,
)

HELPERS = [PHONE_FIELD, EXTRA_FIELD, *EQUIPMENT_PARTS]
# Marks, in the values relation, a document whose extraction failed as a whole.
FAILED_MARK = "__failed__"


def pivot_records(docs: DataFrame, values: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """One record per document with all 13 fields, filled from resolved ``values``.

    ``docs`` has ``path, file_name, format, doc_type, error``; ``values`` has ``path, field,
    value`` with at most one value per document and field. Fields no branch filled are ``""``.
    Numbered forms get the fixed organiser and the phone and extra-requirement suffixes; old DOCX
    forms get their equipment from the two equipment parts.
    ``failed`` lists documents whose extraction failed as a whole; they become ``error`` records.

    The document keys and the values are unioned and grouped once by ``path``, which keeps
    every document (also those without values) without a join back to ``docs``.
    """
    keys = docs.select(
        "path", "file_name", "format", "doc_type", "error", F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("string").alias("value"),
    )
    parts = [values.select("path", "field", "value")]
    if failed is not None:
        parts.append(failed.select("path", F.lit(FAILED_MARK).alias("field"), F.lit(None).cast("string").alias("value")))
    vals = parts[0]
    for p in parts[1:]:
        vals = vals.unionByName(p)
    vals = vals.select(
        "path", *[F.lit(None).cast("string").alias(c) for c in ("file_name", "format", "doc_type", "error")], "field", "value"
    )
    wanted = FIELDS + HELPERS
    grouped = keys.unionByName(vals).groupBy("path").agg(
        F.max("file_name").alias("file_name"),
        F.max("format").alias("format"),
        F.max("doc_type").alias("doc_type"),
        F.max("error").alias("error"),
        F.max(F.col("field") == FAILED_MARK).alias("_failed"),
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in wanted],
    )
    grouped = grouped.filter(F.col("doc_type").isNotNull())
    failed_doc = F.coalesce(F.col("_failed"), F.lit(False))
    numbered = F.col("doc_type") == NUMBERED
    old = F.col("doc_type") == OLD

    def field(f: str) -> Column:
        value = F.col(f)
        if f == "equipment":
            value = F.when(old, combine_equipment(*EQUIPMENT_PARTS)).otherwise(value)
        elif f == "department":
            value = F.when(numbered, F.coalesce(value, F.lit(NUMBERED_FORM_DEPARTMENT))).otherwise(value)
        elif f == "responsible":
            value = F.when(numbered, annotate_responsible(value, PHONE_FIELD)).otherwise(value)
        elif f == "event_format":
            value = F.when(numbered, annotate_event_format(value, EXTRA_FIELD)).otherwise(value)
        return F.when(failed_doc, F.lit("")).otherwise(F.coalesce(value, F.lit(""))).alias(f)

    return grouped.select(
        "path",
        "file_name",
        "format",
        F.when(failed_doc, F.lit(ERROR)).otherwise(F.col("doc_type")).alias("doc_type"),
        "error",
        *[field(f) for f in FIELDS],
    )


def drop_failed(records: DataFrame) -> DataFrame:
    """Remove records of decode failures and empty PDFs; all-blank records stay."""
    return records.filter(~F.col("doc_type").isin(FAILED_TYPES))


def dedupe_by_file_name(records: DataFrame) -> DataFrame:
    """One record per base file name: the one with the greatest path (binary order).

    ``max_by`` is combined map-side, so a file name shared by a large part of the corpus is
    reduced in every task before the shuffle instead of being gathered in one task.
    """
    cols = records.columns
    best = records.groupBy("file_name").agg(F.max_by(F.struct(*cols), "path").alias("r"))
    return best.select(*[F.col("r." + c).alias(c) for c in cols])


def merge_results(left: DataFrame, right: DataFrame, key: str = "file_name") -> DataFrame:
    """Keyed union of two record sets in which ``right`` wins on a shared key."""
    cols = left.columns
    both = left.select(*cols, F.lit(0).alias("_side")).unionByName(right.select(*cols, F.lit(1).alias("_side")))
    best = both.groupBy(key).agg(F.max_by(F.struct(*cols), "_side").alias("r"))
    return best.select(*[F.col("r." + c).alias(c) for c in cols])


def limit_documents(docs: DataFrame, n: int, format: str | None = None, max_tables: int | None = None) -> DataFrame:
    """The first ``n`` documents by path (optionally of one format), with at most ``max_tables`` tables.

    This is a top-n: each task keeps its own ``n`` smallest paths and only those are merged.
    """
    d = docs if format is None else docs.filter(F.col("format") == format)
    d = d.orderBy("path").limit(n)
    if max_tables is not None:
        d = d.withColumn("tables", F.slice("tables", 1, max_tables))
    return d


def record_columns(records: DataFrame) -> DataFrame:
    """The record columns in their standard order."""
    return records.select(*RECORD_COLUMNS)
