"""Label/value tables on PDF first pages: row extraction, keyword matching and conflict resolution.

Every operator keys its work by ``path`` first. Callers that run several of them in a row
repartition the documents by ``path`` once; explode and broadcast joins keep that partitioning,
so the per-row and per-document aggregates below need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formweave.functions import normalize_whitespace
from formweave.operators.joins import keyword_hits
from formweave.schema import SECTION_SKIP_KEYWORDS

SLOT = T.ArrayType(T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("value", T.StringType())]))


def table_rows(docs: DataFrame) -> DataFrame:
    """Every table row of every document: ``path, table_no, row_no, cells`` (0-based positions)."""
    tables = docs.filter(F.col("tables").isNotNull()).select(
        "path", F.posexplode("tables").alias("table_no", "table")
    )
    return tables.select("path", "table_no", F.posexplode("table").alias("row_no", "cells"))


def label_value_rows(docs: DataFrame) -> DataFrame:
    """Rows with at least 4 cells become cleaned ``label1, label2, value`` triples; blank values are dropped.

    A null cell reads as ``""``. Cell 2 and cells after 3 are ignored.
    """
    rows = table_rows(docs).filter(F.size("cells") >= 4)
    pairs = rows.select(
        "path",
        "table_no",
        "row_no",
        normalize_whitespace(F.get("cells", 0)).alias("label1"),
        normalize_whitespace(F.get("cells", 1)).alias("label2"),
        normalize_whitespace(F.get("cells", 3)).alias("value"),
    )
    return pairs.filter(F.col("value") != "")


def match_labels(pairs: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """For each row, the ascending distinct ranks of every field whose keyword is in either label.

    The substring test is :func:`~formweave.operators.joins.keyword_hits`: a broadcast nested-loop
    join for a keyword table of checked size, an exact equi-join beyond it. Rows matching nothing
    are absent.
    """
    kw = keyword_rules.select("field_rank", "keyword")
    matched = keyword_hits(pairs, ["label1", "label2"], kw)
    return matched.groupBy("path", "table_no", "row_no", "value").agg(
        F.array_sort(F.collect_set("field_rank")).alias("ranks")
    ).select("path", "table_no", "row_no", "value", "ranks")


def _fold_rows(rows: F.Column) -> F.Column:
    """Fold ``(table_no, row_no, ranks, value)`` rows, sorted by position, into filled ``(rank, value)`` slots."""

    def step(acc, r):
        filled = F.transform(acc, lambda s: s["rank"])
        free = F.filter(r["ranks"], lambda k: ~F.array_contains(filled, k))
        target = F.when(r["table_no"] == 0, F.get(r["ranks"], 0)).otherwise(F.get(free, 0))
        kept = F.filter(acc, lambda s: s["rank"] != target)
        new_slot = F.array(F.struct(target.cast("int").alias("rank"), r["value"].alias("value")))
        return F.when(target.isNull(), acc).otherwise(F.concat(kept, new_slot))

    return F.aggregate(rows, F.array().cast(SLOT), step)


def fill_from_later_tables(matches: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Resolve matched rows to fields: last wins in table 0, later tables only fill empty fields.

    Rows are taken in ``(table_no, row_no)`` order. A table-0 row overwrites the field of its
    lowest rank; a row of a later table fills its lowest-ranked field that is still empty, so it
    can fall through to its second match. The fold is per document over that document's rows.
    """
    per_doc = matches.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("table_no", "row_no", "ranks", "value"))).alias("rows")
    )
    slots = per_doc.select("path", F.explode(_fold_rows(F.col("rows"))).alias("slot"))
    names = keyword_rules.select("field", "field_rank").distinct()
    out = slots.join(names, F.col("slot.rank") == F.col("field_rank"), "inner")
    return out.select("path", "field", F.col("slot.value").alias("value"))


def match_labels_by_section(docs: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Read tables 0, 2 and 4 each against the fields of its own section; the last matching row wins.

    The single label is raw cell 0 unless it is null or ``""``, else cell 1, cleaned after the
    choice. A row goes to its lowest-ranked section field with a keyword in the label.
    """
    kw = keyword_rules.filter(~F.col("keyword").isin(SECTION_SKIP_KEYWORDS)).select(
        "field", "field_rank", "keyword", "section_no"
    )
    rows = table_rows(docs).filter(F.size("cells") >= 4)
    c0 = F.get("cells", 0)
    label = normalize_whitespace(F.when(c0.isNull() | (c0 == ""), F.get("cells", 1)).otherwise(c0))
    pairs = rows.select(
        "path", "table_no", "row_no", label.alias("label"), normalize_whitespace(F.get("cells", 3)).alias("value")
    ).filter((F.col("value") != "") & (F.col("label") != ""))
    matched = keyword_hits(pairs, ["label"], kw).filter(F.col("table_no") == F.col("section_no"))
    per_row = matched.groupBy("path", "table_no", "row_no", "value").agg(
        F.min_by("field", "field_rank").alias("field")
    )
    return per_row.groupBy("path", "field").agg(
        F.max_by("value", F.struct("table_no", "row_no")).alias("value")
    )
