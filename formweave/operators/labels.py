"""Labels of table rows that no keyword recognises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.functions import normalize_whitespace
from formweave.operators.joins import exact_keyword_hits


def row_labels(docs: DataFrame) -> DataFrame:
    """``path, label`` of every table row with two or more cells: its first cell with a letter, cleaned."""
    rows = docs.filter(F.col("error").isNull()).select("path", F.explode(F.flatten("tables")).alias("row"))
    lettered = F.filter("row", lambda cell: F.coalesce(cell.rlike(r"\p{L}"), F.lit(False)))
    rows = rows.filter(F.size("row") >= 2).select("path", lettered.alias("cells")).filter(F.size("cells") > 0)
    return rows.select("path", normalize_whitespace(F.get("cells", 0)).alias("label"))


def unknown_labels(docs: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Labels that contain no keyword: ``label, documents, table_rows, example_path``.

    Labels are counted first, so each different one is compared with the keywords once, and that by
    an equality join of its substrings, for keyword tables of any size.
    """
    by_document = row_labels(docs).groupBy("label", "path").agg(F.count("*").alias("rows"))
    labels = by_document.groupBy("label").agg(
        F.count("*").alias("documents"), F.sum("rows").alias("table_rows"), F.min("path").alias("example_path")
    )
    known = exact_keyword_hits(labels.select("label"), ["label"], keyword_rules.select("keyword").distinct())
    return labels.join(known.select("label"), "label", "left_anti")
