"""Positional DOCX forms: fields read from fixed (table, row, cell) positions.

The cell rules are a small broadcast table joined on ``doc_type``; each document row meets only
the steps of its own layout, and every lookup is a null-safe ``get`` into the decoded grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formweave.functions import strip_whitespace
from formweave.operators.joins import fits_broadcast
from formweave.schema import EQUIPMENT_PARTS, NEW, OLD


def _gated_rules(cell_rules: DataFrame) -> DataFrame:
    """Cell rules with ``gate_table``/``gate_row``: a helper step applies only when that row exists.

    The equipment parts of the old form are read only when the table holding the first part has
    that part's row (row 8, so more than 8 rows); other steps have no gate.
    """
    helper = F.col("field").isin(EQUIPMENT_PARTS)
    first_helper = Window.partitionBy("doc_type")
    rules = cell_rules.withColumn(
        "gate",
        F.min_by(F.struct("table_no", "row_no"), F.when(helper, F.col("step"))).over(first_helper),
    )
    return rules.select(
        "doc_type",
        "step",
        "field",
        "table_no",
        "row_no",
        "col_no",
        F.when(helper, F.col("gate.table_no")).alias("gate_table"),
        F.when(helper, F.col("gate.row_no")).alias("gate_row"),
    )


def extract_cells(docs: DataFrame, cell_rules: DataFrame, doc_type: str | None = None) -> DataFrame:
    """One row per document and applicable step; value is the stripped cell, null when absent.

    Each document meets the rules of its own ``doc_type`` through one equi-join, for which the rules
    are broadcast if they are few enough; with
    ``doc_type`` given, only that layout is read.
    """
    rules = _gated_rules(cell_rules)
    d = docs.select("path", "doc_type", "tables")
    if doc_type is not None:
        rules = rules.filter(F.col("doc_type") == doc_type)
        d = d.filter(F.col("doc_type") == doc_type)
    if fits_broadcast(cell_rules):
        rules = F.broadcast(rules)
    joined = d.join(rules, "doc_type", "inner")
    gate_ok = F.col("gate_row").isNull() | (F.size(F.get("tables", F.col("gate_table"))) > F.col("gate_row"))
    cell = F.get(F.get(F.get("tables", F.col("table_no")), F.col("row_no")), F.col("col_no"))
    return joined.filter(F.coalesce(gate_ok, F.lit(False))).select(
        "path", "step", "field", strip_whitespace(cell).alias("value")
    )


def extract_cells_new(docs: DataFrame, cell_rules: DataFrame) -> DataFrame:
    """The 13 field cells of every new-form DOCX."""
    return extract_cells(docs, cell_rules, NEW)


def extract_cells_old(docs: DataFrame, cell_rules: DataFrame) -> DataFrame:
    """The field cells of every old-form DOCX, with the two equipment parts when table 0 has row 8."""
    return extract_cells(docs, cell_rules, OLD)


def stop_at_first_missing(cells: DataFrame) -> DataFrame:
    """Drop, per document, the first step whose cell is absent and every later step.

    A blank ``""`` cell does not stop anything. The smallest missing step is a per-document
    minimum, so the window needs only the document's own rows.
    """
    first_missing = F.min(F.when(F.col("value").isNull(), F.col("step"))).over(Window.partitionBy("path"))
    marked = cells.withColumn("_stop", first_missing)
    kept = marked.filter(F.col("_stop").isNull() | (F.col("step") < F.col("_stop")))
    return kept.drop("_stop")


def positional_values(kept: DataFrame) -> DataFrame:
    """Field values of positional forms: the kept cells, equipment parts included as helper fields.

    The record step joins the two parts as ``part 1 + ", " + part 2`` when both survived.
    """
    return kept.select("path", "field", "value")

