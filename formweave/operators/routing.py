"""Layout detection: which extraction branch each document takes.

All tests are per-row column expressions on the ``docs`` columns, so routing adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formweave.functions import WS
from formweave.schema import (
    EMPTY_PDF,
    ERROR,
    KNOWN_HEADERS,
    NEW,
    NEW_FORM_MARKER,
    NUMBERED,
    OLD,
    PDF_TABLE,
    PDF_TEXT,
    TABLE_FORM,
    TEXT_FORM,
)

# A line opening item 9.3 of the numbered form: optional pipe, "9.3", and no further digit.
NUMBERED_LINE = r"\A" + WS + r"*+(?:\|" + WS + r"*+)?+9\.3(?!\p{Nd})"
# The legacy extractor's looser test: any stripped line starting with "9.3" (so "9.30" counts).
NUMBERED_LINE_COMPAT = r"\A" + WS + r"*+9\.3"


def docx_type(tables: Column | str = "tables") -> Column:
    """``new`` with 3+ tables and the marker in cell (0,0,0); ``error`` when that cell is absent; else ``old``."""
    tables = F.col(tables) if isinstance(tables, str) else tables
    first_cell = F.get(F.get(F.get(tables, 0), 0), 0)
    return (
        F.when(F.size(tables) < 3, F.lit(OLD))
        .when(first_cell.isNull(), F.lit(ERROR))
        .when(first_cell.contains(NEW_FORM_MARKER), F.lit(NEW))
        .otherwise(F.lit(OLD))
    )


def classify_docx(docs: DataFrame) -> DataFrame:
    """Tag each decoded DOCX without a decode error as ``new``, ``old`` or ``error``."""
    ok = docs.filter((F.col("format") == "docx") & F.col("error").isNull())
    return ok.select("path", docx_type().alias("doc_type"))


def is_numbered(text: Column | str = "text", compat: bool = False) -> Column:
    """True when a line of the text opens item 9.3 of the numbered form; false for null or empty text."""
    text = F.col(text) if isinstance(text, str) else text
    pattern = NUMBERED_LINE_COMPAT if compat else NUMBERED_LINE
    return F.coalesce(F.exists(F.split(text, "\n"), lambda line: line.rlike(pattern)), F.lit(False))


def detect_numbered_form(pages: DataFrame, compat: bool = False) -> DataFrame:
    """Flag first pages that use the numbered item form."""
    return pages.select("path", is_numbered("text", compat).alias("is_numbered"))


def has_header(tables: Column | str = "tables") -> Column:
    """True when row 0 of table 0 has 2+ cells and a raw cell contains a known header phrase."""
    tables = F.col(tables) if isinstance(tables, str) else tables
    row = F.get(F.get(tables, 0), 0)
    found = F.exists(row, lambda cell: _contains_any(cell, KNOWN_HEADERS))
    return F.coalesce((F.size(row) >= 2) & found, F.lit(False))


def _contains_any(cell: Column, phrases: list[str]) -> Column:
    test = F.lit(False)
    for phrase in phrases:
        test = test | F.coalesce(cell.contains(phrase), F.lit(False))
    return test


def validate_table_header(pages: DataFrame) -> DataFrame:
    """Flag first pages whose first table starts with a recognised form header row."""
    return pages.select("path", has_header().alias("has_header"))


def doc_type(compat: bool = False) -> Column:
    """The layout tag of a ``docs`` row; the first rule that applies wins."""
    fmt, error = F.col("format"), F.col("error")
    return (
        F.when(error.isNotNull(), F.lit(ERROR))
        .when(fmt == "docx", docx_type())
        .when(F.col("n_pages") == 0, F.lit(EMPTY_PDF))
        .when(is_numbered("text", compat), F.lit(NUMBERED))
        .when(has_header(), F.lit(PDF_TABLE))
        .otherwise(F.lit(PDF_TEXT))
    )


def route_documents(docs: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``doc_type`` to every document (DOCX and PDF)."""
    return docs.withColumn("doc_type", doc_type(compat))


def standalone_type() -> Column:
    """Layout tag of the standalone variant: DOCX as classified, PDFs by whether the first page has a table."""
    fmt, error = F.col("format"), F.col("error")
    return (
        F.when(error.isNotNull(), F.lit(ERROR))
        .when(fmt == "docx", docx_type())
        .when(F.col("n_pages") == 0, F.lit(EMPTY_PDF))
        .when(F.coalesce(F.size("tables"), F.lit(0)) > 0, F.lit(TABLE_FORM))
        .otherwise(F.lit(TEXT_FORM))
    )
