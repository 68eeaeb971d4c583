"""The standalone variant: PDFs read by section tables or by phrases, with derived phone and schedule words.

DOCX documents are extracted as in the main job. PDFs with any table on the first page are read
section by section (tables 0, 2 and 4, each against its own fields); the others are read by
tagging lines that contain a field's first keyword anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.functions import responsible_phone, schedule_tokens
from formweave.operators import lines as L
from formweave.operators import tables as T
from formweave.operators.records import drop_failed, pivot_records
from formweave.plans.extract import Rules, positional_branch
from formweave.schema import FIELDS, TABLE_FORM, TEXT_FORM


def with_standalone_type(docs: DataFrame) -> DataFrame:
    """Stored docs with ``doc_type`` set to the standalone layout tag."""
    return docs.withColumn("doc_type", F.col("standalone_doc_type"))


def section_values(docs: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Values of PDFs with tables, read by section."""
    pdf = docs.filter(F.col("doc_type") == TABLE_FORM).select("path", "tables").repartition("path")
    return T.match_labels_by_section(pdf, keyword_rules)


def phrase_values(docs: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Values of PDFs without tables, read by phrase; an empty head adds nothing to its block."""
    pdf = docs.filter(F.col("doc_type") == TEXT_FORM).select("path", "text")
    lines = L.split_lines(pdf).repartition("path")
    tagged = L.tag_lines_by_phrase(lines, keyword_rules)
    return L.last_value_wins(L.assemble_blocks(L.carry_field_forward(tagged)))


def standalone_all(docs: DataFrame, rules: Rules) -> DataFrame:
    """Standalone records of every document, failures included."""
    docs = with_standalone_type(docs)
    values = (
        positional_branch(docs, rules.cell_rules)
        .unionByName(section_values(docs, rules.keyword_rules))
        .unionByName(phrase_values(docs, rules.keyword_rules))
    )
    return pivot_records(docs, values)


def standalone_extract(docs: DataFrame, rules: Rules) -> DataFrame:
    """Standalone records without failures, with ``responsible_phone`` and ``schedule_words``; no dedupe."""
    records = drop_failed(standalone_all(docs, rules))
    return records.select(
        "path",
        "file_name",
        "doc_type",
        *FIELDS,
        responsible_phone("responsible").alias("responsible_phone"),
        schedule_tokens("schedule").alias("schedule_words"),
    )
