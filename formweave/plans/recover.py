"""Reading requests that the usual extraction leaves blank.

Some people type the form as paragraphs of a DOCX file instead of filling in its tables, and some PDF
converters lose the pipes between the parts of a numbered form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.functions import strip_whitespace
from formweave.operators import lines as L
from formweave.operators.records import drop_failed, pivot_records
from formweave.plans.extract import Rules, extract_all, text_branch, text_lines
from formweave.schema import DOC_COLUMNS, FIELDS, NUMBERED, PDF_TEXT
from formweave.sources.docx import decode_docx, docx_text_decoder


def unread(records: DataFrame) -> DataFrame:
    """Records whose fields are all blank; the department of numbered forms is fixed, so it doesn't count."""
    blank = {f: strip_whitespace(f) == "" for f in FIELDS}
    blank["department"] = blank["department"] | (F.col("doc_type") == NUMBERED)
    return records.filter(F.forall(F.array(*blank.values()), lambda b: b))


def recover_unread_forms(docs: DataFrame, scanned: DataFrame, rules: Rules, location: str) -> DataFrame:
    """The records of ``docs`` that extraction leaves blank, from their labelled lines or items.

    The paragraphs of DOCX files are read like the lines of a text PDF (``read_as`` is ``labels``), and lines of
    PDFs as items without pipes (``items``). Documents without any label or item have no row. ``scanned``
    has the files' content; only that of blank DOCX files is decoded, and stored at ``location``.
    """
    blank = drop_failed(extract_all(docs, rules)).transform(unread).select("path", "format")
    blank.write.parquet(f"{location}/blank")
    blank = docs.sparkSession.read.schema(blank.schema).parquet(f"{location}/blank")
    typed = decode_docx(scanned.join(blank.filter("format = 'docx'"), "path", "left_semi"), docx_text_decoder)
    pages = docs.join(blank.filter("format = 'pdf'"), "path", "left_semi").select(*DOC_COLUMNS)
    kind = F.when(F.col("format") == "docx", PDF_TEXT).otherwise(NUMBERED)
    texts = typed.unionByName(pages).withColumn("doc_type", kind)
    texts.write.parquet(f"{location}/texts")
    texts = docs.sparkSession.read.schema(texts.schema).parquet(f"{location}/texts")

    labelled, _ = text_branch(texts, rules.keyword_rules)
    items = L.numbered_values(L.captioned_items(text_lines(texts, NUMBERED), rules.item_rules))
    values = labelled.unionByName(items)
    records = pivot_records(texts.join(values, "path", "left_semi"), values)
    read_as = F.when(F.col("format") == "docx", "labels").otherwise("items")
    return records.select("path", "file_name", read_as.alias("read_as"), *FIELDS)
