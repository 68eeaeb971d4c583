"""Files as they were handed in: the same path may be delivered again with other content.

Extraction works on one document per path. Here each delivery is a document of its own, so its
number takes the place of the path until its record is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.schema import DOC_COLUMNS
from formweave.sources.docx import decode_docx, docx_grid_decoder
from formweave.sources.scan import scan_documents

#: What tells deliveries apart and orders those of a path.
KEYS = ["delivery_id", "path", "delivered_at"]


def scanned_deliveries(deliveries: DataFrame) -> DataFrame:
    """The deliveries of documents, each once: repeated rows of a ``delivery_id`` are copies."""
    deliveries = deliveries.withColumn("length", F.length("content"))
    decoded = ["delivery_id", "delivered_at", "n_pages", "text", "tables", "error"]
    return scan_documents(deliveries, keep=decoded).dropDuplicates(["delivery_id"])


def delivery_keys(deliveries: DataFrame) -> DataFrame:
    """``delivery_id, path, delivered_at`` of the deliveries of documents, without reading their content."""
    scanned = scan_documents(deliveries.withColumn("length", F.lit(0)), keep=["delivery_id", "delivered_at"])
    return scanned.select(*KEYS).dropDuplicates(["delivery_id"])


def delivered_docs(scanned: DataFrame) -> DataFrame:
    """Deliveries as documents whose ``path`` is the delivery's number, for any extraction of documents.

    DOCX tables are read from the content by grid column. The first page of a PDF comes with the
    delivery; one without a positive number of pages is empty.
    """
    keyed = scanned.withColumn("path", F.col("delivery_id").cast("string"))
    pages = F.greatest(F.coalesce("n_pages", F.lit(0)), F.lit(0)).cast("int")
    pdf = keyed.filter(F.col("format") == "pdf").withColumn("n_pages", pages)
    return decode_docx(keyed, docx_grid_decoder).unionByName(pdf.select(*DOC_COLUMNS))


def delivered_tables(deliveries: DataFrame) -> DataFrame:
    """``delivery_id, path, tables, error`` of every delivered DOCX file, with tables by grid column."""
    docx = deliveries.filter(F.col("path").endswith(".docx"))
    tables = delivered_docs(scanned_deliveries(docx)).select(F.col("path").cast("long").alias("delivery_id"), "tables", "error")
    return delivery_keys(docx).join(tables, "delivery_id").select("delivery_id", "path", "tables", "error")
