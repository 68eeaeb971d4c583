"""Extracting PDF records however late their pages are decoded, without keeping any page in memory.

Only the page with the lowest number counts for a record, so a record that comes with its page number can
always be corrected. Each micro-batch extracts, per file, the lowest page that it has, and adds the record to
a log. The current record of a file is the one of its lowest page in the log; decode errors and times are
gathered from all its rows. The order in which pages arrive doesn't matter, and neither do pages or
micro-batches that come twice. There is no state that would have to be kept until the last page.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.plans.extract import Rules, extract_all, store_routed
from formweave.schema import EMPTY_PDF, ERROR, FIELDS, GRID
from formweave.session import new_run_dir, remove_run_dir
from formweave.sources.scan import scan_documents
from formweave.sources.tables import Corpus, stream_source
from formweave.streaming.pages import OUTPUT, PAGES_SCHEMA

FACTS = ["page_no", "first_decoded_at", "last_decoded_at", "modified_at"]
LOG_SCHEMA = ", ".join(f"{c} string" for c in OUTPUT) + ", page_no int, " + ", ".join(f"{c} timestamp" for c in FACTS[1:])


def lowest_pages(pages: DataFrame, pdfs: DataFrame) -> DataFrame:
    """The lowest page of every scanned file among ``pages`` as a document, with :data:`FACTS`."""
    lowest = pages.groupBy("path").agg(
        F.min_by(F.struct("text", "tables"), "page_no").alias("page"),
        F.min("page_no").alias("page_no"),
        F.max("error").alias("error"),
        F.min("decoded_at").alias("first_decoded_at"),
        F.max("decoded_at").alias("last_decoded_at"),
    )
    numbered = F.col("page_no").isNotNull()
    return lowest.join(pdfs, "path").select(
        "path",
        "file_name",
        "format",
        numbered.cast("int").alias("n_pages"),
        F.when(numbered, F.col("page.text")).otherwise("").alias("text"),
        F.when(numbered, F.col("page.tables")).otherwise(F.array().cast(GRID)).alias("tables"),
        "error",
        *FACTS,
    )


def make_batch_writer(pdfs: DataFrame, rules: Rules, location: str):
    """The ``foreachBatch`` function: log the record of each file's lowest page in the batch."""

    def write_batch(pages: DataFrame, batch_id: int) -> None:
        staging = new_run_dir(pages.sparkSession, "late_page_docs")
        docs = store_routed(lowest_pages(pages, pdfs), staging)
        records = extract_all(docs, rules).select(*OUTPUT).join(docs.select("path", *FACTS), "path")
        records.write.parquet(f"{location}/{batch_id}-{uuid.uuid4().hex}")
        remove_run_dir(pages.sparkSession, staging)

    return write_batch


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """The current record of every file, when its pages were decoded, and how long the file stayed open.

    ``open_hours`` runs from the file's modification to its last decoded page; it is negative if that came before.
    """
    try:
        log = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(location)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        log = spark.createDataFrame([], LOG_SCHEMA)
    files = log.groupBy("path").agg(
        F.max("file_name").alias("file_name"),
        F.max(F.col("doc_type") == ERROR).alias("failed"),
        # Rows without a page number have no say here.
        F.min_by(F.struct("doc_type", *FIELDS), "page_no").alias("record"),
        F.min("first_decoded_at").alias("first_decoded_at"),
        F.max("last_decoded_at").alias("last_decoded_at"),
        F.max("modified_at").alias("modified_at"),
    )
    kind = F.when(F.col("failed"), ERROR).otherwise(F.coalesce("record.doc_type", F.lit(EMPTY_PDF)))
    fields = [F.when(F.col("failed"), "").otherwise(F.coalesce(f"record.{f}", F.lit(""))).alias(f) for f in FIELDS]
    open_hours = (F.unix_micros("last_decoded_at") - F.unix_micros("modified_at")) / 3_600_000_000
    return files.select(
        "path", "file_name", kind.alias("doc_type"), *fields, "first_decoded_at", "last_decoded_at", open_hours.alias("open_hours")
    )


def start(
    spark: SparkSession, source: str, files: DataFrame, rules: Rules, location: str, checkpoint: str, max_files_per_trigger: int = 1000
):
    """Process the pages that have arrived in the Parquet folder or file ``source``; returns the running query."""
    folder, options = stream_source(spark, source)
    pdfs = scan_documents(files, keep=("modified_at",)).filter("format = 'pdf'").select("path", "file_name", "format", "modified_at")
    return (
        spark.readStream.schema(PAGES_SCHEMA)
        .options(**options, maxFilesPerTrigger=max_files_per_trigger)
        .parquet(folder)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(make_batch_writer(pdfs, rules, location))
        .trigger(availableNow=True)
        .start()
    )


def stream_extract_pages_late_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the corpus's decoded pages to completion and return the records with their decoding times."""
    c = Corpus(spark, folder)
    rules = Rules(c.keyword_rules, c.cell_rules, c.item_rules)
    run = new_run_dir(spark, "late_pages")
    start(spark, f"{c.folder}/form_pages.parquet", c.files, rules, f"{run}/log", f"{run}/checkpoint").awaitTermination()
    return read_records(spark, f"{run}/log")
