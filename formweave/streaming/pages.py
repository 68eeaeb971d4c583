"""Extracting PDF records as decoded pages arrive.

Pages of one file may arrive apart, late, in any order and more than once. A streaming
aggregate keyed by ``path`` keeps, per file, the first page seen so far (by ``page_no``), the
set of page numbers and any decode error; it lives in the checkpointed state store, so a
restart resumes where the last committed micro-batch ended. Each micro-batch re-extracts only
the files whose state changed and appends their records, tagged with the batch id, to the
record table. A batch replayed after a restart writes the same records again into a new attempt
folder of the same batch id; nothing is overwritten or removed. The current record of a file is
the one from its latest batch (any attempt of it, as every attempt holds the same records).
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formweave.plans.extract import Rules, extract_all, store_routed
from formweave.schema import FIELDS, GRID
from formweave.session import new_run_dir, remove_run_dir
from formweave.sources.scan import scan_documents
from formweave.sources.tables import Corpus, stream_source

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("tables", GRID),
        T.StructField("error", T.StringType()),
        T.StructField("decoded_at", T.TimestampType()),
    ]
)

OUTPUT = ["path", "file_name", "doc_type", *FIELDS]


def page_state(pages: DataFrame) -> DataFrame:
    """Per path: first page so far, distinct page numbers and decode error (a streaming aggregate)."""
    return pages.groupBy("path").agg(
        F.min_by(F.struct("text", "tables"), "page_no").alias("first"),
        F.collect_set("page_no").alias("page_set"),
        F.max("error").alias("error"),
    )


def docs_from_state(state: DataFrame, pdfs: DataFrame) -> DataFrame:
    """``docs`` rows for the scanned PDFs among the updated paths."""
    joined = state.join(pdfs, "path", "inner")
    has_first = F.col("first").isNotNull()
    return joined.select(
        "path",
        "file_name",
        "format",
        F.size("page_set").cast("int").alias("n_pages"),
        F.when(has_first, F.col("first.text")).otherwise(F.lit("")).alias("text"),
        F.when(has_first, F.col("first.tables")).otherwise(F.array().cast(GRID)).alias("tables"),
        "error",
    )


def make_batch_writer(pdfs: DataFrame, rules: Rules, location: str):
    """The ``foreachBatch`` function: extract the updated files and append them under their batch id."""

    def write_batch(state: DataFrame, batch_id: int) -> None:
        staging = new_run_dir(state.sparkSession, "stream_batch_docs")
        docs = store_routed(docs_from_state(state, pdfs), staging)
        records = extract_all(docs, rules).select(*OUTPUT)
        stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        attempt = f"{stamp}-{uuid.uuid4().hex[:8]}"
        records.write.mode("errorifexists").parquet(f"{location}/batch_id={batch_id}/attempt={attempt}")
        # The batch's staged documents are no longer read once its records are written.
        remove_run_dir(state.sparkSession, staging)

    return write_batch


def start(
    spark: SparkSession,
    pages_source: str,
    files: DataFrame,
    rules: Rules,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the page stream over the Parquet files at ``pages_source``; returns the running query."""
    source, options = stream_source(spark, pages_source)
    reader = spark.readStream.schema(PAGES_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    pdfs = scan_documents(files).filter(F.col("format") == "pdf").select("path", "file_name", "format")
    writer = (
        page_state(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(make_batch_writer(pdfs, rules, location))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_records(spark: SparkSession, location: str) -> DataFrame:
    """The latest record of every file in the appended record table."""
    try:
        log = spark.read.parquet(location)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], ", ".join(f"{c} string" for c in OUTPUT))
        raise
    latest = log.groupBy("path").agg(F.max_by(F.struct(*OUTPUT), F.struct("batch_id", "attempt")).alias("r"))
    return latest.select(*[F.col("r." + c).alias(c) for c in OUTPUT])


def stream_extract_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the corpus's decoded pages to completion and return the current PDF records."""
    c = Corpus(spark, folder)
    rules = Rules(c.keyword_rules, c.cell_rules, c.item_rules)
    run = new_run_dir(spark, "stream_pages")
    query = start(spark, f"{c.folder}/form_pages.parquet", c.files, rules, f"{run}/records", f"{run}/checkpoint")
    query.awaitTermination()
    return current_records(spark, f"{run}/records")
