"""Extracting records continuously as request files land in the tree.

The files table is read as a stream. Each micro-batch scans, decodes and extracts its own
files and appends the records to a record log. The record table is read from the log with one row
per file name, where the greatest path wins, so arrival order does not matter and a file delivered
twice counts once.

PDF first pages come from the decoded-pages table. When the stream starts, that table is
reduced once to one summary row per path (first page, page count, error) and stored split into
hash buckets of the path; a micro-batch reads only the buckets its PDFs fall in, instead of
scanning every page again. Pages decoded after the start are picked up at the next start.

A micro-batch only adds a folder of its own to the log and never touches earlier ones. A batch
replayed after a restart adds the same records again, of which the table keeps one, so it loses and
duplicates nothing.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formweave.operators.records import dedupe_by_file_name, drop_failed
from formweave.plans.extract import Rules, extract_all, store_docs
from formweave.schema import FIELDS
from formweave.session import new_run_dir, remove_run_dir
from formweave.sources.pages import page_summary
from formweave.sources.scan import scan_documents
from formweave.sources.tables import Corpus, stream_source

FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

OUTPUT = ["file_name", "path", *FIELDS]
LOG_SCHEMA = ", ".join(f"{c} string" for c in OUTPUT) + ", batch_id long, attempt string"
DEFAULT_BUCKETS = 64


def bucket_of(file_name, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(file_name), F.lit(buckets)).cast("int")


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """The current record table: one row per file name, from its greatest path as last delivered."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{location}/data")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        log = spark.createDataFrame([], LOG_SCHEMA)
    best = log.groupBy("file_name").agg(F.max_by(F.struct(*OUTPUT), F.struct("path", "batch_id", "attempt")).alias("r"))
    return best.select(*[F.col("r." + c).alias(c) for c in OUTPUT])


def append(records: DataFrame, location: str, batch_id: int) -> None:
    """Add the ``records`` of a micro-batch to the record log at ``location``."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    attempt = f"{stamp}-{uuid.uuid4().hex[:8]}"
    records.select(*OUTPUT).write.mode("errorifexists").parquet(f"{location}/data/batch_id={batch_id}/attempt={attempt}")


def store_page_summary(pages: DataFrame, location: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Reduce ``pages`` to one summary row per path, store it partitioned by path bucket, read it back."""
    summary = page_summary(pages).withColumn("bucket", bucket_of(F.col("path"), buckets))
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{location}/page_summary/v={stamp}-{uuid.uuid4().hex[:8]}"
    summary.write.mode("errorifexists").partitionBy("bucket").parquet(folder)
    return pages.sparkSession.read.schema(summary.schema).parquet(folder)


def summary_for(summary: DataFrame, files: DataFrame, buckets: int) -> DataFrame:
    """The stored page summary rows of the buckets that the PDFs among ``files`` hash to.

    At most ``buckets`` bucket numbers reach the driver; the filter on the partition column
    prunes the read to those bucket folders.
    """
    pdf_paths = scan_documents(files).filter(F.col("format") == "pdf").select("path")
    wanted = [r["bucket"] for r in pdf_paths.select(bucket_of(F.col("path"), buckets).alias("bucket")).distinct().collect()]
    return summary.filter(F.col("bucket").isin(wanted))


def make_batch_writer(summary: DataFrame, rules: Rules, location: str, buckets: int = DEFAULT_BUCKETS):
    """The ``foreachBatch`` function: extract the batch's files and log their records."""

    def write_batch(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        summary_rows = summary_for(summary, files, buckets)
        staging = new_run_dir(spark, "stream_batch_docs")
        docs = store_docs(files, None, staging, summary=summary_rows)
        records = dedupe_by_file_name(drop_failed(extract_all(docs, rules)))
        append(records, location, batch_id)
        # The batch's staged documents are no longer read once its records are written.
        remove_run_dir(spark, staging)

    return write_batch


def start(
    spark: SparkSession,
    files_source: str,
    pages: DataFrame,
    rules: Rules,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
):
    """Start the file stream over the Parquet files at ``files_source``; returns the running query."""
    source, options = stream_source(spark, files_source)
    reader = spark.readStream.schema(FILES_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    summary = store_page_summary(pages, location, buckets)
    writer = (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(make_batch_writer(summary, rules, location, buckets))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_extract_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the corpus's files to completion and return the record table."""
    c = Corpus(spark, folder)
    rules = Rules(c.keyword_rules, c.cell_rules, c.item_rules)
    run = new_run_dir(spark, "stream_files")
    query = start(spark, f"{c.folder}/form_files.parquet", c.pages, rules, f"{run}/records", f"{run}/checkpoint")
    query.awaitTermination()
    return read_records(spark, f"{run}/records")
