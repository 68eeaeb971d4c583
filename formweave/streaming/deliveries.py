"""Keeping the record table right while files are delivered again at the same path.

Deliveries are read as a stream, in any order. Each micro-batch extracts the latest delivery that it has
of each path and adds the record to a log, also if the document failed. The record table is read from
the log: the latest delivery of a path replaces all earlier ones, failed ones take the path's record
away, and of the paths that share a file name the greatest keeps it.

A batch that is replayed after a restart adds rows that are already there, which changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.operators.records import dedupe_by_file_name, drop_failed
from formweave.plans.extract import Rules
from formweave.plans.history import STATE, delivered_records
from formweave.session import new_run_dir, remove_run_dir
from formweave.sources.deliveries import KEYS, delivery_keys, scanned_deliveries
from formweave.sources.tables import Corpus, stream_source

OUTPUT = ["file_name", "path", "delivery_id", *STATE]
LOG_SCHEMA = "delivered_at timestamp, " + ", ".join(f"{c} {'long' if c == 'delivery_id' else 'string'}" for c in OUTPUT)


def latest(rows: DataFrame) -> DataFrame:
    """The row of each path's latest delivery: by time, then by number."""
    best = rows.groupBy("path").agg(F.max_by(F.struct(*rows.columns), F.struct("delivered_at", "delivery_id")).alias("r"))
    return best.select("r.*")


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """The current record table: one row per file name."""
    try:
        log = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(location)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        log = spark.createDataFrame([], LOG_SCHEMA)
    return dedupe_by_file_name(drop_failed(latest(log))).select(*OUTPUT)


def make_batch_writer(rules: Rules, location: str):
    """The ``foreachBatch`` function: extract each path's latest delivery and log its record."""

    def write_batch(deliveries: DataFrame, batch_id: int) -> None:
        spark = deliveries.sparkSession
        staging = new_run_dir(spark, "delivered_docs")
        # Times and numbers alone decide, so only the content of the latest deliveries is decoded.
        keys = latest(delivery_keys(deliveries))
        scanned = scanned_deliveries(deliveries.join(keys.select("delivery_id"), "delivery_id", "left_semi"))
        records = delivered_records(scanned, rules, staging).join(keys.select(*KEYS), "delivery_id")
        records.select("delivered_at", *OUTPUT).write.parquet(f"{location}/{batch_id}-{uuid.uuid4().hex}")
        remove_run_dir(spark, staging)

    return write_batch


def start(spark: SparkSession, source: str, rules: Rules, location: str, checkpoint: str, max_files_per_trigger: int = 1000):
    """Process what has been delivered to the Parquet folder or file ``source``; returns the running query."""
    folder, options = stream_source(spark, source)
    schema = spark.read.parquet(source).schema
    return (
        spark.readStream.schema(schema)
        .options(**options, maxFilesPerTrigger=max_files_per_trigger)
        .parquet(folder)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(make_batch_writer(rules, location))
        .trigger(availableNow=True)
        .start()
    )


def stream_extract_files_redelivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all deliveries to completion and return the record table."""
    c = Corpus(spark, folder)
    rules = Rules(c.keyword_rules, c.cell_rules, c.item_rules)
    run = new_run_dir(spark, "stream_deliveries")
    start(spark, f"{c.folder}/file_deliveries.parquet", rules, f"{run}/log", f"{run}/checkpoint").awaitTermination()
    return read_records(spark, f"{run}/log")
