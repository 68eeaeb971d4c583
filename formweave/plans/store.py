"""Keeping a stored record table in step with fresh extraction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.functions import base_name
from formweave.operators.joins import salted_semi_join
from formweave.operators.records import merge_results
from formweave.schema import FIELDS
from formweave.sources.scan import scan_documents
from formweave.sources.sinks import read_output, write_table

STORE_COLUMNS = ["file_name", "path", "doc_type", *FIELDS]


def merge_store(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """The store after merging ``fresh`` records: a fresh record replaces the stored row entirely.

    Rows only in the store are kept unchanged (nulls included) with ``source = "store"``; rows
    from ``fresh`` get ``source = "run"`` and the present time as ``updated_at``. File names match exactly.
    """
    left = store.select(*STORE_COLUMNS, "updated_at", F.lit("store").alias("source"))
    right = fresh.select(*STORE_COLUMNS, F.current_timestamp().alias("updated_at"), F.lit("run").alias("source"))
    return merge_results(left, right, key="file_name")


def upsert_record_store(fresh: DataFrame, location: str) -> DataFrame:
    """Merge ``fresh`` records into the record table stored at ``location`` and replace it there.

    The merged table is written in full before it takes the place of the old one. Running it twice with the same records gives the same
    table, because a record from the run replaces the stored row whatever it held.
    """
    spark = fresh.sparkSession
    store = read_output(spark, location)
    if store is None:
        raise FileNotFoundError(f"no record table stored at {location}")
    write_table(merge_store(store, fresh), location, on_empty="standalone")
    return read_output(spark, location)


def changed_names(files: DataFrame, store: DataFrame) -> DataFrame:
    """File names that may need re-extraction: absent from the store, or with a file modified after it.

    Files are first reduced to one row per name (latest modification), combined map-side, so a
    name shared by a large part of the corpus is not joined row by row.
    """
    latest = (
        scan_documents(files, keep=("modified_at",))
        .groupBy("file_name")
        .agg(F.max("modified_at").alias("modified_at"))
    )
    joined = latest.join(store.select("file_name", "updated_at"), "file_name", "left")
    newer = F.col("updated_at").isNull() | (F.col("modified_at") > F.col("updated_at"))
    return joined.filter(newer).select("file_name")


def files_of_names(files: DataFrame, names: DataFrame) -> DataFrame:
    """The rows of ``files`` whose base name is one of ``names`` (one row per name)."""
    named = files.withColumn("_name", base_name("path"))
    keep = names.select(F.col("file_name").alias("_name"))
    return salted_semi_join(named, keep, "_name", "path").drop("_name")


def compare_with_store(records: DataFrame, files: DataFrame, store: DataFrame) -> DataFrame:
    """Candidates among ``records`` and how each would change the stored row.

    A record is a candidate when its file name is not stored or its winning file was modified
    after the stored ``updated_at``. ``change`` is ``new``, ``changed`` or ``same``;
    ``changed_fields`` counts the differing fields (13 for new names).
    """
    rec = records.join(files.select("path", "modified_at"), "path")
    stored = store.select("file_name", "updated_at", *[F.col(f).alias("s_" + f) for f in FIELDS])
    joined = rec.join(stored, "file_name", "left")
    absent = F.col("updated_at").isNull()
    candidate = absent | (F.col("modified_at") > F.col("updated_at"))
    differing = sum(F.when(~F.col(f).eqNullSafe(F.col("s_" + f)), 1).otherwise(0) for f in FIELDS)
    n = F.when(absent, F.lit(len(FIELDS))).otherwise(differing).cast("int")
    change = F.when(absent, F.lit("new")).when(n > 0, F.lit("changed")).otherwise(F.lit("same"))
    return joined.filter(candidate).select("file_name", "path", change.alias("change"), n.alias("changed_fields"))
