"""Reading the corpus tables and writing intermediate ones where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formweave.session import ensure_importable, new_run_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    ensure_importable(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the written table.

    The result has a short lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
