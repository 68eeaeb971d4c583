"""Exact duplicates by merging digest runs along a tree.

Every input partition yields a run: one entry per distinct text, with the identifier to keep and a
count. Each round merges ``fan_in`` neighbouring runs into one, so entries shrink at every level
before they move again, and a text with millions of copies reaches the last round as a handful of
entries. All work is in built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.tables import read, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", fan_in: int = 8
) -> DataFrame:
    """Group rows whose texts are equal but for the case of A-Z, and choose the row that stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``. ``keep`` is
    ``smallest`` or ``largest`` identifier. A null text counts as empty. Null identifiers are kept
    only if a group has no other; of repeated rows with the winning identifier exactly one is kept.
    An empty table gives an empty result; other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    # Complementing an integer reverses its order without overflow, so the greatest rank wins either way.
    rank = (lambda c: c) if keep == "largest" else F.bitwise_not
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
        .select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            # A second, independent hash and the length verify that equal digests mean equal texts.
            F.struct(F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("hash")).alias("proof"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row_no"),
        )
        .sortWithinPartitions("digest"),
        "digests",
    )
    # Greatest first: a known identifier, the wanted end of the order, then the first of repeated rows.
    entry = F.struct(rank(F.col("doc_id")).alias("rank"), (-F.col("row_no")).alias("first"))
    runs = rows.groupBy("run", "digest", "proof").agg(F.max(entry).alias("best"), F.count("*").alias("n"))
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while n_runs > 1:
        n_runs = -(-n_runs // fan_in)
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", "digest", "proof")
            .agg(F.max("best").alias("best"), F.sum("n").alias("n"))
        )
    merged = runs.select("digest", "proof", "best", F.col("n").alias("group_size"))
    return rows.join(merged, ["digest", "proof"]).select(
        "doc_id",
        rank(F.col("best.rank")).alias("keep_id"),
        "group_size",
        (F.col("row_no") == -F.col("best.first")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents; the largest identifier of each group stays."""
    return exact_duplicates(read(spark, folder, "documents"), keep="largest")
