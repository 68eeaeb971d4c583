"""Mixing sources to target weights along a low-discrepancy schedule.

The words of a source form a tape: its documents in a shuffled but repeatable order, end to end,
and again from the start when more words are wanted than there are. The tape is cut into blocks of
equal length. Slot ``i`` of the mix takes the ``i``-th golden-ratio point, which falls into one
source's share of the unit interval, and the ``r``-th slot of a source takes the ``r``-th block of
its tape. Every stretch of the mix therefore has nearly the wanted shares.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formweave.llm.tables import read, stored

WORD = r"[^\x20\x09-\x0D]+"
#: The unit interval as whole numbers, and the golden ratio's fraction of it.
UNIT = 1 << 62
GOLDEN = (isqrt(5 * UNIT * UNIT) - UNIT) // 2
#: Slots find their source by the highest bits of their point, 1,024 cells of the interval.
CELL_BITS = 52


@dataclass
class Mix:
    """``documents`` has row_no, doc_id, source, size, source_size and target; ``pieces`` what the mix takes."""

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """``documents`` with the words that the mix takes of each, repeats counted."""
        words = self.pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(words, "row_no", "left").fillna({"taken": 0})

    def copies(self) -> DataFrame:
        """``row_no, slot`` of each whole copy of a document: the slot of the mix in which it begins.

        A document that the mix leaves in the middle counts if at least half of it is taken.
        """
        number = Window.partitionBy("row_no").orderBy("slot")
        begins = self.pieces.filter("from_word = 0").select("row_no", "slot", F.row_number().over(number).alias("copy"))
        wanted = self.taken().select("row_no", F.round(F.col("taken") / F.greatest("size", F.lit(1))).alias("copies"))
        return begins.join(wanted, "row_no").filter("copy <= copies").select("row_no", "slot")


def targets(sources: DataFrame, total: Column, most_repeats: float) -> DataFrame:
    """Share ``total`` words by weight; no source gets over ``most_repeats`` times its size.

    What a full source leaves goes to the others by weight, until none is above its limit. Sources
    fill up in the order of limit to weight, so the words per weight of the rest, the level, follows
    from running sums; it is the greatest one at which the next source does not fill up.
    ``sources`` has one row per source: source_no, source_size, weight.
    """
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, every = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    return (
        sources.withColumn("total", total)
        .withColumn("weight", F.col("weight").cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("level", left / weights)
        .withColumn("level", F.max(level).over(every))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .drop("total", "level", "limit")
    )


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float,
    most_repeats: float = 2.0,
    block_words: int = 4096,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> Mix:
    """Plan a mix of ``share`` times all words, with ``weights`` repeating over the sources in code-point order.

    Documents without a source form a source of their own, last in order. A document with a null or
    text without words has size 0 and is never taken. Repeated rows are separate documents. An empty
    table gives an empty mix. Other columns are ignored. The same rows give the same mix whenever no
    identifier is repeated. ``row_col`` names a column of distinct row numbers to use as ``row_no``; by
    default rows are numbered here.
    """
    sized = stored(
        docs.select(
            (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row_no"),
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
    )
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    sources = targets(sources, total, most_repeats).withColumn("words", F.round("target").cast("long"))
    # One row per source; slots are dealt by the number of blocks that each source needs.
    sources = stored(sources.withColumn("slots", F.ceil(F.col("words") / block_words)), "targets")
    documents = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "row_no", "doc_id", sized["source"], "size", "source_size", "target", "source_no", "words", "n_docs"
    )
    pieces = _tape(documents, block_words, seed).join(_schedule(sources), ["source_no", "rank"])
    columns = ["row_no", "doc_id", "source", "size", "source_size", "target"]
    return Mix(documents.select(columns), pieces.select("slot", "row_no", "doc_id", "from_word", "n_words"))


def point(slot: Column) -> Column:
    """The golden-ratio point of a slot: a whole number below ``UNIT``, exact for any number of slots."""
    return (slot.cast("decimal(19, 0)") * F.lit(Decimal(GOLDEN)) % F.lit(Decimal(UNIT))).cast("long")


def _schedule(sources: DataFrame) -> DataFrame:
    """``source_no, rank, slot``: which slot of the mix takes the ``rank``-th block of each source's tape."""
    n = sources.agg(F.sum("slots")).first()[0] or 0
    up_to = F.sum("slots").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    cells = F.sequence(F.shiftright("low", CELL_BITS), F.shiftright("high", CELL_BITS))
    bound = lambda slots: F.expr(f"cast({slots} as decimal(19, 0)) * {UNIT} div {max(n, 1)}")
    shares = (
        sources.withColumn("up_to", up_to)
        .filter("slots > 0")
        .withColumn("low", bound("up_to - slots"))
        .withColumn("high", bound("up_to"))
        .select("source_no", "slots", "low", "high", F.explode(cells).alias("cell"))
    )
    # With twice the slots that are needed, no gap between points is as wide as one slot's share, so every
    # source gets all of its own; the surplus is left out.
    spark = sources.sparkSession
    slots = spark.range(2 * n + 64 if n else 0).select(F.col("id").alias("slot"))
    slots = slots.withColumn("point", point(F.col("slot"))).withColumn("cell", F.shiftright("point", CELL_BITS))
    dealt = slots.join(shares, "cell").filter("point >= low and point < high").select("source_no", "slots", "slot")
    # Ranks come from counts of runs of slots and ranks within a run, as one source may have most slots.
    run = max(int((2 * n + 64) ** 0.5), 1)
    dealt = dealt.withColumn("run", F.floor(F.col("slot") / run))
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("source_no", "run").count()
    counts = counts.select("source_no", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("source_no", "run").orderBy("slot")) - 1
    ranked = dealt.withColumn("within", within).join(counts, ["source_no", "run"])
    return (
        ranked.withColumn("rank", F.col("earlier") + F.col("within"))
        .filter("rank < slots")
        .select("source_no", "rank", "slot")
    )


def _tape(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Cut each source's shuffled tape into blocks: one row per document, pass over the tape and block."""
    # A third of all documents may share a source, so positions are summed in parts of a source first.
    placed = documents.filter("size > 0").withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
    parts = F.greatest(F.ceil(F.sqrt("n_docs")), F.lit(1))
    placed = placed.withColumn("part", F.pmod(F.col("order"), parts))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("source_no", "part").agg(F.sum("size").alias("in_part"))
    sums = sums.select("source_no", "part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("source_no", "part").orderBy("order", "doc_id", "row_no")
    before = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = F.col("earlier") + F.col("before")
    return (
        placed.withColumn("before", before)
        .join(sums, ["source_no", "part"])
        .withColumn("start", start)
        .filter("start < words")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor((F.col("words") - start - 1) / F.col("source_size")))))
        .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), F.col("words")))
        .withColumn(
            "rank",
            F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))),
        )
        .withColumn("from", F.greatest("start", F.col("rank") * block_words))
        .withColumn("to", F.least("end", (F.col("rank") + 1) * block_words))
        .select(
            "source_no",
            "rank",
            "row_no",
            "doc_id",
            (F.col("from") - F.col("start")).alias("from_word"),
            (F.col("to") - F.col("from")).alias("n_words"),
        )
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times all words takes of each document; weights 5, 2, 1 repeat."""
    mix = mix_sources(read(spark, folder, "documents"), weights=[5, 2, 1], share=1.5)
    return mix.taken().select("doc_id", "size", "source_size", "target", "taken")
