"""Similarity join on word shingles with adaptive prefixes, and the classes that its links form.

Two sets of at least 80 % Jaccard similarity share one of their first shingles in any common order
if a fifth of each is looked at, and share ``k`` of them if each looks at ``k - 1`` more. Documents
whose first shingles are frequent look at more, and must then share as many with another document
before the two are compared. Frequent shingles come last in the order.

Equal sets are joined first. Candidates that hang together form a family. The sets of a family are
compared exactly, in tiles of bounded size, and each tile returns its classes instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formweave.llm.components import connected_components
from formweave.llm.tables import read, stored
from formweave.llm.words import Words, mixed, slices

SHINGLE_WORDS = 5
#: Similarity as a percentage.
SIMILAR = 80
#: A shingle in more documents than this is frequent; others yield candidate pairs one by one.
FREQUENT = 32
#: Frequent shingles that every task knows, 16 bytes each. Others are only a little dearer to treat.
KNOWN_FREQUENT = 1_000_000
#: The most shared shingles that a prefix may ask for, and the candidates from which it asks for more.
MOST_SHARED, DEAR = 4, (20, 100, 500)
#: Shingles with hashes below this, a quarter, are counted for all documents: those that mostly come first.
#: Others are counted for the documents in which they come first because many of their shingles are frequent.
COUNTED_BELOW = np.uint64(2**62)
TILE = 1000
#: Bits of the map by which tasks tell documents that may be in a family; a wrong yes costs only time.
MAP_BITS = 1 << 23


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text, in the order of their hashes."""
    hashes, bounds = Words(texts).shingles(SHINGLE_WORDS)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _digest(own: np.ndarray) -> bytes:
    """128 bits that tell a set of shingles from others."""
    sums = [mixed(own + np.uint64(salt)).sum(dtype=np.uint64) for salt in (1, 2)]
    return np.array(sums, np.uint64).tobytes()


@dataclass
class Frequent:
    """Frequent shingles in the order of their hashes, and the number of texts that have each."""

    shingles: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Frequent:
        """The most frequent of ``counts``, which has columns shingle and n."""
        found = counts.filter(F.col("n") > FREQUENT).orderBy(F.desc("n"), "shingle").limit(KNOWN_FREQUENT).toPandas()
        shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(shingles)
        return cls(shingles[order], found["n"].to_numpy(np.int64)[order])

    def with_(self, other: Frequent) -> Frequent:
        """Both together; the hashes of ``other`` are all higher."""
        return Frequent(np.concatenate([self.shingles, other.shingles]), np.concatenate([self.n, other.n]))

    def first(self, own: np.ndarray) -> tuple[np.ndarray, int]:
        """The prefix of a set, and how many of its shingles were counted for all texts and are not frequent.

        After those come the ones that were not counted for all texts, and the frequent ones last.
        """
        least = -(-len(own) * SIMILAR // 100)
        length = min(len(own), len(own) - least + MOST_SHARED)
        at = np.searchsorted(self.shingles, own).clip(0, max(len(self.shingles) - 1, 0))
        known = self.shingles[at] == own if len(self.shingles) else np.zeros(len(own), bool)
        others = own[~known][:length]
        last = own[known][np.argsort(self.n[at[known]], kind="stable")]
        return np.concatenate([others, last])[:length], int(np.searchsorted(others, COUNTED_BELOW))


def _count(frequent: Frequent | None):
    """From texts to shingles and the number of texts that have them.

    At first these are the shingles with the lowest hashes, of all texts. Given the frequent ones among
    them, they are all other shingles of those texts whose prefix holds any other.
    """

    def rest(own: np.ndarray) -> np.ndarray:
        prefix, counted = frequent.first(own)
        return own[np.searchsorted(own, COUNTED_BELOW) :] if counted < len(prefix) else own[:0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                own = [rest(s) if frequent else s[: np.searchsorted(s, COUNTED_BELOW)] for s in _sets(texts)]
                shingles, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return count


def _prefixes(frequent: Frequent):
    """From doc_id and text to the size and digest of the text's set, and the shingles that come first in it."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                sets = _sets(texts)
                firsts = [frequent.first(s) for s in sets]
                columns = [
                    batch.column(0).slice(at, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([rare for _, rare in firsts], pa.int64()),
                    pa.array([prefix.view(np.int64) for prefix, _ in firsts], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "digest", "rare", "prefix"])

    return prefixes


def _packed(maybe: np.ndarray):
    """From bit number, doc_id and text to doc_id and the set's size and hashes, for texts whose bit is set."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy()
            batch = batch.take(pa.array(np.flatnonzero(maybe[bits >> 3] >> (bits & 7) & 1)))
            for at, texts in slices(batch.column(2)):
                sets = _sets(texts)
                columns = [batch.column(1).slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64())]
                columns.append(pa.array([s.tobytes() for s in sets], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["node", "n", "shingles"])

    return packed


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets are similar, as a square matrix."""
    _, at = np.unique(np.concatenate(sets), return_inverse=True)
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    shared = np.bincount(at) > 1
    keep = shared[at]
    at, owner = (np.cumsum(shared) - 1)[at[keep]], owner[keep]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(at, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], at[a:b] - low] = 1
        common += has @ has.T
    return 100 * common >= SIMILAR * (n[:, None] + n[None, :] - common)


def _classes(tile: pd.DataFrame) -> pd.DataFrame:
    """Link each node of a tile to the smallest node that it reaches within the tile."""
    near = similar([np.frombuffer(s, np.uint64) for s in tile["shingles"]])
    nodes = tile["node"].to_numpy()
    order = np.argsort(nodes, kind="stable")
    near, nodes = near[np.ix_(order, order)], nodes[order]
    np.fill_diagonal(near, True)
    least = near.argmax(axis=1)  # nodes are sorted, so the first neighbour is the smallest
    while True:
        lower = np.where(near, least[None, :], len(nodes)).min(axis=1)
        lower = lower[lower]
        if (lower == least).all():
            break
        least = lower
    return pd.DataFrame({"a": nodes, "b": nodes[least]})


def prefixes(docs: DataFrame) -> DataFrame:
    """``doc_id, n, digest, rare, prefix`` of every document, see :meth:`Frequent.first`."""
    frequent = None
    for _ in range(2):
        counts = docs.select("text").mapInArrow(_count(frequent), "shingle long, n long")
        found = Frequent.of(counts.groupBy("shingle").agg(F.sum("n").alias("n")))
        frequent = found if frequent is None else frequent.with_(found)
    return docs.mapInArrow(_prefixes(frequent), "doc_id long, n long, digest binary, rare long, prefix array<long>")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: its set's size and the smallest identifier it is linked to.

    Links join documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8,
    and components are what links connect. A text of one to four words is one shingle; null texts and
    texts without words have none, are linked with nothing and are their own component. Rows that
    repeat an identifier count as linked with each other. Other columns are ignored. An empty table
    gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = stored(prefixes(docs), "prefixes")
    filled = described.filter("digest is not null and doc_id is not null")
    # One struct, so that all uses of the prefixes read the same shuffle.
    own = F.first(F.struct("n", "rare", "prefix")).alias("own")
    sets = filled.groupBy("digest").agg(F.min("doc_id").alias("node"), own)
    families = connected_components(_candidates(sets.select("node", "own.*")))
    sized = filled.select(F.col("doc_id").alias("node"), "n").join(families, "node")
    components = connected_components(_links(docs, sized.withColumnRenamed("component", "family")))
    named = sets.select("digest", "node").join(components, "node", "left")
    named = named.select("digest", F.coalesce("component", "node").alias("component_id"))
    return described.join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _candidates(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` such that any two similar sets are connected by them."""
    least = F.ceil(F.col("n") * SIMILAR / 100)
    first = sets.select("node", "n", "rare", F.posexplode("prefix").alias("place", "shingle"))
    level = F.greatest(F.col("place") - (F.col("n") - least) + 1, F.lit(1))
    # Most shingles have one holder and end here, so their rows are kept narrow: size and level share a number.
    is_rare = (F.col("place") < F.col("rare")).alias("is_rare")
    first = first.select("shingle", "node", (F.col("n") * 8 + level).alias("size_level"), is_rare)
    # Rare shingles, nearly all, are shuffled once. Others may have a great share of all documents as
    # holders, so they are counted before the shuffle and joined with their counts.
    rare, others = first.filter("is_rare").drop("is_rare"), first.filter("not is_rare").drop("is_rare")
    same = Window.partitionBy("shingle")
    rare = rare.withColumn("holders", F.count("*").over(same)).withColumn("hub", F.min("node").over(same))
    holders = others.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("node").alias("hub")).filter("holders > 1")
    shared = rare.filter("holders > 1").union(others.join(holders, "shingle"))
    shared = shared.withColumn("n", F.floor(F.col("size_level") / 8))
    shared = shared.withColumn("level", (F.col("size_level") % 8).cast("int")).withColumn("least", least)
    shared = stored(shared.drop("size_level"), "shared_shingles")
    # All holders of a frequent shingle are candidates of each other: a star connects them.
    stars = shared.filter(F.col("holders") > FREQUENT).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    few = shared.filter(F.col("holders") <= FREQUENT).drop("hub")
    cost = F.sum(F.when(F.col("level") == 1, F.col("holders") - 1)).over(Window.partitionBy("node"))
    asked = F.lit(1)
    for limit in DEAR:
        asked += (F.col("cost") > limit).cast("int")
    few = few.withColumn("cost", cost).withColumn("asked", F.least(asked, F.col("least")).cast("int"))
    few = few.select("shingle", "node", "n", "level", "asked")
    other = few.toDF("shingle", "node_b", "n_b", "level_b", "asked_b")
    ask = F.least("asked", "asked_b")
    pairs = (
        few.join(other, "shingle")
        .filter(F.col("node") < F.col("node_b"))
        .filter((100 * F.col("n") >= SIMILAR * F.col("n_b")) & (100 * F.col("n_b") >= SIMILAR * F.col("n")))
        .filter(F.greatest("level", "level_b") <= ask)
        .groupBy(F.col("node").alias("a"), F.col("node_b").alias("b"))
        .agg(F.count("*").alias("shared"), F.first(ask).alias("ask"))
        .filter("shared >= ask")
    )
    return stars.union(pairs.select("a", "b"))


def _links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Compare the sets of each family exactly; returns links ``a, b`` that connect what is similar.

    ``members`` has ``node, n, family``. Tiles are planned from it alone, so the sets move only twice:
    to meet the plan, and to their tiles.
    """
    members = stored(members, "families")
    bit = lambda node: F.pmod(F.xxhash64(node), F.lit(MAP_BITS)).cast("long")
    maybe = np.zeros(MAP_BITS // 8, np.uint8)
    number = bit("node") + 1  # Spark's bitmaps count from 1
    parts = members.groupBy(F.bitmap_bucket_number(number).alias("part"))
    for part, bits in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(number))).collect():
        maybe[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    packed = docs.select(bit("doc_id").alias("bit"), "doc_id", "text").filter("doc_id is not null")
    packed = packed.mapInArrow(_packed(maybe), "node long, n long, shingles binary")
    # Large families are dealt into blocks by size; a tile holds two blocks whose sizes can be similar.
    sizes = members.groupBy("family", "n").agg(F.count("*").alias("same"))
    before = Window.partitionBy("family").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("family", "n", "same", F.coalesce(F.sum("same").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.pmod(F.xxhash64("node"), F.col("same"))
    placed = members.select("family", "n", "node").join(sizes, ["family", "n"])
    placed = placed.select("family", "n", "node", F.floor(place / (TILE // 2)).alias("block"))
    blocks = placed.groupBy("family", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = blocks.toDF("family", "block_b", "low_b", "high_b")
    tiles = blocks.join(other, "family").filter(
        (F.col("block") <= F.col("block_b")) & (100 * F.col("high") >= SIMILAR * F.col("low_b"))
    )
    # A block meets itself in any of its other tiles.
    alone = F.count("*").over(Window.partitionBy("family", "block")) == 1
    tiles = tiles.withColumn("alone", alone).filter("block != block_b or alone")
    tile = F.struct("family", "block", "block_b").alias("tile")
    sides = tiles.select("family", "block", tile).union(tiles.filter("block != block_b").select("family", "block_b", tile))
    dealt = placed.distinct().join(sides, ["family", "block"]).select("node", "n", "tile")
    return (
        packed.join(dealt, ["node", "n"])
        .select("tile", "node", "shingles")
        .groupBy("tile")
        .applyInPandas(_classes, "a long, b long")
        .filter("a != b")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The classes of similar documents among all documents."""
    return similar_documents(read(spark, folder, "documents"))
