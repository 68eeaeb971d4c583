"""Document fingerprints by consistent weighted sampling of words.

A document is its distinct words, weighted by how often each occurs. For each sample, a word draws two
gamma variates and a uniform one from its hash. They round the logarithm of its weight down to a grid
of its own and give the word a value; the word of least value wins, together with its grid point. Two
documents have the same winner with a probability that equals their generalised Jaccard similarity:
the sum of the lesser weights over the sum of the greater ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formweave.llm.tables import read, stored
from formweave.llm.words import Words, mixed, slices

#: Winners per fingerprint; each is kept as one byte, which different winners share once in 256 times.
SAMPLES = 128
_CHANCE = 1 / 256


#: Words worked on at once, so that their numbers stay in the processor's cache.
_AT_ONCE = 1 << 13
_LOW, _HALF, _BYTE = np.uint64(2**32 - 1), np.uint64(32), np.uint64(56)


def _gamma(bits: np.ndarray) -> np.ndarray:
    """A gamma variate of shape 2 from each hash: less the logarithm of the product of two uniform numbers."""
    product = ((bits >> _HALF).astype(np.float64) + 0.5) * ((bits & _LOW).astype(np.float64) + 0.5)
    return np.float32(64 * np.log(2)) - np.log(product.astype(np.float32))


def _keys(words: np.ndarray, log_weights: np.ndarray, sample: int) -> np.ndarray:
    """What weighted words, given by their hashes, draw for a sample: the value, then 8 bits that name word and grid point."""
    salt = np.uint64((2 * sample + 1) * 0x9E3779B97F4A7C15 % 2**64)
    first = mixed(words + salt)
    second = mixed(first + salt)
    r, c = _gamma(first), _gamma(second)
    beta = (first ^ second * salt >> _HALF).astype(np.uint32).astype(np.float32) * np.float32(2**-32)
    step = np.floor(log_weights / r + beta)
    value = np.log(c) - r * (step - beta + np.float32(1))
    name = (words * salt + step.astype(np.int64).view(np.uint64) * first) >> _BYTE
    # Values that win lie far within these limits.
    return ((value.clip(-99, 20) + np.float32(100)) * np.float32(2**17)).astype(np.uint32) << np.uint32(8) | name.astype(np.uint32)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The winners of each text as a row of bytes; rows of texts without words are zeros."""
    words = Words(texts)
    counts = np.diff(words.bounds)
    winners = np.zeros((len(texts), SAMPLES), np.uint8)
    if not len(words):
        return winners
    vocabulary, word = np.unique(words.hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), counts)
    own, weight = np.unique(owner * len(vocabulary) + word, return_counts=True)
    filled = np.flatnonzero(counts)
    first = np.searchsorted(own, filled * len(vocabulary))
    # What a word draws depends on the word and its weight alone, so each such pair is worked out once.
    pairs, pair = np.unique((own % len(vocabulary)) << 32 | weight, return_inverse=True)
    word, log_weight = vocabulary[pairs >> 32], np.log(pairs & 0xFFFFFFFF).astype(np.float32)
    keys = np.empty(len(pairs), np.uint32)
    for sample in range(SAMPLES):
        for at in range(0, len(pairs), _AT_ONCE):
            part = slice(at, at + _AT_ONCE)
            keys[part] = _keys(word[part], log_weight[part], sample)
        winners[filled, sample] = np.minimum.reduceat(keys.take(pair), first) & np.uint32(0xFF)
    return winners


def likeness(a: np.ndarray, b: np.ndarray, a_empty: np.ndarray, b_empty: np.ndarray) -> np.ndarray:
    """Estimated similarity, 0 to 1, of the texts behind two rows of fingerprints; texts without words are alike."""
    same = ((a == b).mean(1) - _CHANCE) / (1 - _CHANCE)
    return np.where(a_empty | b_empty, (a_empty & b_empty).astype(float), same.clip(0, 1))


DESCRIBED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_NAMES = [field.split()[0] for field in DESCRIBED.split(", ")]


def _described(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    """Describe all texts but the last, which only follows the one before it."""
    n = len(ids)
    quarters = [len(t) // 4 for t in texts[:n]]
    edited = [t[: len(t) - q] + after[:q] for t, after, q in zip(texts, texts[1:], quarters)]
    found = fingerprints(pa.array([*texts, *edited], pa.large_string()))
    empty = ~found.any(1)
    own, after, new = slice(0, n), slice(1, n + 1), slice(n + 1, None)
    hexes = [["" if e else row.tobytes().hex() for row, e in zip(found[part], empty[part])] for part in (own, new)]
    digests = [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    near = [likeness(found[own], found[part], empty[own], empty[part]) for part in (new, after)]
    columns = [pa.array(map(len, texts[:n]), pa.int64()), pa.array(digests, pa.string()), *[pa.array(h, pa.string()) for h in hexes]]
    return pa.RecordBatch.from_arrays([ids, *columns, *map(pa.array, near)], _NAMES)


def _parts_of_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe sorted documents; the last has no next one here, so it and the first are handed on as texts."""
    number, last_id, last = 0, None, None
    described = pa.schema([*_EMPTY.schema, ("part", pa.int32()), ("head", pa.string()), ("tail", pa.string())])

    def edge(kind: str, doc_id: int | None, text: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"doc_id": doc_id, "part": number, kind: text}], described)

    for whole in batches:
        for at, column in slices(whole.column(2)):
            ids, texts = whole.column(1).slice(at, len(column)), column.to_pylist()
            if last is None:
                number = whole.column(0)[0].as_py()
                yield edge("head", None, texts[0])
            else:
                ids, texts = pa.concat_arrays([pa.array([last_id], pa.int64()), ids]), [last, *texts]
            if len(texts) > 1:
                done = _described(ids.slice(0, len(ids) - 1), texts)
                yield pa.RecordBatch.from_arrays([*done.columns, *[pa.nulls(done.num_rows, f.type) for f in list(described)[-3:]]], schema=described)
            last_id, last = ids[-1].as_py(), texts[-1]
    if last is not None:
        yield edge("tail", last_id, last)


def _last_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _described(pa.array([row["doc_id"]], pa.int64()), [row["tail"], row["head"]])


_EMPTY = _described(pa.array([], pa.int64()), [""])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it: one row per row of ``docs``.

    The edited text has its last quarter of characters replaced by the first ones of the next document,
    in ascending order of identifiers, null first; the first document follows the last. ``near_edited``
    and ``near_next`` tell how alike a document's fingerprint is to that of its edited text and to the
    next document's. Words are told apart whatever the case of A-Z. Null texts count as empty. A text
    without words has an empty fingerprint, like only to others such. Rows that repeat an identifier
    are ordered by a hash of their text. Other columns are ignored, and an empty table gives no rows.

    Texts move once, to be sorted. Only the first and last document of each sorted part are stored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    table = stored(ordered.mapInArrow(_parts_of_sorted, f"{DESCRIBED}, part int, head string, tail string"), "fingerprints")
    # One narrow row per part of the table, so their order is cheap to find.
    parts = table.filter("tail is not null").select("part")
    following = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy()))
    parts = parts.select("part", following.alias("next"))
    heads = table.filter("head is not null").select(F.col("part").alias("next"), "head")
    tails = table.filter("tail is not null").select("part", "doc_id", "tail")
    last = tails.join(parts, "part").join(heads, "next").select("doc_id", "tail", "head")
    return table.filter("part is null").select(_NAMES).union(last.mapInArrow(_last_of_parts, DESCRIBED))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprints of all documents."""
    return fingerprint_documents(read(spark, folder, "documents"))
