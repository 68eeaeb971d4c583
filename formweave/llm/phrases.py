"""Phrases whose words belong together, counted in a dictionary of text chunks.

Texts are cut where the words themselves say so, hence alike wherever a passage stands. Each chunk
reaches three words into the next one, so every phrase of up to four words lies whole in a chunk, and
it is counted only in the chunk in which it starts before that overlap. Equal chunks are stored once with
their number, and phrases are counted in the distinct chunks, weighted by it.

Words are counted first. A longer phrase is counted only if both phrases that it consists of, without
its last and without its first word, are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formweave.llm.tables import read, stored
from formweave.llm.words import Words, mixed, powers, slices

LONGEST = 4
#: A chunk ends, on average, after this many words.
CHUNK_WORDS = 24
#: Bits of the map by which tasks tell frequent phrases; a wrong yes costs only time.
MAP_BITS = 1 << 26
_BYTES = np.arange(256)
#: Bytes that end a piece of text, which no phrase crosses: line breaks and punctuation.
ENDS_PIECE = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
IN_PHRASE_WORD = ~(ENDS_PIECE | np.isin(_BYTES, [9, 32]))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of spans as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lang and text to distinct chunks, the words at their end that the next chunk has too, and their number."""
    for batch in batches:
        for at, texts in slices(batch.column(1)):
            words = Words(texts, IN_PHRASE_WORD)
            if not len(words):
                continue
            pairs = words.hashes + np.roll(words.hashes, 1) * np.uint64(3)
            first = np.zeros(len(words), bool)
            first[mixed(pairs) < np.uint64(2**64 // CHUNK_WORDS)] = True
            last_word = np.repeat(words.bounds[1:], np.diff(words.bounds)) - 1
            first[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
            begin = np.flatnonzero(first)
            own_end = np.append(begin[1:], len(words)) - 1
            end = np.minimum(own_end + LONGEST - 1, last_word[begin])
            langs = batch.column(0).slice(at, len(texts)).take(pa.array(np.searchsorted(words.bounds, begin, "right") - 1))
            chunks = _strings(words.lower, words.starts[begin], words.ends[end])
            table = pa.table([langs, chunks, pa.array((end - own_end).astype(np.int32))], ["lang", "chunk", "beyond"])
            table = table.group_by(["lang", "chunk", "beyond"]).aggregate([([], "count_all")])
            yield from table.rename_columns(["lang", "chunk", "beyond", "number"]).to_batches()


class _Phrases:
    """Hashes of the phrases of distinct chunks, by the word at which they start."""

    def __init__(self, langs: pa.Array, chunks: pa.Array, beyond: np.ndarray, numbers: np.ndarray):
        self.words = words = Words(chunks, IN_PHRASE_WORD)
        counts = np.diff(words.bounds)
        names = langs.dictionary_encode()
        seeds = np.array([int.from_bytes(sha256(name.encode()).digest()[:8]) for name in names.dictionary.to_pylist()], np.uint64)
        self.langs, self.text = langs, np.repeat(np.arange(len(chunks)), counts)
        self.hashes = mixed(words.hashes ^ seeds[names.indices.to_numpy()][self.text])
        self.number = numbers[self.text]
        self.own = np.arange(len(words)) < (words.bounds[1:] - beyond)[self.text]
        # Words that continue the phrase of the word before them.
        ends = np.concatenate([[0], np.cumsum(ENDS_PIECE[words.data])])
        self.follows = np.zeros(len(words) + 1, bool)
        self.follows[1:-1] = ends[words.starts[1:]] == ends[words.ends[:-1]]
        self.follows[words.bounds] = False

    def of(self, n: int) -> np.ndarray:
        """The hash of the ``n`` words from each word on, also where they form no phrase."""
        if n == 1:
            return self.hashes
        total = np.full(len(self.hashes), n, np.uint64)
        for i, weight in enumerate(powers(n + 1)[1:]):
            total[: max(len(total) - i, 0)] += self.hashes[i:] * weight
        return mixed(total)

    def starts(self, n: int, frequent: np.ndarray) -> np.ndarray:
        """Where phrases of ``n`` words start that their chunk counts and whose shorter phrases may be frequent."""
        at = np.flatnonzero(self.own & self.follows[1:])
        for i in range(2, n):
            at = at[self.follows[at + i]]
        parts = may_have(frequent, self.of(n - 1))
        return at[parts[at] & parts[at + 1]]


def may_have(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in a map of them, with a few wrong yeses."""
    bit = hashes & np.uint64(MAP_BITS - 1)
    return (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def map_of(keys: DataFrame) -> np.ndarray:
    """A map of fixed size of the hashes in the column ``key``."""
    number = F.pmod("key", F.lit(MAP_BITS)) + 1  # Spark's bitmaps count from 1
    parts = keys.groupBy(F.bitmap_bucket_number(number).alias("part"))
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for part, bits in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(number))).toLocalIterator():
        out[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[_Phrases]:
    """The phrases of a dictionary with columns lang, chunk, beyond and number."""
    for batch in batches:
        for at, chunks in slices(batch.column(1)):
            langs, _, beyond, number = (c.slice(at, len(chunks)) for c in batch.columns)
            yield _Phrases(langs, chunks, beyond.to_numpy(), number.to_numpy())


def _summed(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sum of their numbers, and a place of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    totals = np.add.reduceat(numbers[order], first) if len(first) else numbers[:0]
    return keys[first], totals, order[first]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found in _each(batches):
        own = np.flatnonzero(found.own)
        keys, totals, place = _summed(found.hashes[own], found.number[own])
        at, words = own[place], found.words
        columns = [found.langs.take(pa.array(found.text[at])), _strings(words.data, words.starts[at], words.ends[at])]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(keys.view(np.int64)), pa.array(totals)], ["lang", "phrase", "key", "a"])


def _phrase_counts(n: int, frequent: np.ndarray):
    """From the dictionary to its phrases of ``n`` words, where ``frequent`` maps those of a word less."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _each(batches):
            at = found.starts(n, frequent)
            keys, totals, _ = _summed(found.of(n)[at], found.number[at])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(totals)], ["key", "a"])

    return counts


def _phrase_parts(frequent: list[np.ndarray]):
    """From the dictionary to the two shorter phrases of each frequent one; ``frequent[n]`` maps those of n + 1 words."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _each(batches):
            for n in range(2, len(frequent) + 1):
                at, keys, shorter = found.starts(n, frequent[n - 2]), found.of(n), found.of(n - 1)
                at = at[may_have(frequent[n - 1], keys[at])]
                keys, first = np.unique(keys[at], return_index=True)
                columns = [np.full(len(keys), n), *(k.view(np.int64) for k in (keys, shorter[at[first]], shorter[at[first] + 1]))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["words", "key", "left", "right"])

    return parts


def dictionary(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The distinct chunks of all texts, with their number: ``lang, chunk, beyond, number``."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    chunks = texts.mapInArrow(_chunked, "lang string, chunk string, beyond int, number long")
    return chunks.groupBy("lang", "chunk", "beyond").agg(F.sum("number").alias("number"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z are lower-cased. Words are separated by spaces and tabs, and phrases of two to four of them end
    at line breaks and ``. , ; : ! ?``. A phrase that occurs ``a >= least`` times is cut where its parts,
    which occur ``l`` and ``r`` times, make ``2000000 * a / (l + r)`` smallest; rounded down, this is
    its score. ``n`` counts the words of the language. A phrase is left out if a longer one contains it
    and occurs at least 0.8 times as often. Equal scores are ranked by ``a``, then by the phrase's bytes.

    Null languages count as ``und``; null and empty texts have no phrases. Repeated rows count each time.
    Other columns are ignored. An empty table gives no rows. Phrases are told apart by 64-bit hashes.
    """
    chunks = stored(dictionary(docs, text_col, lang_col), "chunks")
    words = chunks.mapInArrow(_word_counts, "lang string, phrase string, key long, a long")
    words = stored(words.groupBy("lang", "phrase").agg(F.first("key").alias("key"), F.sum("a").alias("a")), "words")
    counts = [words.filter(F.col("a") >= least)]
    frequent = [map_of(counts[0])]
    for n in range(2, LONGEST + 1):
        found = chunks.mapInArrow(_phrase_counts(n, frequent[-1]), "key long, a long")
        counts.append(stored(found.groupBy("key").agg(F.sum("a").alias("a")).filter(F.col("a") >= least), "phrases"))
        frequent.append(map_of(counts[-1]))
    parts = chunks.mapInArrow(_phrase_parts(frequent), "words long, key long, left long, right long")
    parts = stored(parts.groupBy("words", "key").agg(F.first(F.struct("left", "right")).alias("of")), "phrase_parts")
    # How often the first words of a phrase occur, for each number of them, and likewise the last.
    own = F.array("a")
    phrases = [counts[0].select("*", F.col("phrase").alias("last"), own.alias("firsts"), own.alias("lasts"))]
    for n in range(2, LONGEST + 1):
        left = phrases[-1].select(F.col("key").alias("left"), "lang", "phrase", "firsts")
        right = phrases[-1].select(F.col("key").alias("right"), "last", "lasts")
        longer = counts[n - 1].join(parts.filter(F.col("words") == n).select("key", "of.*"), "key")
        longer = longer.join(left, "left").join(right, "right").select(
            "key", "left", "right", "lang", "a", "last",
            F.concat_ws(" ", "phrase", "last").alias("phrase"),
            F.concat("firsts", own).alias("firsts"), F.concat("lasts", own).alias("lasts"),
        )
        phrases.append(stored(longer, "longer_phrases"))
    return _ranked(phrases[1:], words.groupBy("lang").agg(F.sum("a").alias("n")), top)


def _ranked(phrases: list[DataFrame], totals: DataFrame, top: int) -> DataFrame:
    """Score phrases, given by their number of words, and rank those that no longer one stands for."""
    rows = []
    for shorter, longer in zip(phrases, [*phrases[1:], None]):
        if longer is not None:
            # The longest phrases are no more frequent than those between, so one word more decides.
            within = longer.select(F.col("left").alias("key"), "a").union(longer.select("right", "a"))
            within = within.groupBy("key").agg(F.max("a").alias("longer"))
            shorter = shorter.join(within, "key", "left").filter("longer is null or 5 * longer < 4 * a")
        rows.append(shorter.select("lang", "phrase", "a", "firsts", "lasts"))
    # Decimals, as products may exceed 64 bits.
    cut = F.expr(
        """array_min(transform(sequence(1, size(firsts) - 1), k -> named_struct(
            'score', 2000000 * cast(a as decimal(20, 0)) div (cast(firsts[k - 1] as decimal(20, 0)) + lasts[size(lasts) - k - 1]),
            'k', k, 'l', firsts[k - 1], 'r', lasts[size(lasts) - k - 1])))"""
    )
    scored = reduce(DataFrame.union, rows).withColumn("cut", cut).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents, by language."""
    return collocations(read(spark, folder, "documents"))
