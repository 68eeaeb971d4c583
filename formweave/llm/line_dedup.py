"""Removing passages of several lines that repeat anywhere in a corpus.

A rolling hash over the hashes of a document's lines chooses boundaries: places where it is lower than
at a place beside it. Whatever stands around a passage, at least one of any two neighbouring places
in it is a boundary. The lines that the rolling hash sees there form a chunk, and so does any long
line. Only chunk digests are shuffled to find the repeated ones. Each repeated chunk is then
compared byte by byte with its first occurrence, which stays, and the comparison goes on into the
neighbouring lines as long as they agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.tables import read, stored
from formweave.llm.words import Words, mixed, slices, span_hashes

#: A passage of so many words may be removed even if it is a single line.
LONG = 50
WORD = re.compile(r"[^\x20\x09-\x0D]+")
CHUNKS = "key struct<doc_id: long, text_hash: long>, first int, last int, high long, low long"


def line_chunks(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text number, first and last line, and two digests of each chunk; empty lines are passed over."""
    words = Words(texts)
    data = words.data
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    # A line break at the end of a text opens one more line, which lies before the next text's first.
    owner = np.sort(np.concatenate([np.arange(len(texts)), np.searchsorted(words.offsets, breaks, "right") - 1]))
    ends = np.sort(np.concatenate([words.offsets[1:], breaks]))
    number = np.arange(len(starts)) - np.searchsorted(owner, owner)
    filled = ends > starts
    starts, ends, owner, number = starts[filled], ends[filled], owner[filled], number[filled]
    hashes = np.array([span_hashes(data, starts, ends, seed) for seed in (1, 2)])
    n_words = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)

    gap = np.diff(number).astype(np.uint64)
    rolling = mixed(hashes[:, 1:] + mixed(hashes[:, :-1] + gap))
    here = rolling[0]
    beside = np.full(len(here) + 2, np.iinfo(np.uint64).max)
    inside = owner[1:] == owner[:-1]
    beside[1:-1][inside] = here[inside]
    long = n_words >= LONG
    boundary = (here <= beside[:-2]) | (here <= beside[2:]) | (n_words[1:] + n_words[:-1] >= LONG)
    pair = np.flatnonzero(inside & boundary & ~long[1:] & ~long[:-1])
    alone = np.flatnonzero(long)
    first, last = np.concatenate([pair, alone]), np.concatenate([pair + 1, alone])
    digests = np.concatenate([rolling[:, pair], hashes[:, alone]], axis=1)
    return owner[first], number[first], number[last], digests[0], digests[1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From key and text to the chunks of each text."""
    for batch in batches:
        for at, texts in slices(batch.column(1)):
            owner, first, last, *digests = line_chunks(texts)
            columns = [batch.column(0).take(pa.array(at + owner)), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
            columns += [pa.array(d.view(np.int64)) for d in digests]
            yield pa.RecordBatch.from_arrays(columns, ["key", "first", "last", "high", "low"])


def _removable(lines: list[str]) -> bool:
    """Whether a repeated passage goes: three lines that are not empty, or as many words as a long line has."""
    return sum(map(bool, lines)) >= 3 or sum(len(WORD.findall(line)) for line in lines) >= LONG


def _without(text: str, cuts: list[dict]) -> tuple[str, int]:
    """``text`` without the lines that agree with the kept copies, and the number of lines removed.

    A cut has the lines of a kept copy, the line of ``text`` that the first of them faces, and the
    chunks that both have by their digests. What agrees around such a chunk goes.
    """
    lines = text.split("\n")
    gone = np.zeros(len(lines), bool)
    for cut in cuts:
        begin = max(cut["faces"], 0)
        pairs = zip(lines[begin:], cut["lines"][begin - cut["faces"] :])
        agree = np.array([False, *[own == kept for own, kept in pairs], False])
        differ = np.flatnonzero(~agree) + begin - 1
        first = np.array([c["first"] for c in cut["chunks"]])
        after = np.searchsorted(differ, first)
        whole = differ[after] > np.array([c["last"] for c in cut["chunks"]])  # else two texts with one digest
        for i in np.unique(after[whole]):
            passage = slice(differ[i - 1] + 1, differ[i])
            gone[passage] |= _removable(lines[passage])
    return "\n".join(line for line, out in zip(lines, gone) if not out), int(gone.sum())


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From doc_id, text and cuts to doc_id, the text that stays and the number of lines removed."""
    for whole in batches:
        for at in range(0, whole.num_rows, 200):
            batch = whole.slice(at, 200)
            rows = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            texts, removed = zip(*[_without(t, cuts) if cuts else (t, 0) for t, cuts in rows])
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "lines_removed"])


def remove_repeated_lines(
    docs: DataFrame, context: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove repeated passages of three or more lines that are not empty, or of at least 50 words in fewer.

    The occurrence with the smallest identifier, and in it the first, stays. Returns one row per
    input row: ``doc_id, text, lines_removed``. Neighbouring lines are compared up to ``context``
    lines away from a repeated chunk. Repeated rows count as one document; null and empty texts come
    back as they are; other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    keyed = docs.select(F.struct(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("key"), F.col(text_col).alias("text"))
    chunks = stored(keyed.mapInArrow(_cut, CHUNKS), "line_chunks")
    place = F.struct("key", "first", "last")
    kept = chunks.groupBy("high", "low").agg(F.min(place).alias("kept"), F.max(place).alias("other"))
    kept = kept.filter("kept != other").select("high", "low", "kept")
    repeats = chunks.join(kept, ["high", "low"]).filter(place != F.col("kept"))
    # Chunks at the same distance from their kept copies in one document form one cut.
    shift = (F.col("first") - F.col("kept.first")).alias("shift")
    cuts = repeats.groupBy("key", F.col("kept.key").alias("source"), shift).agg(
        F.collect_list(F.struct("first", "last")).alias("chunks"),
        F.greatest(F.min("kept.first") - context, F.lit(0)).alias("begin"),
        (F.max("kept.last") + context).alias("end"),
    )
    # Each passage is taken once from its document, however many others repeat it.
    passage = ["source", "begin", "end"]
    lines = F.slice(F.split("text", "\n"), F.col("begin") + 1, F.col("end") - F.col("begin") + 1).alias("lines")
    originals = keyed.join(cuts.select(*passage).distinct(), F.col("key") == F.col("source")).select(*passage, lines)
    cut = F.struct("chunks", "lines", (F.col("begin") + F.col("shift")).alias("faces"))
    cuts = cuts.join(originals.dropDuplicates(passage), passage).groupBy("key").agg(F.collect_list(cut).alias("cuts"))
    return (
        keyed.join(cuts, "key", "left")
        .select("key.doc_id", "text", "cuts")
        .mapInArrow(_remove, "doc_id long, text string, lines_removed int")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return remove_repeated_lines(read(spark, folder, "documents"))
