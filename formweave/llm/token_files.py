"""Writing documents as coded token ids, and reading them back.

A token table is a Parquet folder of segments in ascending order of document identifiers. A segment
has the identifiers and lengths of its documents and their ids in independently coded blocks, each
with a checksum, so any segment can be read without the others.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formweave.llm.tables import read
from formweave.llm.token_coder import decode, encode
from formweave.llm.words import IN_WORD, LOWER, slices, text_bytes
from formweave.session import new_run_dir

SEGMENTS = "part int, before long, width int, doc_ids array<long>, lengths array<long>, checks array<long>, blocks array<binary>"
TOKENS = "doc_id long, start long, n_tokens long, ids_crc32 long"
#: Ids after which a segment ends, at the end of a document.
SEGMENT_IDS = 4_000_000
#: Bytes of text encoded at once; a worker takes about 40 times as much memory while it works on them.
TEXT_BYTES = 2_000_000
#: Words whose ids a Python process remembers before it starts afresh.
REMEMBERED = 600_000
#: ASCII letters are 2 and other ASCII characters 3, so that only these two differ by one bit; apostrophes may
#: belong to letters, so they count with characters beyond ASCII, which are never cut off.
KIND = np.array([0 if c > 127 or c == 39 else 2 if chr(c).isalpha() else 3 for c in range(256)], np.uint8)


class WordTokenizer:
    """Ids of texts by way of their words, which repeat.

    Texts are cut at white space and between ASCII letters and other ASCII characters, if the tokenizer
    treats what lies on both sides alike together and apart; else each text is encoded whole.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.width = max(self.tokenizer.get_vocab_size() - 1, 1).bit_length()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        marks = [chr(c) for c in range(33, 127) if not chr(c).isalpha() and chr(c) != "'"]
        cuts = [["ab", mark, "cd"] for mark in marks]
        together = self.whole([*map("".join, cuts), " ab\t\n cd "])
        self.cuts = together == [sum(self.whole(parts), []) for parts in [*cuts, ["ab", "cd"]]]
        letters = [*string.ascii_lowercase, string.ascii_lowercase]
        self.folds = self.whole(letters) == self.whole([x.upper() for x in letters])
        # The vocabulary's own words tell whether plain letters reach the model as they are.
        known = [w for w in map(re.compile("[a-z]+").match, self.tokenizer.get_vocab()) if w][:1000]
        known = [a[0] + b[0] for a, b in zip(known, reversed(known))]
        self.direct = self.whole(known) == list(map(self.plain, known))
        self.forget()

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def plain(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def forget(self) -> None:
        #: The known words, and where the ids of each begin among those of all. Arrow holds a word in a tenth of the
        #: memory that a dictionary of strings takes.
        self.known = pa.array([], pa.string())
        self.begins, self.ids = np.zeros(1, np.int32), np.zeros(0, np.uint32)

    def learn(self, new: pa.Array) -> None:
        # By way of numpy, Arrow makes all strings at once, many times faster than one by one.
        words = new.to_numpy(zero_copy_only=False).tolist()
        direct = [self.direct and w.isascii() and w.isalpha() and w.islower() for w in words]
        others = iter(self.whole([w for w, d in zip(words, direct) if not d]))
        ids = [self.plain(w) if d else next(others) for w, d in zip(words, direct)]
        self.known = pa.concat_arrays([self.known, new])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum([len(i) for i in ids], dtype=np.int32)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in a row, and the range of them that each text has."""
        data, offsets = text_bytes(texts)
        if self.folds:
            data = LOWER[data]
        kind, inside = KIND[data], IN_WORD[data]
        begins = np.ones(len(data), bool)
        # Neighbours are kept together unless one is a letter and the other is another ASCII character.
        begins[1:] = (kind[1:] ^ kind[:-1] == 1) | ~inside[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins[inside])
        before = np.zeros(len(data) + 1, np.int32)
        np.cumsum(inside, out=before[1:])
        kept = before[offsets]
        ends = pa.py_buffer(np.append(starts, kept[-1]).astype(np.int32))
        return pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(data[inside])), np.searchsorted(starts, kept)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by ``end_id``, and the number of each text's ids."""
        if not self.cuts or any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            ids = [[*i, end_id] for i in self.whole(texts.to_pylist())]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.array([len(i) for i in ids], np.int64)
        words, bounds = self.words(texts)
        distinct = words.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.forget()
        numbers = pc.index_in(distinct.dictionary, value_set=self.known)
        new = numbers.is_null()
        numbers = numbers.fill_null(0).to_numpy().copy()
        if pc.any(new).as_py():
            numbers[new.to_numpy(zero_copy_only=False)] = np.arange(pc.sum(new).as_py()) + len(self.known)
            self.learn(distinct.dictionary.filter(new))
        number = numbers[distinct.indices.to_numpy()]
        begins = self.begins[number]
        lengths = self.begins[number + 1] - begins
        # Texts have fewer ids than bytes, and an Arrow column of them less than 2 GB.
        ends = np.zeros(len(lengths) + 1, np.int32)
        np.cumsum(lengths, out=ends[1:])
        at = np.repeat(begins - ends[:-1], lengths)
        at += np.arange(ends[-1], dtype=np.int32)
        sizes = np.diff(ends[bounds]) + 1
        out = np.full(int(ends[-1]) + len(texts), end_id, np.uint32)
        own = np.ones(len(out), bool)
        own[np.cumsum(sizes) - 1] = False
        out[own] = self.ids[at]
        return out, sizes


@lru_cache(maxsize=1)
def tokenizer_of(file: str) -> WordTokenizer:
    """The process's tokenizer, which knows the words of earlier tasks."""
    return WordTokenizer(file)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    order_col: str | None = None,
) -> None:
    """Write a new token table at ``path``.

    Every text is encoded whole and ended by ``end_id``; null counts as empty. Rows are in ascending
    order of ``order_col``, by default the identifiers, null first; rows that are equal in it are in the
    order of a hash of their text.
    An empty table gives an empty one. ``tokenizer_file`` must exist on every executor.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(tokenizer_file)
        doc_ids, lengths, ids, before, part = [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            ids[:] = [np.concatenate(ids)]  # not held twice while they are coded
            blocks, checks = encode(ids[0], tokenizer.width)
            sizes = np.concatenate(lengths)
            values = [part, before, tokenizer.width, pa.concat_arrays(doc_ids), sizes, checks, blocks]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _TYPES)], _NAMES)

        for batch in batches:
            for at, texts in slices(batch.column(2), TEXT_BYTES):
                part = batch.column(0)[0].as_py()
                found, sizes = tokenizer.encode(texts, end_id)
                doc_ids.append(batch.column(1).slice(at, len(texts)))
                lengths.append(sizes)
                ids.append(found)
                if sum(map(len, ids)) >= SEGMENT_IDS:
                    yield segment()
                    before += sum(map(len, ids))
                    doc_ids, lengths, ids = [], [], []
        if doc_ids:
            yield segment()

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.col(order_col or id_col).alias("place"))
    # Without a fixed number of ranges, Spark joins small ones: each segment has a fixed cost.
    (
        rows.repartitionByRange("place")
        .sortWithinPartitions("place", F.xxhash64("text"))
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(segments, SEGMENTS)
        .write.parquet(path)
    )


_NAMES = [field.split()[0] for field in SEGMENTS.split(", ")]
_TYPES = [pa.int32(), pa.int64(), pa.int32()] + [pa.list_(pa.int64())] * 3 + [pa.list_(pa.binary())]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token table: ``doc_id, start, n_tokens, ids_crc32`` per document, from its ids.

    ``start`` counts the ids of all documents before it, and the checksum is of the ids as unsigned
    32-bit little-endian integers. A damaged block fails the read.
    """
    table = spark.read.schema(SEGMENTS).parquet(path)
    # Segments know how many ids of their part come before them, so only the parts are summed up in order.
    ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = table.groupBy("part").agg(F.sum(ids).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    found = table.join(parts, "part").select((F.col("start") + F.col("before")).alias("start"), *_NAMES[2:])
    return found.mapInArrow(_describe, TOKENS)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            segment = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
            lengths = segment["lengths"].values.to_numpy()
            blocks, checks = segment["blocks"].as_py(), segment["checks"].as_py()
            ids = decode(blocks, checks, int(lengths.sum()), segment["width"].as_py())
            ends = np.cumsum(lengths)
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
            columns = [segment["doc_ids"].values, pa.array(segment["start"].as_py() + ends - lengths)]
            columns += [pa.array(lengths), pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, and describe what the files hold."""
    return written_tokens(read(spark, folder, "documents"))


def written_tokens(docs: DataFrame, tokenizer_file: str | None = None, order_col: str | None = None) -> DataFrame:
    """Write ``docs`` to a new token table in the shared folder and read it back."""
    path = new_run_dir(docs.sparkSession, "tokens")
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(docs, path, file, end_id=1, order_col=order_col)
    return read_tokens(docs.sparkSession, path)
