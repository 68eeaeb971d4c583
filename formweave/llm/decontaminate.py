"""Benchmark decontamination by embedding edit distance into Hamming distance.

A random walk copies the words of a passage to the output and now and then repeats one; whether it
moves on depends only on the step and the word. After an edit two walks soon fall into step again,
so passages a few edits apart agree at most places of their outputs. Samples of a few places are
compared for every item-sized window of a document that may hold the item, and the windows found go
through an exact edit-distance comparison.

Windows are laid where a document has one of an item's anchors. An item has one more anchor than
the edits allowed, so at least one survives in any passage to be found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from formweave.llm.tables import read
from formweave.llm.words import IN_PLAIN_WORD, Words, mixed, slices

#: Places compared in one sample, and walks with random choices of their own.
PLACES, WALKS = 3, 8
_FILTER_BITS = 20
_ONE = 1 << 24


class Items:
    """The benchmark items as word hashes, with their anchors and samples; small enough for every task."""

    def __init__(self, ids: list[int], texts: list[str], most_edits: float, recall: float):
        words = Words(pa.array(texts, pa.string()), IN_PLAIN_WORD)
        self.ids, self.hashes = np.array(ids, np.int64), words.hashes
        self.first, self.n = words.bounds[:-1], np.diff(words.bounds)
        self.edits = np.floor(self.n * most_edits + 1e-9).astype(int)
        sizes = words.ends - words.starts
        anchors = []
        for i, (first, n) in enumerate(zip(self.first, self.n)):
            # Long words are rare ones.
            longest = np.argsort(-sizes[first : first + n], kind="stable")[: self.edits[i] + 1]
            anchors += [(self.hashes[first + at], i, at) for at in longest]
        anchors.sort()
        self.anchor = np.array([a[0] for a in anchors], np.uint64)
        self.anchor_item = np.array([a[1] for a in anchors], int)
        self.anchor_at = np.array([a[2] for a in anchors], int)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.anchor & np.uint64((1 << _FILTER_BITS) - 1)] = True
        self.samples = self._enough_samples(recall)
        every = np.arange(len(ids))
        self.keys = self.sample(self.hashes, self.first, every)

    def _enough_samples(self, recall: float) -> int:
        """The least number of samples per walk that finds the wanted share of items with all edits allowed."""
        rng = np.random.default_rng(1)
        every = np.arange(len(self.ids))
        edited, first = [], []
        for i in every:
            own = self.hashes[self.first[i] : self.first[i] + self.n[i]].copy()
            for at in rng.permutation(len(own))[: self.edits[i]]:
                own[at] = rng.integers(1, 2**63)
            if self.edits[i] > 1:  # one word dropped and one put in
                own = np.insert(np.delete(own, rng.integers(len(own))), rng.integers(len(own)), 1)
            first.append(sum(map(len, edited)))
            edited.append(own)
        edited = np.concatenate([*edited, np.zeros(0, np.uint64)])
        for self.samples in (1, 2, 4, 8, 16, 32):
            found = self.sample(edited, np.array(first, int), every) == self.sample(self.hashes, self.first, every)
            if found.any(axis=0).sum() >= recall * len(every):
                break
        return self.samples

    def sample(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Hashed samples of the walks over the windows at ``starts``, each as long as its item."""
        n, each = self.n[items], np.arange(len(items))
        steps = 2 * int(n.max(initial=1))
        keys = []
        for walk in range(WALKS):
            rng = np.random.default_rng(walk)
            turns = rng.integers(1, 2**63, steps, dtype=np.uint64) | np.uint64(1)
            at, path = np.zeros(len(items), int), np.empty((steps, len(items)), np.uint64)
            for step in range(steps):
                where = starts + at
                word = np.where((at < n) & (where >= 0) & (where < len(words)), words[where.clip(0, len(words) - 1)], 0)
                path[step] = word
                at += (word * turns[step] >> np.uint64(63)).astype(int)
            for places in np.random.default_rng(100 + walk).random((self.samples, PLACES)):
                key = np.zeros(len(items), np.uint64)
                for place in places:
                    key = mixed(key + path[(place * 2 * n).astype(int), each])
                keys.append(key)
        return np.array(keys)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item number, edits, and the first and last character of each passage found."""
        words = Words(texts, IN_PLAIN_WORD)
        if not len(words) or not len(self.anchor):
            return
        hashes = words.hashes
        at = np.flatnonzero(self.maybe[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
        low, high = np.searchsorted(self.anchor, hashes[at]), np.searchsorted(self.anchor, hashes[at], "right")
        times = high - low
        nth = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
        at, items = np.repeat(at, times), self.anchor_item[nth]
        windows = np.unique(np.stack([items, at - self.anchor_at[nth], np.searchsorted(words.bounds, at, "right") - 1]), axis=1)
        for part in np.array_split(windows, -(-windows.shape[1] // 20_000) or 1, axis=1):
            items, starts, owners = part
            if not len(items):
                continue
            close = (self.sample(hashes, starts, items) == self.keys[:, items]).any(axis=0)
            found = set()
            for item, start, owner in zip(items[close], starts[close], owners[close]):
                extra = self.edits[item]
                first = max(start - extra, words.bounds[owner])
                last = min(start + self.n[item] + extra, words.bounds[owner + 1])
                own = self.hashes[self.first[item] : self.first[item] + self.n[item]]
                if np.isin(own, hashes[first:last]).sum() < len(own) - extra:
                    continue  # each edit changes one word at most
                edits, begin, end = closest(own, hashes[first:last])
                if edits <= extra and end > begin:
                    found.add((int(owner), int(item), edits, int(first + begin), int(first + end)))
            for owner, item, edits, begin, end in sorted(found):
                text = words.data[words.offsets[owner] : words.ends[end - 1]]
                letters = np.cumsum((text & 0xC0) != 0x80)  # characters up to each byte
                yield owner, item, edits, int(letters[words.starts[begin] - words.offsets[owner]]) - 1, int(letters[-1])


def closest(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The fewest edits that turn ``item`` into a run of ``words``, and where that run begins and ends."""
    places = np.arange(len(words) + 1)
    best = places.copy()  # edits so far times _ONE, plus where the run begins
    for word in item:
        put = np.minimum(best[:-1] + np.where(words == word, 0, _ONE), best[1:] + _ONE)
        best = np.concatenate([[best[0] + _ONE], put])
        best = np.minimum.accumulate(best - places * _ONE) + places * _ONE
    end = int(best.argmin())
    return int(best[end]) // _ONE, int(best[end]) % _ONE, end


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    most_edits: float = 0.2,
    recall: float = 0.99,
    least_words: int = 5,
    block_items: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find passages of documents that are benchmark items with up to ``most_edits`` of their words edited.

    Case and punctuation do not count. Returns ``doc_id, item_id, edits, from_char, to_char``, one row
    per passage; documents without any are absent. Null and empty texts hold nothing, and items of
    fewer than ``least_words`` words are no passages and are left out. Repeated rows each give their
    own passages. ``benchmark`` has ``item_id, text``; its items are sent to all tasks in blocks of
    ``block_items``, and every block is compared with all documents.
    """
    rows = benchmark.select("item_id", "text").dropna().distinct().orderBy("item_id", "text").toLocalIterator()
    blocks, found = [[]], None
    for row in rows:
        if len(blocks[-1]) == block_items:
            blocks.append([])
        blocks[-1].append(row)
    for block in blocks:
        sizes = np.diff(Words(pa.array([r["text"] for r in block], pa.string()), IN_PLAIN_WORD).bounds)
        block = [r for r, n in zip(block, sizes) if n >= least_words]
        items = Items([r["item_id"] for r in block], [r["text"] for r in block], most_edits, recall)
        part = docs.select(id_col, text_col).mapInArrow(_searcher(items), "doc_id long, item_id long, edits int, from_char int, to_char int")
        found = part if found is None else found.unionByName(part)
    return found


def _searcher(items: Items):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            for at, texts in slices(batch.column(1)):
                rows = list(items.search(texts))
                if rows:
                    owner, item, *others = map(list, zip(*rows))
                    columns = [ids.take(pa.array([at + i for i in owner])), pa.array(items.ids[item]), *[pa.array(x, pa.int32()) for x in others]]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "from_char", "to_char"])

    return search


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of all documents that is a benchmark item."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
