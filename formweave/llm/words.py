"""Words of whole Arrow text columns as numpy arrays: positions, hashes and shingle hashes.

A word is a run of characters other than the space and U+0009 to U+000D, and A-Z count as a-z. The
functions work on the bytes of a column at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: The same without ASCII punctuation, for comparing words whatever stands next to them.
IN_PLAIN_WORD = IN_WORD & ((_BYTES >= 128) | np.array([chr(b).isalnum() for b in _BYTES]))
#: A random odd number for each byte value, the same in every process.
CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """The first ``n`` powers of the base, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and the offsets at which they begin and end. Null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, most_bytes: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Parts of a column with about ``most_bytes`` of text, to bound memory; a longer text is a part of its own."""
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, column.slice(at, end - at)
        at = end


#: Bytes hashed at once, so that the numbers worked on stay in the processor's cache.
_AT_ONCE = 1 << 17
#: The base's inverse modulo 2**64.
_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_TABLES: list[np.ndarray] = []


def _both_powers(n: int) -> list[np.ndarray]:
    """The first powers, ``n`` at least, of the base and of its inverse."""
    if n > _AT_ONCE:
        return [powers(n), powers(n, _INVERSE)]
    if not _TABLES:
        _TABLES.extend([powers(_AT_ONCE), powers(_AT_ONCE, _INVERSE)])
    return _TABLES


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """One hash for the bytes of each span; spans lie in order, do not overlap and are not empty."""
    out, codes, at = np.empty(len(starts), np.uint64), np.roll(CODES, seed), 0
    while at < len(starts):
        low = int(starts[at])
        end = max(at + 1, int(np.searchsorted(ends, low + _AT_ONCE, "right")))
        high = int(ends[end - 1])
        up, down = _both_powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[: high - low], out=sums[1:])
        # Sums count powers from the first byte; the inverse makes each span's begin at its own.
        first = starts[at:end] - low
        out[at:end] = (sums[ends[at:end] - low] - sums[first]) * down[first]
        at = end
    return mixed(out + np.uint64(seed))


class Words:
    """The words of a text column: byte spans, one hash each, and the range of words of each text."""

    def __init__(self, column: pa.Array, in_word: np.ndarray = IN_WORD):
        self.data, self.offsets = text_bytes(column)
        self.lower = LOWER[self.data]
        inside = np.concatenate([[False], in_word[self.data], [False]])
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True  # no word reaches from one text into the next
        self.starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
        self.ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
        #: Text i has the words from bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.lower, self.starts, self.ends)

    def shingles(self, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words, and the range of them that each text has.

        A text of fewer words has its whole sequence as its only one; a text without words has none.
        """
        n, counts = len(self.hashes), np.diff(self.bounds)
        weights = powers(k + 1)[1:]
        m = max(n - k + 1, 0)
        runs = np.zeros(m, np.uint64)
        for i in range(k):
            runs += self.hashes[i : i + m] * weights[i]
        sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - self.bounds[:-1], sizes)
        short = np.flatnonzero((counts > 0) & (counts < k))
        out = np.zeros(len(at), np.uint64)
        whole = np.ones(len(at), bool)
        whole[bounds[short]] = False
        out[whole] = runs[at[whole]]
        for i in short:
            words = self.hashes[self.bounds[i] : self.bounds[i + 1]]
            out[bounds[i]] = (words * weights[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))
        return mixed(out), bounds

