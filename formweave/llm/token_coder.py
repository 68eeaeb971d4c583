"""An adaptive context-mixing range coder for token ids that codes many lanes of a block side by side.

A block is cut into lanes of consecutive ids. Numpy steps through all lanes at once, and they share one
model, which learns from every id already coded in any of them. The ids that last followed the same one
and the same two ids are the order-1 and order-2 predictions. How often each has been right lately gives
two probabilities, mixed into one for coding whether the guess holds. Any other id is coded under order-0
frequencies, which are counted afresh whenever the number of coded ids has doubled. Every block starts from
an empty model and has a checksum, so it can be read by itself.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a block, and in each of its lanes.
BLOCK, LANE = 1 << 20, 256
#: Slots for order-2 predictions, as a power of two.
_PAIRS = 18
#: Probabilities are 16-bit fractions and stay this far from 0 and 1.
_ONE, _EDGE = 1 << 16, 64
_U = np.uint64
_WORD, _LEAST = _U(32), _U(1 << 32)


def _mixed_chances() -> np.ndarray:
    """For two probabilities in 64 steps each, the one whose log odds are the sum of theirs."""
    odds = np.log((np.arange(64) + 0.5) / (63.5 - np.arange(64)))
    chance = _ONE / (1 + np.exp(-(odds[:, None] + odds[None, :])))
    return chance.clip(_EDGE, _ONE - _EDGE).astype(np.uint64)


_MIXED = _mixed_chances()


class _Model:
    """What is known of a block's ids so far."""

    def __init__(self, width: int):
        self.width, self.bits = width, _U(width + 4)
        self.after = np.zeros(1 << width, np.int32), np.zeros(1 << _PAIRS, np.int32)
        # How often in a row a prediction has held, up to 7; and by that number, how often guesses held of how many.
        self.streaks = np.zeros(1 << width, np.uint8), np.zeros(1 << _PAIRS, np.uint8)
        self.held, self.tried = np.ones((2, 8), np.int64), np.full((2, 8), 2, np.int64)
        self.count(np.zeros(0, np.int64), False)

    def count(self, ids: np.ndarray, reading: bool) -> None:
        """Take order-0 frequencies from ``ids``; an id that is not among them keeps a small one."""
        size, total = 1 << self.width, 1 << int(self.bits)
        found = np.bincount(ids.reshape(-1), minlength=size)
        share = 1 + found * (total - size) // max(ids.size, 1)
        share[found.argmax()] += total - share.sum()
        self.begin = np.concatenate([[0], np.cumsum(share)]).astype(_U)
        if reading:
            self.slots = np.repeat(np.arange(size, dtype=np.int32), share)

    def guess(self, last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id expected next in each lane, and the probability that it comes."""
        self.places = last, (last * 40503 + before * 60493) & ((1 << _PAIRS) - 1)
        self.seen = [after.take(at) for after, at in zip(self.after, self.places)]
        self.runs = [streaks.take(at) for streaks, at in zip(self.streaks, self.places)]
        steps = self.held * 64 // self.tried
        chances = _MIXED[steps[0][:, None], steps[1]].reshape(-1)
        self.state = self.runs[0] * np.uint8(8) + self.runs[1]
        return np.where(self.runs[1] > 0, self.seen[1], self.seen[0]), chances.take(self.state)

    def learn(self, ids: np.ndarray, holds: np.ndarray) -> None:
        for k in (0, 1):
            self.streaks[k][self.places[k]] = np.minimum(self.runs[k] + np.uint8(1), 7) * (self.seen[k] == ids)
            self.after[k][self.places[k]] = ids
        tried, held = (np.bincount(s, minlength=64).reshape(8, 8) for s in (self.state, self.state[holds]))
        self.tried += np.stack([tried.sum(1), tried.sum(0)])
        self.held += np.stack([held.sum(1), held.sum(0)])


def _steps(ids: np.ndarray, width: int, reading: bool):
    """For each id of the lanes, the columns of ``ids``: its number, the model, the guesses and their probabilities.

    The caller codes the id, or fills it in, and sends back which guesses held.
    """
    model = _Model(width)
    last = before = np.zeros(ids.shape[1], np.int64)
    for step in range(len(ids)):
        if step & (step - 1) == 0:
            model.count(ids[:step], reading)
        guess, chance = model.guess(last, before)
        holds = yield step, model, guess, chance
        before, last = last, ids[step]
        model.learn(last, holds)


def _write(ids: np.ndarray, width: int) -> bytes:
    """Code the lanes: their numbers of words, then all words."""
    lanes = ids.shape[1]
    words, used = np.zeros((lanes, 2 * LANE), np.uint64), np.zeros(lanes, np.int64)
    low, size = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)

    def put(at: np.ndarray, values: np.ndarray) -> None:
        words[at, used[at]] = values
        used[at] += 1

    steps, holds = _steps(ids, width, False), None
    for _ in range(len(ids)):
        step, model, guess, chance = steps.send(holds)
        holds = guess == ids[step]
        hit = (size >> _U(16)) * chance
        unit = (size - hit) >> model.bits
        begin, end = model.begin.take(ids[step]), model.begin.take(ids[step] + 1)
        moved = low + np.where(holds, _U(0), hit + unit * begin)
        size = np.where(holds, hit, unit * (end - begin))
        # A sum beyond 64 bits adds one to the word before; words have room for it until the end.
        over = np.flatnonzero(moved < low)
        words[over, used[over] - 1] += _U(1)
        low = moved
        narrow = np.flatnonzero(size < _LEAST)
        put(narrow, low[narrow] >> _WORD)
        low[narrow] <<= _WORD
        size[narrow] <<= _WORD
    # The next multiple of a word's worth lies within the interval; zeros follow it.
    last = (low >> _WORD) + (low & (_LEAST - _U(1)) > 0)
    put(np.arange(lanes), last)
    for i in range(int(used.max()) - 1, 0, -1):
        words[:, i - 1] += words[:, i] >> _WORD
    written = np.arange(words.shape[1]) < used[:, None]
    return used.astype("<u2").tobytes() + words[written].astype("<u4").tobytes()


def _read(block: bytes, ids: np.ndarray, width: int) -> None:
    """Fill in the lanes from what was written."""
    lanes = ids.shape[1]
    used = np.frombuffer(block, "<u2", lanes).astype(np.int64)
    # Zeros follow the words of each lane, as far as a reader may look.
    at = np.cumsum(used + 3) - used - 3
    words = np.zeros(int(at[-1] + used[-1]) + 3, _U)
    words[np.arange(used.sum()) + np.repeat(3 * np.arange(lanes), used)] = np.frombuffer(block, "<u4", offset=2 * lanes)
    value, size = words[at] << _WORD | words[at + 1], np.full(lanes, 2**64 - 1, _U)
    at += 2
    steps, holds = _steps(ids, width, True), None
    for _ in range(len(ids)):
        step, model, guess, chance = steps.send(holds)
        hit = (size >> _U(16)) * chance
        holds = value < hit
        unit = (size - hit) >> model.bits
        slot = np.where(holds, _U(0), value - hit) // unit
        now = np.where(holds, guess, model.slots.take(slot.astype(np.int64), mode="clip"))
        begin, end = model.begin.take(now), model.begin.take(now + 1)
        value = value - np.where(holds, _U(0), hit + unit * begin)
        size = np.where(holds, hit, unit * (end - begin))
        narrow = np.flatnonzero(size < _LEAST)
        value[narrow] = value[narrow] << _WORD | words.take(at[narrow], mode="clip")
        size[narrow] <<= _WORD
        at[narrow] += 1
        ids[step] = now


def encode(ids: np.ndarray, width: int) -> tuple[list[bytes], list[int]]:
    """Code ids below ``2**width``: the bytes of each block of up to ``BLOCK`` ids, and a checksum of its ids."""
    ids = np.asarray(ids, "<u4")
    blocks, checks = [], []
    for at in range(0, len(ids), BLOCK):
        own = ids[at : at + BLOCK]
        lanes = -(-len(own) // LANE)
        padded = np.zeros(lanes * LANE, np.int64)
        padded[: len(own)] = own
        blocks.append(_write(np.ascontiguousarray(padded.reshape(lanes, LANE).T), width))
        checks.append(zlib.crc32(own))
    return blocks, checks


def decode(blocks: list[bytes], checks: list[int], n: int, width: int) -> np.ndarray:
    """The ``n`` ids of consecutive blocks, of which only the last may be short; raises if any is damaged."""
    out = np.zeros(n, "<u4")
    for i, (block, check) in enumerate(zip(blocks, checks, strict=True)):
        own = out[i * BLOCK : (i + 1) * BLOCK]
        lanes = -(-len(own) // LANE)
        ids = np.zeros((LANE, lanes), np.int64)
        whole = len(block) >= 2 * lanes and 2 * lanes + 4 * int(np.frombuffer(block, "<u2", lanes).sum()) == len(block)
        if whole:
            _read(block, ids, width)
            own[:] = ids.T.reshape(-1)[: len(own)]
        if not whole or zlib.crc32(own) != check:
            raise ValueError(f"block {i} of the segment is damaged")
    return out
