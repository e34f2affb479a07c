"""Arithmetic coding of token ids with adaptive predictions of order 0 to 2.

A block is cut into lanes that are coded side by side, one id of every lane in
each step, so all arithmetic runs on whole arrays.  The lanes share a model: the
id last seen after the previous two ids, the one after the previous id, and the
frequencies of all ids.  For each combination of how reliable the first two
were, the model counts which of the three was right, and that mix sets their
share of the range.  Every block starts with an empty model and carries checksums.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS"
HEADER = "<4sIQIIII"  # magic, vocabulary, ids, lanes, words, checksum of ids, of the rest
MOST_LANES, IDS_A_LANE = 4096, 256
EVENT_BITS, LEAST_EVENT = 12, 48
PAIR_SLOTS = 1 << 18
GAIN, FREQUENCY_BITS = 24, 19
LOW_32 = np.uint64(0xFFFFFFFF)
WORD = np.uint64(32)


class _Mixer:
    """The model that coder and decoder keep in step.

    The tables of guesses hold an id times four plus its reliability, 0 to 3.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self.vocabulary, self.steps, self.refresh = vocabulary, 0, 1
        self.after_one = np.zeros(vocabulary, np.int64)
        self.after_two = np.zeros(PAIR_SLOTS, np.int64)
        self.counts = np.ones(vocabulary, np.int64)
        self.events = np.tile(np.array([1, 1, 2], np.int64), (32, 1))
        self.previous = np.zeros(lanes, np.int64)
        self.pairs = np.zeros(lanes, np.int64)
        self.seen: list[np.ndarray] = []
        self._publish()

    def _publish(self) -> None:
        """Fix the shares that the next steps are coded with."""
        if self.seen:
            self.counts += GAIN * np.bincount(np.concatenate(self.seen), minlength=self.vocabulary)
            self.seen.clear()
        room = max(1 << FREQUENCY_BITS, 2 * self.vocabulary) - self.vocabulary
        sizes = self.counts * room // self.counts.sum() + 1
        ends = np.cumsum(sizes)
        self.total, self.symbols = np.uint64(ends[-1]), np.repeat(np.arange(self.vocabulary), sizes)
        self.starts, self.sizes = (ends - sizes).astype(np.uint64), sizes.astype(np.uint64)
        room = (1 << EVENT_BITS) - 3 * LEAST_EVENT
        shares = self.events * room // self.events.sum(1, keepdims=True) + LEAST_EVENT
        shares[:, 2] = (1 << EVENT_BITS) - shares[:, 0] - shares[:, 1]
        starts = np.cumsum(shares, 1) - shares
        self.event_sizes, self.event_starts = (t.astype(np.uint64).ravel() for t in (shares, starts))

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both predicted ids of each lane, and three times the state of their reliability."""
        self.one, self.two = self.after_one[self.previous], self.after_two[self.pairs]
        one, two = self.one >> 2, self.two >> 2
        state = (self.two & 3) * 8
        state += (self.one & 3) * 2
        state += one == two
        state *= 3
        return one, two, state

    def learn(self, ids: np.ndarray, right_one: np.ndarray, right_two: np.ndarray, cells: np.ndarray) -> None:
        """Take in the ids of a step; ``cells`` are their states plus events."""
        fresh = ids << 2
        for entry, right, table, slot in ((self.one, right_one, self.after_one, self.previous),
                                          (self.two, right_two, self.after_two, self.pairs)):
            trust = entry & 3
            entry += right & (trust < 3)
            entry -= ~right & (trust > 0)
            np.copyto(entry, fresh, where=~right & (trust == 0))
            table[slot] = entry
        self.events += np.bincount(cells, minlength=96).reshape(32, 3)
        self.pairs = (self.previous * 40503 + ids * 30011) & (PAIR_SLOTS - 1)
        self.previous = ids
        self.seen.append(ids)
        self.steps += 1
        if self.steps >= self.refresh:
            self._publish()
            self.refresh = self.steps + min(32, self.steps)


def _renormalise(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes that have 32 settled bits; a range that became too small is cut to end at a word."""
    settled = (low ^ (low + width)) <= LOW_32
    small = ~settled & (width <= LOW_32)
    if small.any():
        width[small] = (~low[small] + np.uint64(1)) & LOW_32
    return np.flatnonzero(settled | small)


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """One self-contained block with the given ids, each below ``vocabulary``."""
    n = len(ids)
    if not n:
        return struct.pack(HEADER, MAGIC, vocabulary, 0, 0, 0, 0, 0)
    lanes = min(MOST_LANES, max(1, n // IDS_A_LANE))
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    mixer = _Mixer(vocabulary, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    out, used = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)
    bits = np.uint64(EVENT_BITS)
    for x in table:
        one, two, state = mixer.predict()
        right_one, right_two = x == one, x == two
        event = ~right_two * (2 - right_one)
        cells = state + event
        width >>= bits
        low += width * mixer.event_starts[cells]
        width *= mixer.event_sizes[cells]
        rest = np.flatnonzero(event == 2)
        part, ids_left = width[rest] // mixer.total, x[rest]
        low[rest] += part * mixer.starts[ids_left]
        width[rest] = part * mixer.sizes[ids_left]
        full = _renormalise(low, width)
        out[full, used[full]] = low[full] >> WORD
        used[full] += 1
        low[full] <<= WORD
        width[full] <<= WORD
        mixer.learn(x, right_one, right_two, cells)
    every = np.arange(lanes)
    out[every, used], out[every, used + 1] = low >> WORD, low & LOW_32
    used += 2
    words = out[np.arange(steps + 2) < used[:, None]]
    body = used.astype("<u4").tobytes() + words.astype("<u4").tobytes()
    return struct.pack(HEADER, MAGIC, vocabulary, n, lanes, len(words),
                       zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body)) + body


def decode(block: bytes) -> np.ndarray:
    """The ids of a block, as unsigned 32-bit integers; a damaged block raises ValueError."""
    magic, vocabulary, n, lanes, words, ids_sum, body_sum = struct.unpack_from(HEADER, block)
    body = memoryview(block)[struct.calcsize(HEADER):]
    if magic != MAGIC or zlib.crc32(body) != body_sum:
        raise ValueError("not a block of token ids, or its content is damaged")
    if not n:
        return np.zeros(0, np.uint32)
    used = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    stream = np.concatenate([np.frombuffer(body, "<u4", words, 4 * lanes).astype(np.uint64), np.zeros(2, np.uint64)])
    at = np.cumsum(used) - used
    steps = -(-n // lanes)
    mixer = _Mixer(vocabulary, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    code = (stream[at] << WORD) | stream[at + 1]
    at += 2
    table = np.empty((steps, lanes), np.int64)
    bits = np.uint64(EVENT_BITS)
    for step in range(steps):
        one, two, state = mixer.predict()
        width >>= bits
        ahead = code - low
        event = (ahead >= width * mixer.event_starts[state + 1]).astype(np.int64)
        event += ahead >= width * mixer.event_starts[state + 2]
        cells = state + event
        low += width * mixer.event_starts[cells]
        width *= mixer.event_sizes[cells]
        x = two
        np.copyto(x, one, where=event == 1)
        rest = np.flatnonzero(event == 2)
        part = width[rest] // mixer.total
        value = np.minimum((code[rest] - low[rest]) // part, mixer.total - np.uint64(1))
        ids_left = mixer.symbols[value.astype(np.int64)]
        x[rest] = ids_left
        low[rest] += part * mixer.starts[ids_left]
        width[rest] = part * mixer.sizes[ids_left]
        full = _renormalise(low, width)
        low[full] <<= WORD
        width[full] <<= WORD
        code[full] = (code[full] << WORD) | stream[at[full]]
        at[full] += 1
        mixer.learn(x, x == mixer.one >> 2, x == mixer.two >> 2, cells)
        table[step] = x
    ids = table.T.ravel()[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != ids_sum:
        raise ValueError("the decoded ids don't match their checksum")
    return ids
