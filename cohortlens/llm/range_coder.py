"""Adaptive context-mixing range coder for blocks of token ids.

A block starts with fresh models and decodes by itself.  Its ids are cut into
lanes of equal length that are coded in step, so one NumPy operation serves all
lanes, and all lanes teach the same models:

* order 2: the id that last followed the same two ids,
* order 1: the id that last followed the same id,
* order 0: how often each id had to be coded without those two.

The first two predictions each carry a confidence, from 0 to 3.  For each pair
of confidences the coder learns which share of the range the three orders get.
Frequencies are counted anew at fixed steps, and stay as they are in between.

A coded block holds the numbers of ids, of distinct id values to expect and of
lanes (32 bits each), the 32-bit words of each lane (16 bits each), and these
words, lane by lane; all little-endian.
"""

from __future__ import annotations

import struct

import numpy as np

_STEPS = 512  # ids a lane
_ORDER_BITS, _ID_BITS = 12, 20  # sums of the frequencies of orders and of ids
_PAIRS = 1 << 18  # remembered contexts of order 2
_SURER = np.array([1, 2, 3, 3]) << 16  # an entry's next confidence, in place
_HALF, _LEAST = np.uint64(32), np.uint64(1 << 32)


def _recount(step: int) -> bool:
    """Whether frequencies are counted anew before this step: early on often, later every 32 steps."""
    return step % 32 == 0 or step & (step - 1) == 0


class _Writer:
    """One range coder a lane: 64-bit state, 32-bit output, carries settled at the end."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
        self.words, self.at = np.zeros((_STEPS + 2, lanes), np.uint64), np.zeros(lanes, np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        part = self.range >> np.uint64(bits)
        more = part * start
        self.low += more
        self.range = part * size
        over = np.flatnonzero(self.low < more)
        self.words[self.at[over] - 1, over] += np.uint64(1)

    def shift(self, lanes: np.ndarray) -> None:
        self.words[self.at[lanes], lanes] = self.low[lanes] >> _HALF
        self.low[lanes] <<= _HALF
        self.range[lanes] <<= _HALF
        self.at[lanes] += 1

    def finish(self) -> bytes:
        for _ in range(2):
            self.shift(np.arange(len(self.low)))
        for row in range(len(self.words) - 1, 0, -1):
            self.words[row - 1] += self.words[row] >> _HALF
        used = np.arange(len(self.words)) < self.at[:, None]
        return self.at.astype("<u2").tobytes() + self.words.T[used].astype("<u4").tobytes()


class _Reader:
    def __init__(self, lanes: int, data: bytes):
        sizes = np.frombuffer(data, "<u2", lanes).astype(np.int64)
        self.words = np.frombuffer(data, "<u4", offset=2 * lanes).astype(np.uint64)
        self.at = np.cumsum(sizes) - sizes
        self.code = (self.words[self.at] << _HALF) | self.words[self.at + 1]
        self.at, self.range = self.at + 2, np.full(lanes, ~np.uint64(0))

    def value(self, bits: int) -> np.ndarray:
        """Where the code lies among the frequencies; damaged data stay inside, for the checksum to find."""
        return np.minimum(self.code // np.maximum(self.range >> np.uint64(bits), 1), (1 << bits) - 1).astype(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        part = self.range >> np.uint64(bits)
        self.code -= part * start
        self.range = part * size

    def shift(self, lanes: np.ndarray) -> None:
        self.code[lanes] = (self.code[lanes] << _HALF) | self.words[np.minimum(self.at[lanes], len(self.words) - 1)]
        self.range[lanes] <<= _HALF
        self.at[lanes] += 1


def _edges(counts: np.ndarray, bits: int) -> np.ndarray:
    """Cumulated frequencies from counts; unseen symbols share as much as new ones have taken so far."""
    total, kinds = int(counts.sum()), counts.shape[-1]
    new = min(max(np.count_nonzero(counts) / (total + 1), 1 / 64), 1 / 2) if total else 1
    least = max(int(new * (1 << bits)) // kinds, 1)
    sizes = least + counts * ((1 << bits) - least * kinds) // max(total, 1)
    sizes[np.argmax(sizes)] += (1 << bits) - int(sizes.sum())
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.uint64)


def _run(coder: _Writer | _Reader, ids: np.ndarray, kinds: int) -> None:
    """Code ``ids`` (one row for each step), or fill them in from a reader."""
    reads, lanes = isinstance(coder, _Reader), ids.shape[1]
    # An entry holds the id that followed last, and above its 16 bits the confidence in it.
    after_one, after_two = np.zeros(1 << 16, np.int64), np.zeros(_PAIRS, np.int64)
    last, before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    id_counts, order_counts = np.zeros(kinds, np.int64), np.zeros((16, 3), np.int64)
    orders, counted = np.zeros(ids.shape, np.int8), 0
    trusts = np.zeros(ids.shape, np.int8)
    for step in range(len(ids)):
        if _recount(step):
            fresh = slice(counted, step)
            id_counts += np.bincount(ids[fresh][orders[fresh] == 0], minlength=kinds)[:kinds]
            order_counts += np.bincount((trusts[fresh] * np.int8(3) + orders[fresh]).ravel(), minlength=48).reshape(16, 3)
            counted = step
            edges = _edges(id_counts, _ID_BITS)
            shares = np.array([_edges(row + 1, _ORDER_BITS) for row in order_counts])
            starts, sizes = shares[:, :3].ravel(), np.diff(shares).ravel()
            id_sizes = np.diff(edges)
            if reads:
                second, third = shares[:, 1].astype(np.int64), shares[:, 2].astype(np.int64)
                named = np.repeat(np.arange(kinds, dtype=np.uint16), id_sizes.astype(np.int64))
        pair = (last * 40503 + before * 30011) & (_PAIRS - 1)
        one, two = after_one.take(last), after_two.take(pair)
        said_one, said_two = one & 0xFFFF, two & 0xFFFF
        sure_one, sure_two = one >> 16, two >> 16
        trust = sure_two * 4 + sure_one
        if reads:
            value = coder.value(_ORDER_BITS)
            order = (value >= second.take(trust)).astype(np.int64) + (value >= third.take(trust))
        else:
            now = ids[step].astype(np.int64)
            hit = now == said_two
            order = 2 * hit + ((now == said_one) & ~hit)
        symbol = trust * 3 + order
        coder.narrow(starts.take(symbol), sizes.take(symbol), _ORDER_BITS)
        rest = np.flatnonzero(order == 0)
        if reads:
            now = np.where(order == 2, said_two, said_one)
            now[rest] = named.take(coder.value(_ID_BITS).take(rest))
            ids[step] = now
        start, size = np.zeros(lanes, np.uint64), np.full(lanes, np.uint64(1 << _ID_BITS))
        spelt = now.take(rest)
        start[rest], size[rest] = edges.take(spelt), id_sizes.take(spelt)
        coder.narrow(start, size, _ID_BITS)
        coder.shift(np.flatnonzero(coder.range < _LEAST))
        orders[step], trusts[step] = order, trust
        after_one[last] = now | ((said_one == now) * _SURER.take(sure_one))
        after_two[pair] = now | ((said_two == now) * _SURER.take(sure_two))
        last, before = now, last


def encode_block(ids: np.ndarray) -> bytes:
    """Code ids below 65,536."""
    lanes, kinds = -(-len(ids) // _STEPS), int(ids.max(initial=0)) + 1
    table = np.zeros((lanes, _STEPS), np.uint16)
    table.reshape(-1)[:len(ids)] = ids
    coder = _Writer(lanes)
    _run(coder, np.ascontiguousarray(table.T), kinds)
    return struct.pack("<3I", len(ids), kinds, lanes) + coder.finish()


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a coded block."""
    count, kinds, lanes = struct.unpack_from("<3I", data)
    table = np.zeros((_STEPS, lanes), np.uint16)
    if lanes:
        _run(_Reader(lanes, data[12:]), table, kinds)
    return np.ascontiguousarray(table.T).reshape(-1)[:count]
