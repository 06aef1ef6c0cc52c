"""Token ids in compressed blocks: an adaptive range coder that mixes three predictions.

The ids of a block are dealt into lanes that are coded side by side, so each
step is a handful of numpy operations however many lanes there are. All lanes
of a block share one model, which starts anew with the block: the id last
seen after the two ids before, the id last seen after the one before, and the
frequency of every id so far. How often each predictor was right lately, at
its confidence, sets its share of the range.

A block is a header, the lengths of its documents and the lanes' code words.
The header carries a checksum of the ids, so a reader notices any damage and
can start at any block.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np

MAGIC = b"IDS1"
STEPS = 512
BLOCK_TOKENS = 1 << 20
_HEADER = struct.Struct("<4sIIIIII")
_ID_BITS, _CHOICE_BITS, _CONTEXTS = 20, 16, 1 << 18
_WORD = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


class _Model:
    """What a block has taught so far; coder and decoder keep the same one."""

    def __init__(self, lanes: int, n_ids: int):
        # Vocabularies learn frequent words first, so smaller ids start likelier.
        self.counts = 4096.0 * 32 / (np.arange(n_ids) + 64)
        self.after_two = np.zeros(_CONTEXTS, np.int64)
        self.after_one = np.zeros(n_ids, np.int64)
        self.sure_two = np.zeros(_CONTEXTS, np.int64)
        self.sure_one = np.zeros(n_ids, np.int64)
        # Right and all guesses of the two predictors by confidence.
        self.right = np.full((2, 4), 0.5)
        self.tried = np.full((2, 4), 2.0)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.step = 0

    def predict(self) -> None:
        if self.step & (self.step - 1) == 0 or self.step % 32 == 0:
            room = (1 << _ID_BITS) - len(self.counts)
            sizes = 1 + (self.counts * (room / self.counts.sum())).astype(np.int64)
            self.ends = np.cumsum(sizes)
            self.begins = self.ends - sizes
        self.place = (self.before * 0x9E3779B1 + self.last * 0x85EBCA6B >> 7) & (_CONTEXTS - 1)
        self.guess_two, self.guess_one = self.after_two[self.place], self.after_one[self.last]
        self.trust_two, self.trust_one = self.sure_two[self.place], self.sure_one[self.last]
        odds = self.right / self.tried
        size = 1 << _CHOICE_BITS
        self.two = np.clip((odds[0][self.trust_two] * size).astype(np.int64), 16, size - 64)
        self.one = ((size - self.two - 32) * odds[1][self.trust_one]).astype(np.int64) + 1
        self.one[self.guess_one == self.guess_two] = 0

    def learn(self, ids: np.ndarray) -> None:
        hit_two = ids == self.guess_two
        hit_one = ids == self.guess_one
        other = ~hit_two & (self.one > 0)
        for k, (trust, hit, seen) in enumerate(
            ((self.trust_two, hit_two, None), (self.trust_one[other], hit_one[other], other))
        ):
            self.right[k] = 0.98 * self.right[k] + np.bincount(trust, hit, 4)
            self.tried[k] = 0.98 * self.tried[k] + np.bincount(trust, minlength=4) + 1e-3
        for guess, trust, hit, table, sure, place in (
            (self.guess_two, self.trust_two, hit_two, self.after_two, self.sure_two, self.place),
            (self.guess_one, self.trust_one, hit_one, self.after_one, self.sure_one, self.last),
        ):
            table[place] = np.where(hit | (trust > 0), guess, ids)
            sure[place] = np.where(hit, np.minimum(trust + 1, 3), np.maximum(trust - 1, 0))
        np.add.at(self.counts, ids, 32.0)
        self.before, self.last = self.last, ids
        self.step += 1


class _Range:
    """Lower end and width of every lane's range; both coder and decoder narrow it the same way."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.width = np.full(lanes, 2**64 - 1, np.uint64)

    def narrow(self, who: np.ndarray, begin: np.ndarray, size: np.ndarray, bits: int) -> np.ndarray:
        """Take the given part of the lanes' ranges; returns the lanes whose upper word is settled."""
        unit = self.width[who] >> np.uint64(bits)
        low = self.low[who] + unit * begin.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        full = width <= _WORD
        # A narrow range that straddles two upper words gives up the part in the second.
        room = np.uint64(2**32) - (low & _WORD)
        width = np.where(full, np.minimum(width, room), width)
        self.low[who], self.width[who] = low, width
        return who[full]

    def shift(self, who: np.ndarray) -> None:
        self.low[who] <<= _HALF
        self.width[who] <<= _HALF


def _pack(ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    lanes = ids.shape[0]
    model, state, every = _Model(lanes, n_ids), _Range(lanes), np.arange(lanes)
    words = np.zeros((lanes, 2 * ids.shape[1] + 2), np.uint32)
    used = np.zeros(lanes, np.int64)

    def put(who: np.ndarray) -> None:
        words[who, used[who]] = state.low[who] >> _HALF
        used[who] += 1
        state.shift(who)

    for column in np.ascontiguousarray(ids.T):
        model.predict()
        two, one = column == model.guess_two, (column == model.guess_one) & (model.one > 0)
        begin = np.where(two, 0, np.where(one, model.two, model.two + model.one))
        size = np.where(two, model.two, np.where(one, model.one, (1 << _CHOICE_BITS) - model.two - model.one))
        put(state.narrow(every, begin, size, _CHOICE_BITS))
        rest = np.flatnonzero(~(two | one))
        own = column[rest]
        put(state.narrow(rest, model.begins[own], model.ends[own] - model.begins[own], _ID_BITS))
        model.learn(column)
    put(every)
    put(every)
    return words[np.arange(words.shape[1]) < used[:, None]], used


def _unpack(words: np.ndarray, used: np.ndarray, steps: int, n_ids: int) -> np.ndarray:
    lanes = len(used)
    model, state, every = _Model(lanes, n_ids), _Range(lanes), np.arange(lanes)
    words = np.r_[words, np.zeros(2, np.uint32)].astype(np.uint64)
    at = np.cumsum(used) - used
    code = words[at] << _HALF | words[at + 1]
    at += 2
    out = np.empty((steps, lanes), np.int64)

    def value(who: np.ndarray, bits: int) -> np.ndarray:
        unit = state.width[who] >> np.uint64(bits)
        return np.minimum((code[who] - state.low[who]) // unit, np.uint64((1 << bits) - 1)).astype(np.int64)

    def take(who: np.ndarray) -> None:
        code[who] = code[who] << _HALF | words[np.minimum(at[who], len(words) - 1)]
        at[who] += 1
        state.shift(who)

    for step in range(steps):
        model.predict()
        drawn = value(every, _CHOICE_BITS)
        two = drawn < model.two
        one = ~two & (drawn < model.two + model.one)
        begin = np.where(two, 0, np.where(one, model.two, model.two + model.one))
        size = np.where(two, model.two, np.where(one, model.one, (1 << _CHOICE_BITS) - model.two - model.one))
        take(state.narrow(every, begin, size, _CHOICE_BITS))
        column = np.where(two, model.guess_two, model.guess_one)
        rest = np.flatnonzero(~(two | one))
        own = np.minimum(np.searchsorted(model.ends, value(rest, _ID_BITS), "right"), n_ids - 1)
        take(state.narrow(rest, model.begins[own], model.ends[own] - model.begins[own], _ID_BITS))
        column[rest] = own
        model.learn(column)
        out[step] = column
    return out.T


def write_block(out: BinaryIO, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray, n_ids: int) -> int:
    """Write one block and return its bytes.

    ``keys`` and ``counts`` name the documents, or parts of them, that
    ``ids`` holds one after the other; every id is below ``n_ids``.
    """
    lanes = -(-len(ids) // STEPS)
    dealt = np.zeros(lanes * STEPS, np.int64)
    dealt[: len(ids)] = ids
    words, used = _pack(dealt.reshape(lanes, STEPS), n_ids)
    index = zlib.compress(keys.astype("<i8").tobytes() + counts.astype("<i8").tobytes(), 6)
    body = used.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    check = zlib.crc32(ids.astype("<u4").tobytes(), zlib.crc32(index))
    head = _HEADER.pack(MAGIC, len(keys), len(ids), n_ids, len(index), len(body), check)
    out.write(head + index + body)
    return len(head) + len(index) + len(body)


def read_block(stream: BinaryIO) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Keys, counts and ids of the next block, or None at the end of the file."""
    head = stream.read(_HEADER.size)
    if not head:
        return None
    magic, n_keys, n, n_ids, n_index, n_body, check = _HEADER.unpack(head)
    index, body = stream.read(n_index), stream.read(n_body)
    lanes = -(-n // STEPS)
    if magic != MAGIC or len(body) != n_body:
        raise ValueError("not a block of ids")
    used = np.frombuffer(body, "<u2", lanes).astype(np.int64)
    ids = _unpack(np.frombuffer(body, "<u4", offset=2 * lanes), used, STEPS, n_ids).reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes(), zlib.crc32(index)) != check:
        raise ValueError("damaged block of ids")
    names = np.frombuffer(zlib.decompress(index), "<i8")
    return names[:n_keys], names[n_keys:], ids
