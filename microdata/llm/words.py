"""Words of whole texts as flat numpy arrays, the common ground of the text operators.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return. Texts of a batch are laid end to end in
one buffer with a newline between them, so every step below is one numpy
pass over a slice of the batch that fits the processor's cache, whatever the
number of texts. Hashes depend on the words alone, never on their place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Byte tables for words_of: A to Z in lower case, and ASCII punctuation as white space.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
NO_PUNCTUATION = bytes(
    b if b >= 128 or chr(b).isalnum() or b == 10 else 32 for b in range(256)
)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.RandomState(11).randint(1, 2**63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(SLICE_BYTES + 1, _ODD)
_DOWN = _powers(SLICE_BYTES + 1, np.uint64(pow(int(_ODD), -1, 2**64)))


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def running_sums(codes: np.ndarray) -> np.ndarray:
    """What :func:`span_hashes` needs of a buffer, for callers that hash its spans several times."""
    global _UP, _DOWN
    if len(codes) >= len(_UP):
        n = 2 * len(codes)
        _UP, _DOWN = _powers(n, _ODD), _powers(n, np.uint64(pow(int(_ODD), -1, 2**64)))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[codes] * _UP[: len(codes)], out=total[1:])
    return total


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, total: np.ndarray | None = None) -> np.ndarray:
    """A hash of each span of bytes, from one running sum over the buffer."""
    total = running_sums(codes) if total is None else total
    return mix((total[ends] - total[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def words_of(texts: Sequence[str | None], table: bytes | None = None) -> Words:
    """Words of the texts, in order, after mapping each byte by ``table``. A null text has none."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n" + b"\n".join(parts) + b"\n"
    if table:
        data = data.translate(table)
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[codes])) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([1] + [len(p) + 1 for p in parts])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), span_hashes(codes, starts, ends))


def lines_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and hash of every line (split at newlines alone) that holds a word."""
    codes = np.frombuffer(words.data, np.uint8)
    breaks = np.flatnonzero(codes == 10)
    line = np.searchsorted(breaks, words.starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    hashes = span_hashes(codes, breaks[line[first] - 1] + 1, breaks[line[first]])
    return first, words.owner()[first], hashes


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = len(words.hashes)
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(n)
    if n < size:
        return np.zeros(n, np.uint64), np.zeros(n, bool)
    out = np.zeros(n, np.uint64)
    body = out[: n - size + 1]
    for k in range(size):
        body *= _ODD
        body += words.hashes[k : n - size + 1 + k]
    return mix(out), left >= size


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    steps = np.zeros(n + size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps)[:n] > 0


def slices(texts: Sequence[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters; a longer text comes alone."""
    first = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > first and size + n > limit:
            yield first, i
            first, size = i, 0
        size += n
    if len(texts) > first:
        yield first, len(texts)
