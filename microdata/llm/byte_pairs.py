"""Byte-level byte pair encoding of whole texts, and decoding.

A pattern splits a text into pieces; each piece is merged on its own, always
at the leftmost pair of the lowest rank. A segment tree over the bytes of the
piece holds, at each inner node, the lowest rank of its range together with
its place, so the next merge is read at the root. A merge changes the pairs
of its two living neighbours only, and each change climbs one path of the
tree: a piece of n bytes takes n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.llm.words import slices
from microdata.session import read_table

# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters split at once, and pieces remembered by one Python worker before
# it starts anew. Both bound memory only.
PART_CHARS = 1 << 20
REMEMBERED_PIECES = 800_000

# Above every rank: the rank of two tokens that don't merge.
_NO_RANK = 1 << 32
# A space before a character that is not white space always begins a piece.
_PIECE_START = regex.compile(r" (?=\S)")


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece under ``ranks``, which hold every single byte."""
    n = len(piece)
    if piece in ranks or n < 2:
        return [ranks[piece]] if n else []
    rank, bits = ranks.get, n.bit_length()
    none, place, size = _NO_RANK << bits, (1 << bits) - 1, 1 << (n - 2).bit_length()
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # A node holds the lowest rank below it and, in its last bits, the place of that pair.
    pairs = [rank(piece[i : i + 2], _NO_RANK) << bits | i for i in range(n - 1)]
    tree = [none] * size + pairs + [none] * (size - n + 1)
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    def update(start: int, value: int) -> None:
        node = size + start
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            if other < value:
                value = other
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] < none:
        first = tree[1] & place
        second = end[first]
        stop = end[first] = end[second]
        if stop < n:
            update(second, none)
            before[stop] = first
            update(first, rank(piece[first : end[stop]], _NO_RANK) << bits | first)
        else:
            update(first, none)
        if first:
            start = before[first]
            update(start, rank(piece[start:stop], _NO_RANK) << bits | start)
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : end[start]]])
        start = end[start]
    return ids


class _Pieces(dict):
    """Ids of the pieces seen so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = array("I", merge(piece.encode("utf-8", "replace"), self._ranks)).tobytes()
        return ids


class BytePairs:
    """A byte-level vocabulary read from a rank file."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._tokens = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(pattern).findall
        self._known = _Pieces(self.ranks)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        parts, start = [], 0
        while start < len(text):
            cut = _PIECE_START.search(text, start + PART_CHARS)
            stop = cut.start() if cut else len(text)
            if len(self._known) > REMEMBERED_PIECES:
                self._known.clear()
            parts.append(b"".join(map(self._known.__getitem__, self._split(text[start:stop]))))
            start = stop
        return b"".join(parts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self._tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def byte_pairs(path: str, pattern: str = SPLIT_PATTERN) -> BytePairs:
    """A vocabulary, loaded once per Python worker."""
    return BytePairs(path, pattern)


def encode(docs: DataFrame, path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids``, the ids as little-endian unsigned 32-bit integers.

    ``docs`` needs ``doc_id`` (of any type, nulls and repeats included) and
    ``text``; other columns are not read. Each row gives one row. Null and
    empty texts have no ids. ``path`` names the rank file on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_pairs(path, pattern)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in slices(texts):
                ids = [model.encode(text or "") for text in texts[first:last]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(ids, pa.binary())], ["doc_id", "ids"]
                )

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """The bytes behind the ids of :func:`encode`: ``doc_id, ids, decoded``. Null ids stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_pairs(path)
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")


def document_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of the ids of every document, and digest of the text decoded from them."""
    path = rank_file()
    return decode(encode(read_table(spark, root, "documents"), path), path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
