"""Benchmark items that documents contain, found by pieces and confirmed by edit distance.

An item may differ from its copy by a fifth of its words. Cut into one piece
more than that budget, at least one piece must survive unchanged, so exact
hits of pieces find every copy. Around each hit, Myers' bit-parallel scan
gives the fewest word edits that turn the item into a part of the document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.llm.batches import free_name, text_batches
from microdata.llm.words import NO_PUNCTUATION, Words, slices, windows, words_of
from microdata.session import materialize, read_table

EDIT_SHARE = 0.2
# Shorter items stand in ordinary texts too, so finding one says nothing.
TELLING_WORDS = 8
# Characters of scripts without spaces between words (Thai to Tibetan, Burmese,
# Khmer, Japanese, Chinese); each counts as a word.
UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
    "\U00020000-\U0003ffff]"
)
# Items are searched for in blocks of this many characters, so that what each
# task holds has a bound however long the benchmark is. An item is at most a row.
BLOCK_CHARS = 4_000_000


def plain_words(texts: list[str | None]) -> Words:
    """Words in lower case, split at white space and ASCII punctuation, and characters of scripts without spaces."""
    lower = [(text or "").lower() for text in texts]
    return words_of([t if t.isascii() else UNSPACED.sub(r" \g<0> ", t) for t in lower], NO_PUNCTUATION)


def fewest_edits(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where that part ends.

    Bit i of each mask speaks of the item's first i + 1 words: whether the
    distance there is one more or one less than for the word before.
    """
    masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    rises, falls, edits = full, 0, len(item)
    best = (edits, 0)
    for place, word in enumerate(text, 1):
        same = masks.get(word, 0) | falls
        level = (((same & rises) + rises) ^ rises) | same
        up, down = falls | (full & ~(level | rises)), rises & level
        edits += bool(up & last) - bool(down & last)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(level | up)), up & level
        if edits < best[0]:
            best = (edits, place)
    return best


class Items:
    """A block of benchmark items with the hashes of their pieces."""

    def __init__(self, rows: Iterable[tuple[int, str]]):
        rows = list(rows)
        words = plain_words([text for _, text in rows])
        self.ids = [item_id for item_id, _ in rows]
        self.words: dict[int, list[int]] = {}
        pieces: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        hashes: dict[int, np.ndarray] = {}
        for i in range(len(rows)):
            first, last = int(words.bounds[i]), int(words.bounds[i + 1])
            n = last - first
            if not n:
                continue
            self.words[i] = words.hashes[first:last].tolist()
            parts = int(EDIT_SHARE * n) + 1
            size = n // parts
            if size not in hashes:
                hashes[size] = windows(words, size)[0]
            for k in range(parts):
                place = k * n // parts
                pieces[size].append((int(hashes[size][first + place]), i, place))
        self.pieces = {}
        for size, found in pieces.items():
            found.sort()
            self.pieces[size] = (np.array([f[0] for f in found], np.uint64), [f[1:] for f in found])

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item, edits, last word and the item's number of words for the closest copy of each item in each text."""
        words = plain_words(texts)
        owner = words.owner()
        near: dict[tuple[int, int], set[int]] = defaultdict(set)
        for size, (keys, places) in self.pieces.items():
            found, whole = windows(words, size)
            low = np.searchsorted(keys, found)
            hits = np.flatnonzero(whole & (keys[np.minimum(low, len(keys) - 1)] == found))
            high = np.searchsorted(keys, found[hits], "right")
            for at, first, last in zip(hits.tolist(), low[hits].tolist(), high.tolist()):
                for k, place in places[first:last]:
                    near[int(owner[at]), k].add(at - place)
        for (i, k), begins in near.items():
            item, first, last = self.words[k], int(words.bounds[i]), int(words.bounds[i + 1])
            budget = int(EDIT_SHARE * len(item))
            best, done = (budget + 1, 0), -1
            for begin in sorted(begins):
                if begin <= done:
                    continue
                low, high = max(first, begin - budget), min(last, begin + len(item) + 2 * budget)
                edits, end = fewest_edits(item, words.hashes[low:high].tolist())
                best = min(best, (edits, low + end - 1 - first))
                if not best[0]:
                    break
                done = begin + budget
            if best[0] <= budget:
                yield i, self.ids[k], *best, len(item)


def _search(items: Items):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, ids = frame["text"].tolist(), frame["doc_id"].values
            for first, last in slices(texts):
                rows = [(ids[first + i], *rest) for i, *rest in items.matches(texts[first:last])]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "last_word", "item_words"])

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document holds: ``doc_id, item_id, edits, last_word, item_words``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` an integer
    ``item_id`` and ``text``. Words are compared without case and punctuation;
    ``last_word`` counts from 0. Items of fewer than five words must stand
    there unchanged, so very short ones match ordinary phrases. Null texts hold nothing and null items are
    not searched for. Items that share an ``item_id`` are each searched for and
    give a row each.
    """
    schema = "doc_id long, item_id long, edits int, last_word int, item_words int"
    found = None
    for block in _blocks(benchmark):
        rows = text_batches(docs.select("doc_id", "text")).mapInPandas(_search(Items(block)), schema)
        rows = materialize(docs.sparkSession, rows, "leaks")
        found = rows if found is None else found.union(rows)
    return found


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that the documents hold, with the edits each copy needs."""
    return leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = TELLING_WORDS) -> DataFrame:
    """``docs`` without those that hold a benchmark item of ``least_words`` words or more."""
    key = free_name(docs, "leaked_doc_id")
    found = leaks(docs, benchmark).where(F.col("item_words") >= least_words).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(found, F.col("doc_id") == F.col(key), "left_anti")
