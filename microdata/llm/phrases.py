"""Phrases whose words stand together far more often than chance, per language.

Every word begins a suffix: itself and the words after it. Suffixes travel to
the task of their leading words, where a three-way quicksort compares them
word by word: those equal to a pivot in one word are sorted on by the next,
and how many they are is the number of times the phrase occurs. A part too
small to hold a frequent phrase is abandoned at once.

Two leading words choose the task. Where those are too common for one task,
as a small sample of suffixes shows, the next word decides too, and so on; the
counts of such a common beginning come together from its tasks. Equal suffixes
of one slice of text travel as one with a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from microdata.llm.words import Words, mix, slices, words_of
from microdata.session import materialize, read_table

LONGEST = 5
UNKNOWN_LANGUAGE = "und"
# Characters of text taken apart at once, and suffixes that one task sorts.
SLICE_CHARS = 4 << 20
TASK_ROWS = 2_000_000
# A beginning too common for one task is expected this often in the sample
# of suffixes; half as many are enough to tell.
SAMPLE_HITS = 64

# A to Z in lower case; punctuation that ends a piece as a newline.
_PIECES = bytes(
    10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _by_language(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    for frame in frames:
        for language, texts in frame.groupby("lang")["text"]:
            texts = texts.tolist()
            for first, last in slices(texts, SLICE_CHARS):
                yield language, words_of(texts[first:last], _PIECES)


def _suffixes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of every suffix of two words or more, zero past its piece, and hashes of its beginnings."""
    n = len(words.hashes)
    piece = np.cumsum(np.frombuffer(words.data, np.uint8) == 10)[words.starts]
    rows = np.zeros((LONGEST, n), np.uint64)
    for d in range(min(LONGEST, n)):
        rows[d, : n - d] = np.where(piece[: n - d] == piece[d:], words.hashes[d:], np.uint64(0))
    rows = rows[:, rows[1] != 0]
    begins = rows.copy()
    for d in range(1, LONGEST):
        begins[d] = mix(begins[d - 1] * _ODD + rows[d])
    return rows, begins


def _tally(step: int):
    """Counts of words (length 1), of all words together (0) and of the beginnings (2 or more) of one suffix in ``step``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for language, words in _by_language(frames):
            hashes, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            texts = [words.data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[first], words.ends[first])]
            yield pd.DataFrame({"lang": language, "length": 1, "word": texts, "key": hashes.view(np.int64), "n": counts})
            rows, begins = _suffixes(words)
            sample = slice(-seen % step, None, step)
            seen += rows.shape[1]
            for d in range(2, LONGEST):
                keys = begins[d - 1, sample][rows[d - 1, sample] != 0]
                yield pd.DataFrame({"lang": language, "length": d, "word": None, "key": keys.view(np.int64), "n": 1})
            yield pd.DataFrame({"lang": [language], "length": 0, "word": None, "key": 0, "n": len(words.hashes)})

    return run


def _route(common: np.ndarray, tasks: dict[str, int]):
    """Suffixes packed by the task that sorts them; ``common`` beginnings are told apart by further words."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for language, words in _by_language(frames):
            rows, begins = _suffixes(words)
            leading = np.full(rows.shape[1], 2, np.uint8)
            for d in range(2, LONGEST):
                leading[(leading == d) & np.isin(begins[d - 1], common)] = d + 1
            route = begins[leading - 1, np.arange(len(leading))] >> np.uint64(32)
            order = np.argsort(route << np.uint64(32) | begins[-1] >> np.uint64(32))
            new = np.flatnonzero(np.diff(begins[-1][order], prepend=~begins[-1][order[:1]]))
            counts = np.diff(new, append=len(order)).astype(np.uint32)
            order = order[new]
            task = (route[order] * np.uint64(tasks.get(language, 1)) >> np.uint64(32)).astype(np.int64)
            edges = np.flatnonzero(np.diff(task, prepend=-1, append=-1))
            packed = []
            for a, b in zip(edges[:-1], edges[1:]):
                part = order[a:b]
                data = rows[:, part].tobytes() + counts[a:b].tobytes() + leading[part].tobytes()
                packed.append((language, task[a], b - a, pa.compress(data, "zstd", asbytes=True)))
            yield pd.DataFrame(packed, columns=["lang", "task", "rows", "data"])

    return run


def sorted_counts(rows: np.ndarray, counts: np.ndarray, leading: np.ndarray, least: int) -> list[tuple[np.ndarray, int]]:
    """Phrases of two words or more that occur ``least`` times, by three-way quicksort of the suffixes.

    ``rows`` has a row for each place in a suffix. Phrases shorter than the
    ``leading`` words of their suffixes have further suffixes elsewhere and
    are returned however rare they are here.
    """
    found, parts = [], [(np.arange(rows.shape[1]), 0)]
    while parts:
        part, d = parts.pop()
        if counts[part].sum() < least and leading[part].max(initial=0) <= max(d + 1, 2):
            continue
        words = rows[d, part]
        pivot = words[len(words) // 2]
        parts += [(side, d) for side in (part[words < pivot], part[words > pivot]) if len(side)]
        equal = part[words == pivot]
        if not pivot:
            continue
        n = int(counts[equal].sum())
        if n < least and leading[equal[0]] <= d + 1:
            continue
        if d:
            found.append((rows[: d + 1, equal[0]], n))
        if d + 1 < len(rows):
            parts.append((equal, d + 1))
    return found


def _count(least: int):
    def run(key: tuple[str, int], blocks: pd.DataFrame) -> pd.DataFrame:
        rows, counts, leading = [], [], []
        for n, data in zip(blocks["rows"], blocks["data"]):
            raw = pa.decompress(data, n * (8 * LONGEST + 5), "zstd", asbytes=True)
            rows.append(np.frombuffer(raw, np.uint64, LONGEST * n).reshape(LONGEST, n))
            counts.append(np.frombuffer(raw, np.uint32, n, 8 * LONGEST * n))
            leading.append(np.frombuffer(raw, np.uint8, n, (8 * LONGEST + 4) * n))
        found = sorted_counts(np.concatenate(rows, 1), np.concatenate(counts), np.concatenate(leading), least)
        return pd.DataFrame({
            "lang": key[0], "keys": pd.Series([phrase.astype(np.int64) for phrase, _ in found], dtype=object),
            "f": np.array([n for _, n in found], np.int64),
        })

    return run


def _frequent(rows: DataFrame, least: int, task_rows: int) -> tuple[DataFrame, DataFrame]:
    """Number of words per language, and every frequent word or phrase with its words and count."""
    spark = rows.sparkSession
    tally = rows.mapInPandas(_tally(max(1, task_rows // SAMPLE_HITS)), "lang string, length int, word string, key long, n long")
    tally = tally.groupBy("lang", "length", "word", "key").agg(F.sum("n").alias("n"))
    lowest = F.when(F.col("length") == 1, least).when(F.col("length") > 1, SAMPLE_HITS // 2).otherwise(1)
    tally = materialize(spark, tally.where(F.col("n") >= lowest), "word-counts")
    totals = tally.where("length = 0").select("lang", "n")
    words = tally.where("length = 1").select("lang", "key", "word", F.col("n").alias("f"))
    # Few beginnings fill a task and a language has a task for as many words, so
    # both lists are shorter than the texts by six digits.
    common = np.array([r.key for r in tally.where("length > 1").select("key").distinct().collect()], np.int64)
    together = totals.agg(F.sum("n").alias("all"))
    share = F.col("n") / F.col("all") * int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = totals.crossJoin(F.broadcast(together)).select(
        "lang", F.ceil(F.greatest(share, F.col("n") / task_rows)).alias("tasks")
    ).where("tasks > 1")
    route = _route(common.view(np.uint64), {r.lang: r.tasks for r in tasks.collect()})
    packed = rows.mapInPandas(route, "lang string, task long, rows long, data binary")
    counted = packed.groupBy("lang", "task").applyInPandas(_count(least), "lang string, keys array<long>, f long")
    phrases = counted.groupBy("lang", "keys").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    spelled = (
        phrases.select("lang", "keys", "f", F.posexplode("keys").alias("at", "key"))
        .join(words.select("lang", "key", "word"), ["lang", "key"])
        .groupBy("lang", "keys", "f").agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words"))
    )
    every = spelled.select("lang", "words", "f").union(words.select("lang", F.array("word"), "f"))
    return totals, materialize(spark, every.select("lang", "words", _text("words").alias("phrase"), "f"), "phrases")


def _text(words: str | Column) -> Column:
    return F.array_join(words, " ")


def collocations(
    docs: DataFrame, least: int = 100, top: int = 2000, inside_percent: int = 100, task_rows: int = TASK_ROWS
) -> DataFrame:
    """The phrases of two to five words that hold together best, per language.

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty); other
    columns are not read, and repeated rows count each time. A to Z count as
    lower case. Pieces end at ``. , ; : ! ?`` and line ends, and no phrase
    crosses them. With ``n`` words in a language, a phrase that occurs ``a``
    times and whose parts occur ``l`` and ``r`` times has the score ``1000 a n
    / (l r)``, rounded down, at the cut where that is lowest (of equal ones,
    the first). Phrases need ``a >= least``. One that lies inside a longer
    phrase with at least ``inside_percent`` of its occurrences is left out.

    Returns the first ``top`` of each language by score, ``a`` and phrase:
    ``lang, rank, phrase, a, l, r, n, score``. Words are compared by 64-bit
    hashes. Texts without a frequent phrase give an empty table. About
    ``task_rows`` suffixes meet in one task.
    """
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    totals, every = _frequent(rows, least, task_rows)
    phrases = every.where(F.size("words") > 1)
    counts = every.select("lang", "phrase", "f")
    cut = phrases.select(
        "lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    ).withColumns({"left": _text(F.slice("words", 1, F.col("k"))), "right": _text(F.slice("words", F.col("k") + 1, LONGEST))})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    wide = {c: f"cast({c} as decimal(19, 0))" for c in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    best = cut.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda at: _text(F.slice("words", at, k))
    )))
    inside = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(
        F.max("f").alias("longer")
    )
    alone = best.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside_percent)
    )
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return alone.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return collocations(read_table(spark, root, "documents"))
