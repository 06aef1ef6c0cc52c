"""Passages that documents repeat from earlier documents, found on a De Bruijn graph of words.

Each window of consecutive words is an edge of the graph, from its first
words to its last. Edges that occur in several documents form paths; where
such a path does not branch, its edges follow each other in the document that
had them first, so they compact into one span named by that document and
place. Only edges near five words that several documents share are ever
shuffled: every window holds the five words with the smallest hash in it, and
equal windows hold the same ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microdata.llm.batches import free_name, text_batches
from microdata.llm.words import Words, covered, mix, slices, windows, words_of
from microdata.session import read_table

WINDOW = 13
# Words that decide whether a window may be shared. The more, the fewer windows
# meet by chance; any number up to the window's own finds all shared ones.
ANCHOR_WORDS = 5


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of a few words in the window from each word on, and which windows are whole."""
    _, whole = windows(words, size)
    few = min(ANCHOR_WORDS, size)
    runs, _ = windows(words, few)
    # Fewer bits make smaller rows; a chance match only costs a look at its edges.
    low = runs >> np.uint64(28)
    n, steps = len(low), size - few + 1
    out = low.copy()
    for k in range(1, steps):
        np.minimum(out[: n - k], low[k:], out=out[: n - k])
    return out.view(np.int64), whole


def _anchor_rows(size: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for first, last in slices(texts):
                words = words_of(texts[first:last])
                lows, whole = _anchors(words, size)
                lows, owner = lows[whole], words.owner()[whole]
                new = np.r_[True, (lows[1:] != lows[:-1]) | (owner[1:] != owner[:-1])][: len(lows)]
                ids = frame["doc_id"].values[first:last]
                yield pd.DataFrame({"anchor": lows[new], "doc_id": ids[owner[new]]})

    return run


def _edge_rows(size: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[frame["anchors"].notna()]
            texts, anchors = frame["text"].tolist(), frame["anchors"].tolist()
            for first, last in slices(texts):
                words = words_of(texts[first:last])
                lows, whole = _anchors(words, size)
                owner = words.owner()
                sizes = [len(a) for a in anchors[first:last]]
                shared = np.concatenate(anchors[first:last]).astype(np.int64)
                salt = mix(np.arange(last - first, dtype=np.uint64))
                wanted = shared.view(np.uint64) + np.repeat(salt, sizes)
                at = np.flatnonzero(whole & np.isin(lows.view(np.uint64) + salt[owner], wanted))
                hashes = windows(words, size)[0][at]
                ids = frame["doc_id"].values[first:last]
                yield pd.DataFrame({
                    "edge": hashes.view(np.int64), "doc_id": ids[owner[at]],
                    "place": at - words.bounds[owner[at]],
                })

    return run


def repeated_spans(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Spans whose every window of ``size`` words also starts in a document with a smaller id.

    One row per span: ``doc_id``, ``start`` and ``n_windows`` (in words from
    0; the span covers ``n_windows + size - 1`` words), ``source_id`` and
    ``source_start``, the first occurrence. ``docs`` needs ``doc_id`` (unique,
    not null) and ``text``; null texts and texts with fewer than ``size``
    words have no windows.
    """
    texts = text_batches(docs.select("doc_id", "text"))
    # Both sides of each join below read one shuffle: the rows are dealt by the
    # join's key first, and neither side filters them further.
    anchors = (
        texts.mapInPandas(_anchor_rows(size), "anchor long, doc_id long")
        .where("anchor is not null and doc_id is not null")
        .repartition("anchor")
    )
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = shared.where("low < high").select("anchor")
    wanted = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    edges = (
        texts.join(wanted.withColumnRenamed("doc_id", "anchor_doc_id"), F.expr("doc_id = anchor_doc_id"), "left")
        .mapInPandas(_edge_rows(size), "edge long, doc_id long, place int")
        .where("edge is not null and doc_id is not null")
        .repartition("edge")
    )
    firsts = edges.groupBy("edge").agg(F.min(F.struct("doc_id", "place")).alias("source"))
    hits = edges.join(firsts, "edge").where("source.doc_id < doc_id").select(
        "doc_id", "place", F.col("source.doc_id").alias("source_id"),
        (F.col("source.place") - F.col("place")).alias("shift"),
    )
    path = Window.partitionBy("doc_id", "source_id", "shift").orderBy("place")
    return (
        hits.withColumn("run", F.col("place") - F.row_number().over(path))
        .groupBy("doc_id", "source_id", "shift", "run")
        .agg(F.min("place").alias("start"), F.count("*").cast("int").alias("n_windows"))
        .select(
            "doc_id", "start", "n_windows", "source_id",
            (F.col("start") + F.col("shift")).alias("source_start"),
        )
    )


def with_spans(docs: DataFrame, spans: DataFrame, into: str = "repeats") -> DataFrame:
    """``docs`` with one more column ``into``: its spans as pairs of start and number of windows."""
    key = free_name(docs, "span_doc_id")
    own = spans.groupBy(F.col("doc_id").alias(key)).agg(
        F.flatten(F.collect_list(F.array("start", "n_windows"))).alias(into)
    )
    return docs.join(own, F.col("doc_id") == F.col(key), "left").drop(key)


def removed(words: Words, i: int, repeats: np.ndarray | None, size: int) -> np.ndarray:
    """Which words of text ``i`` lie in one of its repeated windows."""
    n = int(words.bounds[i + 1] - words.bounds[i])
    if repeats is None:
        return np.zeros(n, bool)
    starts, counts = np.asarray(repeats, np.int64).reshape(-1, 2).T
    begins = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return covered(begins, size, n)


def _kept_words(size: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, repeats in zip(frame["doc_id"], frame["text"], frame["repeats"]):
                kept = (text or "").encode("utf-8", "surrogatepass").split()
                n = len(kept)
                if repeats is not None:
                    gone = removed(words_of([text]), 0, repeats, size)
                    kept = [w for w, g in zip(kept, gone.tolist()) if not g]
                rows.append((doc_id, n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return run


def _cut(size: int):
    """Texts without their repeated words; white space between kept words stays as it is."""

    def run(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, repeats):
            if spans is not None and text:
                words = words_of([text])
                gone = np.flatnonzero(np.diff(np.r_[False, removed(words, 0, spans, size), False]))
                data, at, parts = words.data[1:-1], 0, []
                for first, last in gone.reshape(-1, 2):
                    parts.append(data[at : words.starts[first] - 1])
                    at = words.starts[last] - 1 if last < len(words.starts) else len(data)
                text = b"".join([*parts, data[at:]]).decode("utf-8", "replace")
            out.append(text)
        return pd.Series(out, dtype=object)

    return F.pandas_udf(run, "string")


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text``; the first occurrence stays."""
    into = free_name(docs, "repeats")
    rows = with_spans(docs, repeated_spans(docs, size), into)
    return rows.withColumn("text", _cut(size)("text", into)).select(*docs.columns)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeat earlier documents, and a digest of the words left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rows = with_spans(docs, repeated_spans(docs))
    return rows.mapInPandas(
        _kept_words(WINDOW), "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )
