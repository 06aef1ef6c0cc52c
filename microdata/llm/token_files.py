"""Token ids of documents in compressed files, in order of their ids."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microdata.llm.batches import text_batches
from microdata.llm.files import commit, manifest, new_file, open_file
from microdata.llm.range_coder import BLOCK_TOKENS, read_block, write_block
from microdata.llm.vocabularies import word_pair_file, word_pairs
from microdata.llm.words import slices, words_of
from microdata.session import materialize, read_table, work_folder

END_ID = 2
N_IDS = 49408
_MANIFEST = "file string, n_documents long, n_tokens long, n_bytes long, first_doc long"


def _write(folder: str, tokenizer_file: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"ids-{TaskContext.get().partitionId():05d}.blocks"
        keys, counts, parts = [], [], []
        waiting = n_documents = n_tokens = n_bytes = 0
        first_doc = None

        def flush(out) -> int:
            return write_block(out, np.array(keys), np.array(counts), np.concatenate(parts), N_IDS)

        with new_file(folder, name) as out:
            for frame in frames:
                texts, ids = frame["text"].tolist(), frame["doc_id"].tolist()
                first_doc = ids[0] if first_doc is None and ids else first_doc
                for first, last in slices(texts):
                    words = words_of(texts[first:last])
                    tokens, sizes = word_pairs(tokenizer_file).tokens(words)
                    ends = np.r_[0, np.cumsum(sizes)][words.bounds]
                    for i in range(last - first):
                        left = np.r_[tokens[ends[i] : ends[i + 1]], np.uint16(END_ID)]
                        n_documents, n_tokens = n_documents + 1, n_tokens + len(left)
                        while len(left):
                            piece, left = np.split(left, [BLOCK_TOKENS - waiting])
                            keys.append(ids[first + i])
                            counts.append(len(piece))
                            parts.append(piece)
                            waiting += len(piece)
                            if waiting == BLOCK_TOKENS:
                                n_bytes += flush(out)
                                keys, counts, parts, waiting = [], [], [], 0
            if waiting:
                n_bytes += flush(out)
        if n_documents:
            yield pd.DataFrame(
                [(name, n_documents, n_tokens, n_bytes, first_doc)],
                columns=["file", "n_documents", "n_tokens", "n_bytes", "first_doc"],
            )

    return run


def write_ids(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Encode every text, end it with id 2 and write all ids in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; null texts are
    empty. Each task writes one file of blocks; the files count once the
    manifest is written.
    """
    rows = text_batches(docs).select("doc_id", "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    commit(ordered.mapInPandas(_write(folder, tokenizer_file), _MANIFEST), folder)


def _documents(folder: str, name: str) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each document of a file with its ids, in parts where blocks end within it."""
    key, parts = None, []
    with open_file(folder, name) as stream:
        while (block := read_block(stream)) is not None:
            keys, counts, ids = block
            for own, part in zip(keys.tolist(), np.split(ids, np.cumsum(counts)[:-1])):
                if own != key and parts:
                    yield key, parts
                    parts = []
                key = own
                parts.append(part)
    if parts:
        yield key, parts


def _digests(folder: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name in frame["file"]:
                rows, start = [], 0
                for key, parts in _documents(folder, name):
                    n, crc = 0, 0
                    for part in parts:
                        n, crc = n + len(part), zlib.crc32(part.astype("<u4").tobytes(), crc)
                    rows.append((name, key, start, n, crc))
                    start += n
                yield pd.DataFrame(rows, columns=["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def _ids(folder: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name in frame["file"]:
                for key, parts in _documents(folder, name):
                    yield pd.DataFrame({"doc_id": [key], "ids": [np.concatenate(parts)]})

    return run


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of every document, read from the files."""
    return manifest(spark, folder).select("file").mapInPandas(_ids(folder), "doc_id long, ids array<int>")


def id_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where its ids start among all, their number and checksum, read from the files."""
    files = manifest(spark, folder)
    schema = "file string, doc_id long, start long, n_tokens long, ids_crc32 long"
    rows = materialize(spark, files.select("file").mapInPandas(_digests(folder), schema), "digests")
    # One row per file, so one task can add up where each begins.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    begins = files.select(
        F.col("file").alias("begin_file"), F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("begin")
    )
    return rows.join(begins, F.col("file") == F.col("begin_file")).select(
        "doc_id", (F.col("start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into files and report on each document from these files."""
    folder = work_folder(spark, "token-ids")
    write_ids(read_table(spark, root, "documents"), folder, word_pair_file())
    return id_digests(spark, folder)
