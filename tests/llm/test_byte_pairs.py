"""Byte pair encoding compared with the tiktoken library, and decoding with the texts."""

import random

import numpy as np
import pytest
import tiktoken

from microdata.llm import byte_pairs
from microdata.llm.byte_pairs import BytePairs, rank_file


@pytest.fixture(scope="module")
def model():
    return BytePairs(rank_file())


@pytest.fixture(scope="module")
def reference(model):
    return tiktoken.Encoding(
        "own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=model.ranks, special_tokens={}
    )


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def made_up_texts():
    """Random texts made up for the test, rich in white space and odd characters."""
    rng = random.Random(3)
    signs = "ab 'stdeé日,.12\n\t \r ​\x1c\U0001f600"
    return ["".join(rng.choices(signs, k=rng.randint(0, 70))) for _ in range(3000)]


def test_ids_are_those_of_the_library(model, reference):
    for text in [*made_up_texts(), "we'll it's 'd", "x" * 3001, "ab" * 1500, "ab" * 700 + "\n" * 90 + " end"]:
        assert ids(model.encode(text)) == reference.encode_ordinary(text)
        assert model.decode(model.encode(text)) == text.encode()


def test_long_texts_are_cut_only_where_pieces_begin(model, reference, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 5)
    monkeypatch.setattr(byte_pairs, "REMEMBERED_PIECES", 3)
    for text in made_up_texts():
        assert ids(model.encode(text)) == reference.encode_ordinary(text)


def test_every_row_is_encoded_and_decoded(spark, reference):
    long = "many words of one text, " * 60_000
    texts = [None, "", " \t\n", "one", "one", long, "x" * 200_000, *made_up_texts()[:50]]
    rows = [(None if i == 3 else i // 2, t, "a", "b") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string, decoded string").repartition(3)
    got = byte_pairs.decode(byte_pairs.encode(docs, rank_file()), rank_file())
    assert got.columns == ["doc_id", "ids", "decoded"]
    found = sorted((str(r.doc_id), bytes(r.decoded), len(r.ids)) for r in got.collect())
    assert found == sorted(
        (str(i), (t or "").encode(), 4 * len(reference.encode_ordinary(t or ""))) for i, t, *_ in rows
    )


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(docs, rank_file()), rank_file()).count() == 0
