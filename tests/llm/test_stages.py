"""Stages of the cleaning pipeline on documents whose other columns clash with names used inside."""

import random

import pytest

import corpus_pipeline
from microdata.llm import leaks, repeats
from microdata.session import work_folder

CLASHING = "quality", "repeats", "span_doc_id", "leaked_doc_id", "kept_doc_id", "first_doc_id", "component_id", "edge", "anchors", "band"


def _documents():
    """Made-up prose with a copy, a shared passage, a benchmark item and odd rows."""
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8))) for _ in range(500)]
    prose = [" ".join(rng.choices(words, k=90)) for _ in range(12)]
    item = " ".join(rng.choices(words, k=20))
    shared = " ".join(rng.choices(words, k=40))
    texts = [*prose, prose[0] + " end", f"{prose[1][:200]} {shared} {prose[2][:100]}", f"{shared} {prose[3][:300]}", f"Yes {item} yes"]
    return item, [*texts, None, "", " \n", "word"]


@pytest.fixture(scope="module")
def corpus(spark):
    item, texts = _documents()
    root = work_folder(spark, "corpus")
    rows = [(i, t, "en", *["x"] * len(CLASHING)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "Yes")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, item


def test_each_stage_keeps_the_columns_and_does_its_work(spark, corpus):
    root, texts, item = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns
        assert {tuple(r)[3:] for r in out.collect()} == {("x",) * len(CLASHING)}
        left[name] = {r.doc_id: r.text for r in out.collect()}
    assert left["near copies"].keys() == set(range(len(texts))) - {12}
    assert left["repeated passages"][14] != texts[14] and left["repeated passages"][0] == texts[0]
    assert left["benchmark leaks"].keys() == set(range(len(texts))) - {15}
    assert not left["quality rules"].keys() & {16, 17, 18, 19}
    assert corpus_pipeline.run(spark, root).count() > 0


def test_short_items_are_reported_but_drop_no_document(spark):
    docs = spark.createDataFrame([(0, "Yes"), (1, "he said yes to it"), (2, "no")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes")], "item_id long, text string")
    assert {r.doc_id for r in leaks.leaks(docs, benchmark).collect()} == {0, 1}
    assert leaks.without_leaks(docs, benchmark).count() == 3
    assert leaks.without_leaks(docs, benchmark, least_words=1).count() == 1


def test_operators_accept_tables_with_clashing_columns(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(0, text, 1, "a"), (1, text, 2, "b")], "doc_id long, text string, repeats int, span_doc_id string")
    assert {(r.doc_id, r.text, r.repeats) for r in repeats.without_repeats(docs).collect()} == {(0, text, 1), (1, "", 2)}
