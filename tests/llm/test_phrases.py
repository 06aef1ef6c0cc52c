"""Collocations compared with counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from microdata.llm.phrases import collocations, sorted_counts

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SCHEMA = "lang string, text string, phrase string, n int, rank int"


def brute_force(rows, least, top, inside_percent=100):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    out = []
    for lang, f in counts.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {
            p[i : i + k] for p in phrases for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * f[p] >= inside_percent * f[p[i : i + k]]
        }
        ranked = []
        for p in phrases:
            if p not in inside:
                score, k = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for place, (score, a, text, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, place, text.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def made_up_rows():
    """Random prose made up for the test: few words, one pair in a third of it, odd rows."""
    rng = random.Random(8)
    vocabulary = [c + d for c in "abcdé日" for d in "xyz\x85"]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(1, 120)):
            words += ["Of", "the"] if rng.random() < 0.2 else [rng.choice(vocabulary) + rng.choice(["", "", "", "", ",", "\n", "\t"])]
        rows.append((rng.choice(["en", "en", "fr", None, ""]), " ".join(words)))
    return [*rows, *rows[:9], ("en", None), (None, ""), ("fr", " .\t,"), ("de", "only once"), ("en", "of the " * 30_000)]


@pytest.mark.parametrize("task_rows,least,top,inside", [(2_000_000, 5, 2000, 100), (640, 12, 15, 90), (64, 3, 40, 100)])
def test_matches_brute_force(spark, task_rows, least, top, inside):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "a", 1, 2) for r in rows], SCHEMA).repartition(4)
    got = collocations(docs, least, top, inside, task_rows)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, least, top, inside)


def test_quicksort_counts_every_beginning():
    rng = np.random.RandomState(2)
    rows = rng.randint(1, 5, (5, 4000)).astype(np.uint64)
    rows[3:, ::3] = 0
    weights = rng.randint(1, 4, 4000)
    expected = Counter()
    for column, n in zip(rows.T.tolist(), weights.tolist()):
        for k in range(2, 6):
            if column[k - 1]:
                expected[tuple(column[:k])] += n
    got = {tuple(p.tolist()): n for p, n in sorted_counts(rows, weights, np.full(4000, 2, np.uint8), 40)}
    assert got == {p: n for p, n in expected.items() if n >= 40}


def test_texts_without_frequent_phrases_give_none(spark):
    docs = spark.createDataFrame([("en", "a b c", "", 1, 1)], SCHEMA)
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0
