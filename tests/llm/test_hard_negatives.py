"""Hard negatives compared with a search over all rows in plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from microdata.llm import hard_negatives as module
from microdata.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string, slot string, anchor string"


def brute_force(rows, positives, negatives, low, high):
    out = []
    for a, label, v in rows:
        if a % 3:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, other, w in rows)
        near = [(-s, b) for s, b, other in scored if other == label and b != a][:positives]
        for top, p in near:
            window = [(b, -s) for s, b, other in scored if other != label and low * top <= -100 * s <= high * top]
            out += [(a, p, k, b, top, s) for k, (b, s) in enumerate(window[:negatives], 1)]
    return sorted(out)


def made_up_rows(n, spread, seed):
    """Random small vectors made up for the test, with many ties, one label on a third of the rows."""
    rng = random.Random(seed)
    common = [rng.randint(-spread, spread) for _ in range(6)]
    return [
        (i, 0 if i % 3 == 0 else rng.randint(0, 3), common if i % 4 == 0 else [rng.randint(-spread, spread) for _ in range(6)])
        for i in range(n)
    ]


@pytest.mark.parametrize(
    "spread,positives,negatives,low,high", [(3, 5, 3, 50, 95), (40, 4, 2, 10, 100), (10**7, 5, 3, 50, 95), (9 * 10**7, 2, 9, 0, 60)]
)
def test_matches_brute_force(spark, monkeypatch, spread, positives, negatives, low, high):
    monkeypatch.setattr(module, "BLOCK_ROWS", 17)
    rows = made_up_rows(120, spread, spread)
    vectors = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(5)
    got = hard_negatives(vectors, F.col("vec_id") % 3 == 0, positives, negatives, low, high)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, positives, negatives, low, high)


def test_odd_rows(spark):
    whole = [(0, 1, [4, 4]), (1, 1, [4, 3]), (2, 2, [3, 2]), (3, 2, [3, 2, 9]), (6, 1, [5])]
    odd = [
        (None, 1, [4, 4]), (4, None, [4, 4]), (5, 1, None), (7, 1, [4, None]), (8, 1, [2**40, 1]),
        (2, 2, [3, 2]), (2, 3, [9, 9]),
    ]
    vectors = spark.createDataFrame([(*r, "a", "b", "c") for r in whole + odd], SCHEMA)
    got = hard_negatives(vectors, F.col("vec_id") % 3 == 0)
    padded = [(i, label, (v + [0, 0])[:3]) for i, label, v in whole]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(padded, 5, 3, 50, 95)


def test_tables_without_rows_anchors_or_positives_give_none(spark):
    lonely = spark.createDataFrame([(0, 1, [1, 2], "", "", ""), (1, 2, [1, 1], "", "", "")], SCHEMA)
    for vectors, anchor in ((lonely.limit(0), F.lit(True)), (lonely, F.lit(False)), (lonely, F.lit(True))):
        assert hard_negatives(vectors, anchor).count() == 0
