"""Question statistics, copied sheets, the regression and the blurred release."""

import re

import numpy as np
import pytest

from microdata.operators import adjustments
from microdata.plans import adjustments as adjusted
from microdata.plans.common import clean_rows, income_codes
from tests.oracle import  shuffled_rows


def fitted(rows, terms):
    """Coefficients and standard errors by a general solver."""
    x = np.array([[t(r) for t in terms.values()] for r in rows], float)
    y = np.array([r.NU_NOTA_MT for r in rows])
    best, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    assert rank == len(terms)
    spread = ((y - x @ best) ** 2).sum() / (len(y) - len(terms))
    return dict(zip(terms, zip(best, np.sqrt(spread * np.diag(np.linalg.inv(x.T @ x))))))


def test_regression_equals_a_general_solver(spark, mid_root):
    codes = {r.Q006 for r in income_codes(spark, mid_root).collect()}
    rows = [r for r in clean_rows(spark, mid_root).collect() if r.TP_ESCOLA in ("2", "3") and r.Q006 in codes]
    got = {(r.ANO, r.TERMO): r for r in adjusted.maths_score_regression(spark, mid_root).collect()}
    seen = set()
    for year in {r.ANO for r in rows}:
        own = [r for r in rows if r.ANO == year]
        terms = {"INTERCEPTO": lambda r: 1, "RENDA": lambda r: r.Q006_VALOR / 1000, "PRIVADA": lambda r: r.TP_ESCOLA == "3"}
        terms |= {region: lambda r, region=region: r.REGIAO == region for region in {r.REGIAO for r in own} - {"Sudeste"}}
        for term, (value, error) in fitted(own, terms).items():
            row = got[year, term]
            assert (row.COEF, row.ERRO, row.N) == (pytest.approx(value, rel=1e-7), pytest.approx(error, rel=1e-7), len(own))
            seen.add((year, term))
    assert seen == set(got)


def test_dependent_terms_and_few_rows_give_nulls(spark):
    # Made-up rows: 2020 without the reference region, 2021 with one income, 2022 with three rows.
    rows = [(2020, "2" if k % 3 else "3", "ABC"[k % 3 - 1], 100 * (k % 5), "Sul", 400.0 + k) for k in range(9)]
    rows += [(2021, "2" if k % 3 else "3", "A", 300, "Sudeste", 400.0 + k) for k in range(9)]
    rows += [(2022, "23"[k % 2], "AB"[k // 2], 300 * k, "Sudeste", 400.0 + k) for k in range(3)]
    clean = spark.createDataFrame(rows, "ANO int, TP_ESCOLA string, Q006 string, Q006_VALOR int, REGIAO string, NU_NOTA_MT double")
    codes = spark.createDataFrame([("A",), ("B",), ("C",)], "Q006 string")
    got = adjustments.score_regression(clean, codes).collect()
    assert len(got) == 4 + 3 + 3 and all(r.COEF is None and r.ERRO is None for r in got)


def test_release_reads_stored_clean_rows(spark, small_root, monkeypatch):
    given, blurred = [], adjustments.blurred_release
    monkeypatch.setattr(adjustments, "blurred_release", lambda clean, least: given.append(clean) or blurred(clean, least))
    adjusted.anonymised_release(spark, small_root)
    assert given[0].inputFiles() and not any("exam_records" in file for file in given[0].inputFiles())
    assert "NU_INSCRICAO" not in given[0].columns


def test_release_blurs_no_more_than_needed(spark):
    # Made-up rows with repeats and nulls in traits and places.
    rng = np.random.RandomState(7)
    traits, places = ("sex", "school"), ("town", "state", "region")
    rows = []
    for k in range(400):
        state = rng.choice(["s1", "s2", "s3", None])
        town = rng.choice([None, *(f"{state}-{n}" for n in range(6))])
        rows.append((rng.choice(["F", "M", None]), rng.choice(list("123"), p=[0.9, 0.09, 0.01]), town, state, state and f"r{state in ('s1', 's2')}", k))
    want, left = set(), rows
    for level in range(4):
        shown = [(*r[:2], *[None] * level, *r[2 + level:5]) for r in left]
        enough = [shown.count(x) >= 5 for x in shown]
        want |= {(*x, r[5], level) for x, r, ok in zip(shown, left, enough) if ok}
        left = [r for r, ok in zip(left, enough) if not ok]
    clean = spark.createDataFrame([tuple(x if x is None or isinstance(x, int) else str(x) for x in r) for r in rows], "sex string, school string, town string, state string, region string, k int")
    released = adjustments.blurred_release(clean, 5, traits, places)
    got = [tuple(r) for r in released.collect()]
    assert set(got) == want and len(got) == len(want) and {r[-1] for r in got} == {0, 1, 2, 3} and left
    assert len(shuffled_rows(released)) == 4  # the rows, and the combinations to be counted, judged and joined
