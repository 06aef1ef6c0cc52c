import pytest

from microdata.plans import breakdowns, comparisons, distributions
from microdata.plans.sql import statement
from tests.oracle import compare, duck

CASES = [
    (comparisons, "compare_years"),
    (comparisons, "state_extremes"),
    (comparisons, "region_extremes"),
    (comparisons, "school_type_gap"),
    (comparisons, "school_gap_by_state"),
    (comparisons, "income_band_gap"),
    (comparisons, "internet_access_gap"),
    (comparisons, "income_band_distribution"),
    (comparisons, "high_scorer_share_by_band"),
    (comparisons, "income_band_state_pivot"),
    (comparisons, "year_over_year_state_change"),
    (comparisons, "state_rank_by_year"),
    (comparisons, "state_rank_change"),
    (breakdowns, "regional_dispersion_by_year"),
    (breakdowns, "subject_means_by_state"),
    (breakdowns, "mean_by_sex_and_race"),
    (breakdowns, "mean_by_parent_education"),
    (breakdowns, "school_income_crosstab"),
    (breakdowns, "region_band_cube"),
    (breakdowns, "state_rollup_counts"),
    (breakdowns, "municipality_means"),
    (breakdowns, "top_municipalities_by_state"),
    (breakdowns, "essay_score_distribution"),
    (breakdowns, "registration_reuse_across_years"),
    (distributions, "maths_histogram"),
    (distributions, "maths_median_by_state"),
    (distributions, "maths_gini_by_year"),
    (distributions, "maths_percent_rank"),
    (distributions, "maths_zscore"),
    (distributions, "score_outliers_by_state"),
    (distributions, "theil_index_by_region"),
    (distributions, "income_score_correlation_by_state"),
    (distributions, "income_score_slope"),
    (distributions, "correlation_confidence_interval"),
    (distributions, "spearman_income_score"),
]


@pytest.mark.parametrize(
    "module,name",
    [(distributions, "maths_median_by_state"), (distributions, "spearman_income_score"),
     (comparisons, "state_extremes"), (breakdowns, "region_band_cube")],
    ids=["median", "spearman", "extremes", "cube"],
)
def test_analysis_matches_sql_on_odd_rows(spark, odd_root, module, name):
    df = getattr(module, name)(spark, odd_root)
    compare(df, duck(odd_root), statement(name), rel=1e-7)


def test_deciles_within_rank_error(spark, mid_root):
    from microdata.plans.common import clean_rows

    got = {(r.ANO, round(r.QUANTILE, 1)): r.VALUE
           for r in distributions.maths_deciles_approx(spark, mid_root).collect()}
    clean = clean_rows(spark, mid_root).select("ANO", "NU_NOTA_MT").toPandas()
    for year, grp in clean.groupby("ANO"):
        xs = sorted(grp["NU_NOTA_MT"])
        n = len(xs)
        prev = float("-inf")
        for i in range(1, 10):
            q = i / 10
            v = got[(year, q)]
            assert v >= prev
            prev = v
            target = -(-q * n // 1)
            ranks = [k + 1 for k, x in enumerate(xs) if x == v]
            assert ranks, "value must come from the data"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("buckets", [1, 2, 7, 64])
def test_rank_statistics_are_exact_for_any_bucket_count(spark, buckets):
    from microdata.operators import ranking

    # Made-up values with ties, one hot value and a one-row group.
    rows = [("a", float(v)) for v in [5, 1, 3, 3, 3, 9, 7, 7, 2, 8]] + [("b", 4.0)] + [("c", 1.0)] * 50 + [("c", 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.med, r.q1, r.n) for r in ranking.exact_quantiles(df, ["g"], "x", [0.5, 0.25], ["med", "q1"], buckets).collect()}
    import statistics

    for g in ("a", "b", "c"):
        xs = sorted(x for gg, x in rows if gg == g)
        n = len(xs)
        h = 0.25 * (n - 1)
        lo, hi = int(h // 1), int(-(-h // 1))
        q1 = xs[lo] + (xs[hi] - xs[lo]) * (h - lo)
        assert got[g] == (statistics.median(xs), q1, n)
    ranks = {(r.g, r.x): r.RANK for r in ranking.percent_rank(df, ["g"], "x", buckets).collect()}
    for g, x in rows:
        assert ranks[(g, x)] == 1 + sum(1 for gg, y in rows if gg == g and y < x)
    gini = {r.g: r.GINI for r in ranking.gini(df, ["g"], "x", buckets).collect()}
    for g in ("a", "c"):
        xs = [x for gg, x in rows if gg == g]
        want = sum(abs(a - b) for a in xs for b in xs) / (2 * len(xs) ** 2 * (sum(xs) / len(xs)))
        assert gini[g] == pytest.approx(want, rel=1e-12)


@pytest.mark.parametrize(
    "module,name",
    [(comparisons, "internet_access_gap"), (breakdowns, "mean_by_parent_education"),
     (breakdowns, "mean_by_sex_and_race"), (breakdowns, "municipality_means"),
     (breakdowns, "top_municipalities_by_state"), (breakdowns, "essay_score_distribution")],
    ids=lambda x: x if isinstance(x, str) else "",
)
def test_carried_columns_follow_the_full_survivor_order(spark, odd_root, module, name):
    """Copies equal in every output value but not in carried columns pick the same survivor."""
    compare(getattr(module, name)(spark, odd_root), duck(odd_root), statement(name), rel=1e-7)
