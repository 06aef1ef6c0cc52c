"""Plan shape and invariance checks for cleaning and the yearly results."""

import contextlib
import io
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from microdata import profile
from microdata.functions import parse_score
from microdata.operators import cleaning, ranking, results
from microdata.plans import distributions, jobs
from microdata.plans.common import income_codes, raw_records, state_regions
from microdata.sinks.store import read_years
from tests.oracle import assert_same_rows, shuffled_rows, spark_rows


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def _clean(spark, root, raw=None):
    raw = raw if raw is not None else raw_records(spark, root)
    return cleaning.clean_records(raw, income_codes(spark, root), state_regions(spark, root))


def test_cleaning_and_results_run_without_python(spark, mid_root):
    clean = _clean(spark, mid_root)
    for df in (clean, results.mean_by_state(clean), results.regional_dispersion(clean),
               results.income_score_correlation(clean, raw_records(spark, mid_root).select("ANO").distinct())):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cleaning_shuffles_the_rows_once(spark, mid_root):
    plan = plan_of(_clean(spark, mid_root))
    row_exchanges = [ln for ln in plan.splitlines() if re.search(r"\bExchange\b", ln) and "Broadcast" not in ln]
    assert len([ln for ln in row_exchanges if ln.strip().startswith(("+-", ":", "Exchange"))]) == 1


def test_cleaning_shuffles_each_score_once(spark, mid_root):
    (row,) = shuffled_rows(_clean(spark, mid_root))
    assert row.count('"double"') == 1
    assert len(re.findall("NU_NOTA_(?:CN|CH|LC)", row)) == 3


def test_clean_rows_hold_the_scores_as_parsed(spark, mid_root):
    # Made-up score texts, each in two equal rows.
    texts = ["545,2", '"0,1"', "-0,0", "1e-320", "1e22", "123456789,123456789", "NaN", "inf", "-Infinity", "abc", "", None]
    rows = [(f"{k:03d}", text) for k, text in enumerate(texts)] * 2
    made = spark.createDataFrame(rows, "NU_INSCRICAO string, text string")
    first = raw_records(spark, mid_root).where("SG_UF_PROVA = 'SP'").limit(1).drop("NU_INSCRICAO", *profile.SCORE_COLUMNS)
    raw = made.crossJoin(first).withColumns({c: F.col("text") for c in profile.SCORE_COLUMNS}).withColumn(profile.MATHS, F.lit("500"))
    want = {r[0]: repr(r[1]) for r in made.select("NU_INSCRICAO", parse_score("text")).collect()}
    got = _clean(spark, mid_root, raw).collect()
    assert len(got) == len(texts)
    for r in got:
        assert {repr(r.NU_NOTA_CN), repr(r.NU_NOTA_CH), repr(r.NU_NOTA_LC)} == {want[r.NU_INSCRICAO]}


def test_scan_gets_pushed_filters_and_pruned_columns(spark, mid_root):
    plan = plan_of(results.mean_by_state(_clean(spark, mid_root)))
    assert "PushedFilters: [IsNotNull(NU_INSCRICAO), IsNotNull(SG_UF_PROVA), IsNotNull(NU_NOTA_MT)]" in plan
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "TX_RESPOSTAS_MT" not in read and "NO_MUNICIPIO_PROVA" not in read


def test_year_filter_prunes_store_partitions(spark, mid_root):
    out = tempfile.mkdtemp(prefix="prune-")
    jobs.store_clean_years(spark, mid_root, out=out)
    df = read_years(spark, out, [2021])
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(ANO" in plan and "(ANO" in plan
    assert {r.ANO for r in df.select("ANO").distinct().collect()} == {2021}


@pytest.mark.parametrize("partitions", [1, 5])
def test_clean_rows_do_not_depend_on_row_order_or_partitioning(spark, odd_root, partitions):
    raw = raw_records(spark, odd_root)
    base = spark_rows(_clean(spark, odd_root).select(*profile.CLEAN_COLUMNS))
    shuffled = raw.withColumn("__k", F.rand(7)).repartition(partitions).sortWithinPartitions("__k").drop("__k")
    other = spark_rows(_clean(spark, odd_root, shuffled).select(*profile.CLEAN_COLUMNS))
    assert_same_rows(other, base)


def test_results_do_not_depend_on_ansi_mode(spark, odd_root):
    clean_on = spark_rows(results.mean_by_state(_clean(spark, odd_root)))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        clean_off = spark_rows(results.mean_by_state(_clean(spark, odd_root)))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert_same_rows(clean_off, clean_on)


@pytest.mark.parametrize("name", ["maths_zscore", "maths_percent_rank", "score_outliers_by_state"])
def test_rows_keep_their_place_when_they_get_group_figures(spark, mid_root, name):
    plan = plan_of(getattr(distributions, name)(spark, mid_root))
    rows = [k for k in range(len(plan)) if plan.startswith("hashpartitioning(ANO", k)]
    assert "BroadcastHashJoin" in plan and not [plan[k : k + 80] for k in rows]


def test_rank_statistics_take_null_groups_and_values(spark):
    # Made-up rows: one group is null, one value is missing.
    rows = [(None, 1.0, 5.0), (None, 2.0, 6.0), (None, 2.0, 9.0), ("a", 1.0, 2.0), ("a", None, 1.0), ("b", 3.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    ranks = {(r.g, r.y): r.RANK for r in ranking.percent_rank(df, ["g"], "x").collect()}
    assert ranks == {(None, 5.0): 1, (None, 6.0): 2, (None, 9.0): 2, ("a", 2.0): 1, ("a", 1.0): None, ("b", 1.0): 1}
    found = {r.g: r.r for r in ranking.rank_correlation(df, ["g"], "x", "y", "r").collect()}
    assert found[None] == pytest.approx(0.8660254037844387) and found["a"] is None and found["b"] is None
