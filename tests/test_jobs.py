import tempfile

import pytest
from pyspark.sql import functions as F

from microdata import profile
from microdata.plans import jobs, results
from microdata.plans.common import clean_rows
from microdata.sinks import releases, store


def same_rows(a, b):
    a = a.select(*profile.CLEAN_COLUMNS)
    b = b.select(*profile.CLEAN_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_store_round_trip_and_rerun(spark, mid_root):
    out = tempfile.mkdtemp(prefix="store-")
    first = jobs.store_clean_years(spark, mid_root, out=out)
    assert first.schema.simpleString() == spark.createDataFrame([], profile.CLEAN_SCHEMA).schema.simpleString()
    assert same_rows(first, clean_rows(spark, mid_root))
    again = jobs.store_clean_years(spark, mid_root, out=out)
    assert same_rows(again, clean_rows(spark, mid_root))


def test_csv_export_round_trip(spark, odd_root):
    out = tempfile.mkdtemp(prefix="csv-")
    back = jobs.export_clean_csv(spark, odd_root, out=out)
    clean = clean_rows(spark, odd_root)
    assert same_rows(back, clean)
    # Empty state texts stay empty and are not read back as null.
    assert back.where(F.col("SG_UF_PROVA") == "").count() == clean.where(F.col("SG_UF_PROVA") == "").count()
    assert same_rows(jobs.export_clean_csv(spark, odd_root, out=out), clean)
    import os

    years = sorted(d for d in os.listdir(out) if d.startswith("ANO="))
    assert years == sorted(f"ANO={r.ANO}" for r in clean.select("ANO").distinct().collect())
    text = open(next(os.path.join(out, years[0], f) for f in os.listdir(os.path.join(out, years[0])) if f.endswith(".csv")), encoding="utf-8").readline()
    assert text.strip() == ",".join(c for c in profile.CLEAN_COLUMNS if c != "ANO")


def test_rewrite_one_year_touches_only_that_year(spark, mid_root):
    out = tempfile.mkdtemp(prefix="rewrite-")
    store = jobs.rewrite_one_year(spark, mid_root, year=2021, out=out)
    clean = clean_rows(spark, mid_root)
    assert same_rows(store.where("ANO <> 2021"), clean.where("ANO <> 2021"))
    assert same_rows(store.where("ANO = 2021"), jobs.year_rows_from_lines(spark, mid_root, 2021))
    assert store.where("ANO = 2021").count() > 0


def test_rewrite_with_no_rows_empties_the_year(spark, mid_root):
    out = tempfile.mkdtemp(prefix="rewrite-")
    store = jobs.rewrite_one_year(spark, mid_root, year=2031, out=out)
    clean = clean_rows(spark, mid_root)
    assert store.where("ANO = 2031").count() == 0
    assert same_rows(store, clean)


def test_year_rows_take_only_the_lines_of_that_years_files(spark, mid_root):
    root = tempfile.mkdtemp(prefix="tables-")
    header = ";".join(profile.USED_COLUMNS)
    # Made-up deliveries of two years, and later one that no landing record names.
    lines = [(f, n, text.encode()) for f in (1, 2) for n, text in ((1, header), (2, ";".join([str(f)] * 9)))]
    for name in ("income_codes", "state_regions"):
        spark.read.parquet(f"{mid_root}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([(1, 2020, "UTF-8"), (2, 2021, "UTF-8")], "FILE_ID long, ANO int, ENCODING string").write.parquet(f"{root}/landed_files.parquet")
    schema = "FILE_ID long, LINE_NO long, LINE binary"
    spark.createDataFrame(lines, schema).write.parquet(f"{root}/exam_lines.parquet")
    assert [(r.ANO, r.NU_INSCRICAO) for r in jobs.year_rows_from_lines(spark, root, 2021).collect()] == [(2021, "2")]
    assert jobs.year_rows_from_lines(spark, root, 2031).count() == 0
    spark.createDataFrame([(3, n, text) for _, n, text in lines[:2]], schema).write.mode("append").parquet(f"{root}/exam_lines.parquet")
    with pytest.raises(Exception, match="without a landing record"):
        jobs.year_rows_from_lines(spark, root, 2021).collect()


def test_merge_late_corrections_equals_cleaning_everything(spark, mid_root):
    out = tempfile.mkdtemp(prefix="merge-")
    merged = jobs.merge_late_corrections(spark, mid_root, out=out)
    assert same_rows(merged, clean_rows(spark, mid_root))


def test_yearly_job_counts_and_rerun(spark, mid_root):
    out = tempfile.mkdtemp(prefix="job-")
    first = {r.RESULT: r.ROWS for r in jobs.yearly_results_job(spark, mid_root, out=out).collect()}
    assert set(first) == set(profile.RESULT_TABLES)
    assert first["media_por_uf"] == results.mean_by_state(spark, mid_root).count()
    assert first["correlacao_renda"] == results.income_score_correlation(spark, mid_root).count()
    second = {r.RESULT: r.ROWS for r in jobs.yearly_results_job(spark, mid_root, out=out).collect()}
    assert first == second
    stored = releases.read_result(spark, out, "media_por_uf")
    ref = results.mean_by_state(spark, mid_root)
    assert stored.exceptAll(ref).count() == 0


def test_yearly_job_with_year_list(spark, mid_root):
    out = tempfile.mkdtemp(prefix="job-")
    got = {r.RESULT: r.ROWS for r in jobs.yearly_results_job(spark, mid_root, years=[2020, 2023, 2030], out=out).collect()}
    assert got["correlacao_renda"] == 3


def test_analyses_read_the_clean_store_when_set(spark, mid_root):
    from microdata.plans.common import StoredRoot
    from tests.oracle import assert_same_rows, spark_rows

    out = tempfile.mkdtemp(prefix="store-")
    jobs.store_clean_years(spark, mid_root, out=out)
    direct = spark_rows(results.mean_by_state(spark, mid_root))
    stored = StoredRoot(mid_root, out)
    df = results.mean_by_state(spark, stored)
    import contextlib
    import io

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    plan = text.getvalue()
    assert "exam_records" not in plan and out in plan
    assert_same_rows(spark_rows(df), direct)


def test_storing_reads_the_raw_rows_whatever_is_stored(spark, small_root, mid_root):
    from microdata.plans.common import StoredRoot

    old = tempfile.mkdtemp(prefix="store-")
    jobs.store_clean_years(spark, small_root, out=old)
    new = jobs.store_clean_years(spark, StoredRoot(mid_root, old), out=tempfile.mkdtemp(prefix="store-"))
    assert new.count() == results.clean_yearly_records(spark, mid_root).count()


def test_a_year_without_rows_left_vanishes_on_a_rerun(spark, mid_root):
    root, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="job-")
    raw = spark.read.parquet(f"{mid_root}/exam_records.parquet")
    for name in ("income_codes", "state_regions"):
        spark.read.parquet(f"{mid_root}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    raw.write.parquet(f"{root}/exam_records.parquet")
    jobs.yearly_results_job(spark, root, years=[2020, 2021], out=out)
    raw.where("ANO != 2021").write.mode("overwrite").parquet(f"{root}/exam_records.parquet")
    jobs.yearly_results_job(spark, root, years=[2020, 2021], out=out)
    for read in (releases.read_clean(spark, out), releases.read_clean_csv(spark, out)):
        assert {r.ANO for r in read.select("ANO").distinct().collect()} == {2020}


def test_the_null_marker_as_text_survives_the_csv_export(spark):
    rows = spark.createDataFrame([(2020, "\\N", "\\\\N", None)], "ANO int, A string, B string, C string")
    out = tempfile.mkdtemp(prefix="csv-")
    store.write_csv_years(rows, out)
    back = store.read_csv_years(spark, out, "ANO int, A string, B string, C string", ["ANO", "A", "B", "C"])
    assert back.collect() == rows.collect()


def test_constant_groups_have_no_correlation(spark):
    from microdata.operators.stats import pearson

    rows = spark.range(0, 40_000, 1, 16).selectExpr("id % 40 AS g", "500.1 + id % 40 / 7.0 AS x", "rand(1) AS y")
    got = rows.select("g", rows.x.cast("double").alias("x"), "y").groupBy("g").agg(pearson("x", "y").alias("r"))
    assert {r.r for r in got.collect()} == {None}
