"""Storage jobs: the clean store, CSV exports, year rewrites, merges and the yearly job.

Each job writes under an output folder it is given, or, when none is given,
under a fresh folder inside the session's checkpoint folder, and returns
what it wrote read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata import profile
from microdata.operators import cleaning
from microdata.operators.long_form import long_form
from microdata.plans import comparisons
from microdata.plans import results as published
from microdata.plans.audits import split_by_correction
from microdata.plans.common import StoredRoot, clean_rows, income_codes, raw_records, state_regions
from microdata.plans.ingest import report_archives_without_data
from microdata.session import read_table, work_folder
from microdata.sinks import releases
from microdata.sinks import store as sink
from microdata.sources import deliveries, delimited


def store_clean_years(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean rows as Parquet partitioned by file year and return the store read back."""
    folder = out or work_folder(spark, "clean-store")
    sink.write_years(clean_rows(spark, str(root)), folder)
    return sink.read_store(spark, folder)


def export_clean_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export each year's clean rows as a headed UTF-8 CSV folder and return the export read back."""
    folder = out or work_folder(spark, "clean-csv")
    sink.write_csv_years(clean_rows(spark, str(root)), folder)
    return sink.read_csv_years(spark, folder)


def year_rows_from_lines(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Clean rows of one year rebuilt from its raw delimited files.

    The year's files count as landed together, so copies of a key are ranked
    by the larger file id, then the larger line number. Lines of other years'
    files are left out; lines of a file that no landing record names fail the job.
    """
    landed = read_table(spark, root, "landed_files")
    files = landed.where(F.col("ANO") == year)
    lines = read_table(spark, root, "exam_lines").join(landed.where(F.col("ANO") != year), "FILE_ID", "left_anti")
    parsed = delimited.parse_lines(lines, files)
    return cleaning.clean_records(
        parsed, income_codes(spark, root), state_regions(spark, root), order=("FILE_ID", "LINE_NO")
    )


def rewrite_one_year(
    spark: SparkSession, root: str, year: int = 2021, out: str | None = None
) -> DataFrame:
    """Replace one year of the clean store with that year's rows from its delimited files.

    The store is first written from the raw rows; then only ``year``'s
    partition is replaced (emptied if the files give no rows), and the whole
    store is returned.
    """
    folder = out or work_folder(spark, "clean-store")
    sink.write_years(clean_rows(spark, str(root)), folder)
    new_rows = year_rows_from_lines(spark, root, year)
    staged = work_folder(spark, "year-rows")
    new_rows.drop(profile.YEAR).write.mode("overwrite").parquet(staged)
    sink.replace_year(spark, spark.read.parquet(staged), folder, year)
    return sink.read_store(spark, folder)


def merge_late_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge late correction deliveries into a store built from the other deliveries.

    Matched keys are replaced when the correction wins the survivor order,
    new keys are inserted, and rows of other keys and years stay as stored.
    """
    folder = out or work_folder(spark, "clean-store")
    corrections, originals = split_by_correction(spark, root)
    codes, states = income_codes(spark, root), state_regions(spark, root)
    base = cleaning.clean_records(originals, codes, states, keep_order=True)
    sink.write_years(base, folder)
    incoming = cleaning.clean_records(corrections, codes, states, keep_order=True)
    sink.merge_into_store(spark, folder, incoming)
    return sink.read_store(spark, folder)


def yearly_results_job(
    spark: SparkSession,
    root: str,
    years: Sequence[int] | None = None,
    out: str | None = None,
) -> DataFrame:
    """The whole yearly job: clean and store every year, then write the five result tables.

    Clean rows are written once as year-partitioned Parquet and as per-year
    CSV; the results are computed from the stored Parquet, never from the
    raw text, in one grouping-sets pass whose small output feeds all five
    tables. All outputs come into force together, so a run that fails changes
    none. Without ``years`` every year of the raw rows is run and no other
    stays. Returns one row per result table with its row count (counted
    on the cached aggregate, not by rereading the tables).
    """
    folder = out or work_folder(spark, "yearly-job")
    raw = raw_records(spark, root)
    done = _clean_and_publish(spark, root, raw, years, folder)
    return spark.createDataFrame(list(done.result_rows.items()), "RESULT string, ROWS bigint")


def _clean_and_publish(
    spark: SparkSession, root: str, raw: DataFrame, years: Sequence[int] | None, folder: str
) -> releases.Published:
    """Publish the clean rows of ``raw`` and their result tables under ``folder``."""
    clean = cleaning.clean_records(raw, income_codes(spark, root), state_regions(spark, root))
    every = years if years is not None else sorted(r[0] for r in raw.select("ANO").distinct().collect())
    return releases.publish(spark, folder, clean, every, only=years is None)


def _published(spark: SparkSession, folder: str) -> DataFrame:
    """The five result tables under ``folder``, read back as one table in long form."""
    return long_form({name: releases.read_result(spark, folder, name) for name in profile.RESULT_TABLES})


def withdrawn_year_rerun(
    spark: SparkSession, root: str, year: int = 2021, out: str | None = None
) -> DataFrame:
    """Run the yearly job, withdraw one year's rows, and run it again into the same places.

    Returns the five result tables of the second run in long form; nothing
    of the withdrawn year is left but its null correlation.
    """
    folder = out or work_folder(spark, "yearly-job")
    raw = raw_records(spark, root)
    years = sorted(r[0] for r in raw.select("ANO").distinct().collect())
    _clean_and_publish(spark, root, raw, years, folder)
    _clean_and_publish(spark, root, raw.where(F.col("ANO") != year), years, folder)
    return _published(spark, folder)


def delivery_results_job(
    spark: SparkSession,
    root: str,
    years: Sequence[int] = (2019, 2020, 2021, 2022, 2023),
    out: str | None = None,
) -> DataFrame:
    """From landed deliveries, zipped or plain, to stored clean years and the result tables.

    Under the output folder it writes the clean rows as Parquet and CSV per
    year, the five result tables and the list of archives without a data
    file. Returns the result tables in long form and one more row with the
    number of clean rows, ``total_records``.
    """
    folder = out or work_folder(spark, "delivery-job")
    files = read_table(spark, root, "delivery_files").where(F.col("ANO").isin(list(years)))
    report_archives_without_data(files, f"{folder}/archives_without_data")
    done = _clean_and_publish(spark, root, deliveries.delivery_rows(files), years, folder)
    total = spark.createDataFrame([(sum(done.clean_rows.values()),)], "ROWS bigint")
    return _published(spark, folder).unionByName(long_form({"total_records": total}))


def clean_store_analyses(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The analyses that need clean columns only, answered from stored clean rows, in long form.

    Cleans and stores the raw rows once, unless ``store`` names a clean store
    to analyse.
    """
    if store is None:
        store = work_folder(spark, "clean-store")
        store_clean_years(spark, root, store)
    stored = StoredRoot(root, store)
    analyses = (
        published.mean_by_state, published.income_score_correlation, published.mean_by_school_type,
        published.regional_dispersion, published.mean_by_income_band, published.yearly_variation_profile,
        published.clean_record_counts, comparisons.compare_years, comparisons.state_extremes,
        comparisons.region_extremes, comparisons.school_type_gap, comparisons.income_band_distribution,
    )
    return long_form({a.__name__: a(spark, stored) for a in analyses}, texts=True)
