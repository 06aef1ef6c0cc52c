"""The yearly job from delivery files to result tables, and its command line.

    python -m microdata.yearly_job INPUT_ROOT OUTPUT_ROOT 2020 2021 2023

reads ``INPUT_ROOT/<year>/**/MICRODADOS_*.csv`` and the archives beside them
(``;``-delimited, ISO-8859-1), cleans every year, writes the clean rows as
Parquet and CSV per year, then computes the five result tables from the stored
Parquet. All outputs come into force together when the job has finished
(:mod:`microdata.sinks.releases`), so a run that fails leaves the old ones as
they were, and a rerun gives the same outputs.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from microdata.operators import cleaning
from microdata.operators.lookups import income_code_table, state_region_table
from microdata.session import scratch_folder
from microdata.sinks import releases
from microdata.sources.csv_files import read_yearly_files


def run_yearly_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    years: Sequence[int],
    income_codes: DataFrame | None = None,
    state_regions: DataFrame | None = None,
    csv_partitions: int | None = None,
) -> releases.Published:
    """Ingest, clean and store each year, then write the five result tables.

    Returns where the outputs lie, the clean rows of each year and the rows of
    each result table. ``csv_partitions`` spreads the CSV export over that many
    tasks; by default it has about the files of the Parquet store.
    """
    codes = income_codes if income_codes is not None else income_code_table(spark)
    states = state_regions if state_regions is not None else state_region_table(spark)
    with scratch_folder(spark, "members") as staging:
        raw = read_yearly_files(spark, input_root, years, staging=staging)
        clean = cleaning.clean_records(raw, codes, states)
        return releases.publish(spark, output_root, clean, years, csv_partitions=csv_partitions)


def read_results(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """A stored result table, read back."""
    return releases.read_result(spark, output_root, name)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_root")
    parser.add_argument("output_root")
    parser.add_argument("years", nargs="+", type=int)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("microdata-yearly-job").getOrCreate()
    done = run_yearly_job(spark, args.input_root, args.output_root, args.years)
    print(done.folder)
    for name, rows in {**done.clean_rows, "total": sum(done.clean_rows.values()), **done.result_rows}.items():
        print(f"{name}\t{rows}")


if __name__ == "__main__":
    main()
