"""Keeps stored years and results up to date with a folder that deliveries land in.

    python -m microdata.landing_job FOLDER DELIVERIES OUTPUT_ROOT 2020 2021 2023

``DELIVERIES`` is a Parquet table that lists what has landed: ``DELIVERY_ID``,
``ANO``, ``SOURCE_PATH`` below the folder and ``LANDED_AT``. Each run reads the
deliveries that no finished run has taken in, merges their candidates into the
stored years they belong to, and computes the result tables anew. Everything
comes into force at the end (:mod:`microdata.sinks.releases`): after a run that
fails, for instance at a broken file, which the error names, stored years,
exports and results are as before, and the next run tries the same deliveries
again.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata import profile
from microdata.operators.cleaning import clean_records
from microdata.operators.lookups import income_code_table, state_region_table
from microdata.session import scratch_folder
from microdata.sinks import releases
from microdata.sinks.store import lineage_schema, merged_rows
from microdata.sources import storage


def _located(spark: SparkSession, folder: str, deliveries: DataFrame) -> DataFrame:
    """The deliveries with their place in storage; one that isn't there fails the job."""
    there = storage.list_files(spark, folder).select("PATH", "SOURCE_PATH")
    missing = F.raise_error(F.concat(F.lit("delivery not found: "), "SOURCE_PATH"))
    return deliveries.join(there, "SOURCE_PATH", "left").withColumn("PATH", F.coalesce("PATH", missing))


def take_in_deliveries(
    spark: SparkSession,
    folder: str,
    deliveries: DataFrame,
    output_root: str,
    years: Sequence[int],
    income_codes: DataFrame | None = None,
    state_regions: DataFrame | None = None,
) -> releases.Published | None:
    """Take in the deliveries of ``years`` that are new, and publish what they change.

    Copies of a candidate are ranked by landing time, then delivery id,
    whichever run brought them, so several runs give what one run over all
    deliveries gives. Returns what was written, or None if nothing is new.
    Archives without a data file are listed in ``archives_without_data`` in
    the run's folder.
    """
    codes = income_codes if income_codes is not None else income_code_table(spark)
    states = state_regions if state_regions is not None else state_region_table(spark)
    listed = deliveries.where(F.col("ANO").isin([int(y) for y in years])).select(
        F.col("DELIVERY_ID").cast("long").alias("FILE_ID"), F.col("ANO").cast("int").alias("ANO"), "SOURCE_PATH", "LANDED_AT"
    )
    taken = releases.taken_deliveries(spark, output_root)
    new = listed.join(taken, "FILE_ID", "left_anti")
    if new.isEmpty() and not taken.isEmpty():
        return None
    with scratch_folder(spark, "members") as staging:
        found = storage.data_files(spark, _located(spark, folder, new), staging=staging)
        touched = sorted(r.ANO for r in found.where("PATH IS NOT NULL").select("ANO").distinct().collect())
        incoming = clean_records(storage.stored_rows(spark, found), codes, states, keep_order=True)
        current = releases.read_clean(spark, output_root, touched, lineage_schema(profile.LANDING_ORDER))
        done = releases.publish(
            spark, output_root, merged_rows(current, incoming), touched, result_years=years, deliveries=found
        )
    empty = found.where("PATH IS NULL").select("FILE_ID", "ANO").join(new.select("FILE_ID", "SOURCE_PATH"), "FILE_ID")
    empty.write.parquet(f"{done.folder}/archives_without_data")
    if n := spark.read.parquet(f"{done.folder}/archives_without_data").count():
        logging.getLogger(__name__).warning("%d archives hold no data file; see %s", n, done.folder)
    return done


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder")
    parser.add_argument("deliveries")
    parser.add_argument("output_root")
    parser.add_argument("years", nargs="+", type=int)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("microdata-landing-job").getOrCreate()
    done = take_in_deliveries(spark, args.folder, spark.read.parquet(args.deliveries), args.output_root, args.years)
    print(f"{sum(done.clean_rows.values())} clean rows in {done.folder}" if done else "nothing new")


if __name__ == "__main__":
    main()
