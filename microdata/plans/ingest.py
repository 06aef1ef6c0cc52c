"""Ingest of raw delivery files from their landed lines, and the landing log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.operators.cleaning import clean_records
from microdata.plans.common import income_codes, state_regions
from microdata.session import read_table, work_folder
from microdata.sources import deliveries, delimited, landing


def ingest_delimited_files(spark: SparkSession, root: str) -> DataFrame:
    """Header-bound text rows of the nine used columns, one per non-blank data line."""
    return delimited.parse_lines(
        read_table(spark, root, "exam_lines"), read_table(spark, root, "landed_files")
    )


def ingest_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery file: blank, short, long and repeated lines, before loading."""
    return delimited.line_quality(
        read_table(spark, root, "exam_lines"), read_table(spark, root, "landed_files")
    )


def resolve_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: which data member to read, and whether it can be read."""
    return landing.resolve_files(read_table(spark, root, "landed_files"))


def read_zipped_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Header-bound text rows of every zipped delivery, as its plain file would give them."""
    files = read_table(spark, root, "delivery_files")
    return deliveries.delivery_rows(files.where(F.col("SOURCE_PATH").endswith(".zip")))


def report_archives_without_data(files: DataFrame, folder: str) -> None:
    """Store the list of archives that hold no data file in ``folder``, and warn if there are any."""
    deliveries.archives_without_data(files).write.mode("overwrite").parquet(folder)
    n = files.sparkSession.read.parquet(folder).count()
    if n:
        logging.getLogger(__name__).warning("%d archives hold no data file; they are listed in %s", n, folder)


def clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The clean yearly table from whole delivery files, zipped or plain; the latest valid landing wins."""
    files = read_table(spark, root, "delivery_files")
    report_archives_without_data(files, work_folder(spark, "archives-without-data"))
    return clean_records(deliveries.delivery_rows(files), income_codes(spark, root), state_regions(spark, root))
