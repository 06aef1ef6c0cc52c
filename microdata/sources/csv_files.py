"""Reading yearly delimited files straight from storage.

Columns are always selected by name: a schema applied by position would
silently shift them between files whose headers differ. One file, or files
with one header, can be read by Spark's own reader, where ``enforceSchema``
is off so that a header that does not match fails the read. The files of
several years are bound each by its own header.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata import profile
from microdata.sources import storage

DEFAULT_ENCODING = "ISO-8859-1"
# Plain data files by name, and every archive; members of archives by name.
DEFAULT_FILE_GLOB = "{MICRODADOS_*.csv,*.zip}"
DEFAULT_MEMBER_PATTERN = r"MICRODADOS_.*\.csv"


def read_delimited_csv(
    spark: SparkSession, path: str, sep: str = ";", encoding: str = DEFAULT_ENCODING,
    file_glob: str | None = None,
) -> DataFrame:
    """A headed delimited file (or folder of files) with every column as text.

    With ``file_glob``, files matching it are found at any depth below ``path``.
    """
    reader = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("encoding", encoding)
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
    )
    if file_glob:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob)
    return reader.csv(path)


def tag_year(df: DataFrame, year: int, column: str = profile.YEAR) -> DataFrame:
    """Add the year of the source file, whatever the rows state themselves."""
    return df.withColumn(column, F.lit(int(year)).cast("int"))


def union_years(frames: Iterable[DataFrame]) -> DataFrame:
    """Union yearly tables by column name, keeping duplicates."""
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def read_yearly_files(
    spark: SparkSession,
    root: str,
    years: Sequence[int],
    columns: Sequence[str] = profile.USED_COLUMNS,
    file_glob: str = DEFAULT_FILE_GLOB,
    member_pattern: str = DEFAULT_MEMBER_PATTERN,
    staging: str | None = None,
) -> DataFrame:
    """Every year's delivery files under ``<root>/<year>/``, plain or zipped, tagged with ANO.

    All data files of a year are read, each by its own header. A year without
    one fails the job, as does a data file that lacks a column. ``LANDED_AT``
    is the time of the file, so that later corrections win; ``FILE_ID`` is
    null. Members of archives are copied to ``staging`` while they are read.
    """
    files = union_years(tag_year(storage.list_files(spark, f"{root.rstrip('/')}/{y}", file_glob), y) for y in years)
    found = storage.data_files(
        spark, files.withColumn("FILE_ID", F.lit(None).cast("long")), columns, member_pattern, staging
    )
    there = {r.ANO for r in found.where("PATH IS NOT NULL").select("ANO").distinct().collect()}
    if missing := sorted(set(map(int, years)) - there):
        raise ValueError(f"no data file for the years {missing} below {root}")
    return storage.stored_rows(spark, found, columns)
