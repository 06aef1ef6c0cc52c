"""Job outputs as releases: a run's tables count only once its manifest row is written.

A run writes its tables into a new folder and never touches older ones. Its
last step adds one small file to the manifest, which names the folder that
now holds each year and each result. A run that stops earlier, at whatever
point, changes nothing for readers, and readers never see half a run. Years
that a run doesn't write stay where an earlier run put them.

    ROOT/manifest                              one file per finished run
    ROOT/runs/<run>/clean_parquet/ANO=<year>   clean rows with their landing columns
    ROOT/runs/<run>/clean_csv/ANO=<year>       the same rows as headed CSV
    ROOT/runs/<run>/resultados/<name>          the five result tables

One run at a time may write to a root. Folders that no manifest row names any
more (:func:`superseded`) are left for the owner of the storage to delete.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from microdata import profile
from microdata.operators.results import write_all_results
from microdata.sinks import store as sink

MANIFEST_SCHEMA = "RELEASE int, NAME string, ANO int, FOLDER string, ROWS bigint, FILE_ID bigint"
CLEAN = "clean"
DELIVERY = "delivery"


class Published(NamedTuple):
    """What a run has written: its folder, clean rows per year and rows per result table."""

    folder: str
    clean_rows: dict[int, int]
    result_rows: dict[str, int]


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """All manifest rows under ``root``; none before the first finished run."""
    place = f"{root.rstrip('/')}/manifest"
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("ignore").parquet(place)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(place)


def taken_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """``FILE_ID`` of every delivery that finished runs have taken in."""
    return manifest(spark, root).where(F.col("NAME") == DELIVERY).select("FILE_ID").distinct()


def _in_force(spark: SparkSession, root: str) -> list[Row]:
    """The latest manifest row of each year and result: a handful per root."""
    rows = manifest(spark, root).where(F.col("NAME") != DELIVERY)
    latest = rows.groupBy("NAME", "ANO").agg(F.max(F.struct("RELEASE", "FOLDER", "ROWS")).alias("row"))
    return latest.select("NAME", "ANO", "row.*").collect()


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Run folders that nothing in force lies in."""
    used = {r.FOLDER for r in _in_force(spark, root)}
    every = manifest(spark, root).where("FOLDER IS NOT NULL").select("FOLDER").distinct().collect()
    return sorted(r.FOLDER for r in every if r.FOLDER not in used)


def _read_years(
    spark: SparkSession, root: str, years: Sequence[int] | None, table: str, schema: str, read: Callable[..., DataFrame],
    rows: list[Row] | None = None,
) -> DataFrame:
    folders: dict[str, list[str]] = {}
    for row in _in_force(spark, root) if rows is None else rows:
        if row.NAME == CLEAN and row.ROWS and (years is None or row.ANO in years):
            store = f"{root.rstrip('/')}/{row.FOLDER}/{table}"
            folders.setdefault(store, []).append(f"{store}/{profile.YEAR}={row.ANO}")
    parts = [read(spark, store, schema, schema_columns(schema), sorted(paths)) for store, paths in sorted(folders.items())]
    return functools.reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def schema_columns(schema: str) -> list[str]:
    """Column names of a schema written as text."""
    return [column.split()[0] for column in schema.split(",")]


def read_clean(
    spark: SparkSession, root: str, years: Sequence[int] | None = None, schema: str = profile.CLEAN_SCHEMA
) -> DataFrame:
    """The clean rows in force, of all years or the given ones."""
    return _read_years(spark, root, years, "clean_parquet", schema, sink.read_store)


def read_clean_csv(spark: SparkSession, root: str, years: Sequence[int] | None = None) -> DataFrame:
    """The CSV export in force, read back."""
    return _read_years(spark, root, years, "clean_csv", profile.CLEAN_SCHEMA, sink.read_csv_years)


def read_result(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The result table ``name`` in force."""
    folder = next(r.FOLDER for r in _in_force(spark, root) if r.NAME == name)
    return spark.read.parquet(f"{root.rstrip('/')}/{folder}/resultados/{name}")


def publish(
    spark: SparkSession,
    root: str,
    clean: DataFrame,
    years: Sequence[int],
    *,
    result_years: Sequence[int] | None = None,
    only: bool = False,
    deliveries: DataFrame | None = None,
    csv_partitions: int | None = None,
) -> Published:
    """Write the clean rows of ``years`` and the result tables, then put them in force together.

    ``clean`` replaces all rows of ``years``; a year it has no rows for is
    emptied. The result tables cover ``result_years`` (default ``years``),
    those not written now as they stand. With ``only``, all other years go.
    ``deliveries`` (``FILE_ID``, ``ANO``) are recorded as taken in. Rows are
    counted while they are written.
    """
    years = [int(y) for y in years]
    covered = years if result_years is None else [int(y) for y in result_years]
    old = _in_force(spark, root)
    release = 1 + max((r.RELEASE for r in old), default=0)
    folder = f"runs/{uuid.uuid4().hex}"
    path = f"{root.rstrip('/')}/{folder}"
    seen = Observation("clean rows")
    counts = [F.count(F.when(F.col(profile.YEAR) == y, 1)).alias(str(y)) for y in years]
    # Rebalancing by year makes few files of full size; a year too large for one task is split.
    rows = clean.where(F.col(profile.YEAR).isin(years)).hint("rebalance", profile.YEAR)
    sink.write_years(rows.observe(seen, *counts) if years else rows, f"{path}/clean_parquet")
    clean_rows = {y: seen.get[str(y)] for y in years}

    written = [y for y in years if clean_rows[y]]
    new = sink.read_years(spark, f"{path}/clean_parquet", years) if written else spark.createDataFrame([], profile.CLEAN_SCHEMA)
    sink.write_csv_years(new.repartition(csv_partitions) if csv_partitions else new, f"{path}/clean_csv")
    kept = [y for y in covered if y not in years]
    before = _read_years(spark, root, kept, "clean_parquet", profile.CLEAN_SCHEMA, sink.read_store, old)
    requested = spark.createDataFrame([(y,) for y in covered], "ANO int")
    result_rows = write_all_results(new.unionByName(before) if kept else new, requested, f"{path}/resultados")

    gone = [r.ANO for r in old if only and r.NAME == CLEAN and r.ANO not in years]
    entries = [(release, CLEAN, y, folder, n, None) for y, n in [*clean_rows.items(), *((y, 0) for y in gone)]]
    entries += [(release, name, None, folder, n, None) for name, n in result_rows.items()]
    log = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    if deliveries is not None:
        log = log.unionByName(deliveries.select(
            F.lit(release).alias("RELEASE"), F.lit(DELIVERY).alias("NAME"), F.col("ANO").cast("int"),
            F.lit(None).cast("string").alias("FOLDER"), F.lit(None).cast("bigint").alias("ROWS"), F.col("FILE_ID").cast("bigint"),
        ))
    # One file, so that it appears whole or not at all.
    log.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/manifest")
    return Published(path, clean_rows, result_rows)
