"""The clean store: Parquet partitioned by file year, plus CSV exports and result tables.

Raw text is parsed once, into the store; every later analysis reads the
store, which is columnar, typed and pruned by year.

Writes overwrite whole year partitions only ("dynamic" partition
overwrite), so storing some years never touches the others, and writing
the same rows twice leaves the same store. Replacing a year with no rows
is written explicitly, because a dynamic overwrite with nothing to write
would leave the old year in place.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata import profile
from microdata.session import work_folder

# CSV layout of the exports: headed, comma-separated UTF-8; quotes doubled
# inside quoted fields; white space kept; null written as \N so that it
# stays distinct from empty text.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}


def write_years(clean: DataFrame, store: str, year: str = profile.YEAR, whole: bool = False) -> None:
    """Write ``clean`` into ``store`` by ``year``, replacing the years present or the ``whole`` store."""
    (
        clean.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(year)
        .parquet(store)
    )


def replace_year(spark: SparkSession, rows: DataFrame, store: str, value: int,
                 year: str = profile.YEAR) -> None:
    """Replace one year partition with ``rows`` (without the year column), even when empty."""
    rows.drop(year).write.mode("overwrite").parquet(f"{store.rstrip('/')}/{year}={value}")


def read_store(spark: SparkSession, store: str, schema: str = profile.CLEAN_SCHEMA,
               columns: Sequence[str] = profile.CLEAN_COLUMNS, folders: Sequence[str] | None = None) -> DataFrame:
    """The store, or some year ``folders`` of it, with its declared types; the year comes from the folder names."""
    return spark.read.schema(schema).option("basePath", store).parquet(*(folders or [store])).select(*columns)


def read_years(spark: SparkSession, store: str, years: Sequence[int] | None = None) -> DataFrame:
    """The stored clean rows of the given years (all when ``years`` is None).

    The year filter is a partition filter, so other years' files are never
    listed for reading.
    """
    rows = read_store(spark, store)
    if years is None:
        return rows
    return rows.where(F.col(profile.YEAR).isin([int(y) for y in years]))


def _backslashes(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Rewrite the start of texts that begin with a backslash, as the null marker does.

    Writing doubles that backslash and reading drops one, so no text can be
    taken for a null.
    """
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({
        c: F.when(F.col(c).startswith("\\"), F.regexp_replace(c, pattern, replacement)).otherwise(F.col(c))
        for c in texts
    })


def write_csv_years(clean: DataFrame, folder: str, year: str = profile.YEAR, whole: bool = False) -> None:
    """One headed CSV folder per year (``<folder>/ANO=<year>``), replacing those written or the ``whole``."""
    w = _backslashes(clean, "^", r"\\").write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(year)
    for k, v in CSV_OPTIONS.items():
        w = w.option(k, v)
    w.csv(folder)


def read_csv_years(spark: SparkSession, folder: str, schema: str = profile.CLEAN_SCHEMA,
                   columns: Sequence[str] = profile.CLEAN_COLUMNS, folders: Sequence[str] | None = None) -> DataFrame:
    """A CSV export, or some year ``folders`` of it, with its declared types."""
    r = spark.read.schema(schema).option("basePath", folder)
    for k, v in CSV_READ_OPTIONS.items():
        r = r.option(k, v)
    return _backslashes(r.csv(list(folders or [folder])), r"^\\", "").select(*columns)


def write_results(results: Iterable[tuple[str, DataFrame]], folder: str) -> list[str]:
    """Overwrite each named result table as Parquet under ``folder``; returns the paths."""
    paths = []
    for name, df in results:
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def merged_rows(*tables: DataFrame, order: Sequence[str] = profile.LANDING_ORDER,
                key: Sequence[str] = profile.CANDIDATE_KEY) -> DataFrame:
    """One row per candidate of clean tables with landing columns, by survivor order."""
    from microdata.operators.cleaning import keep_survivors

    cols = list(profile.CLEAN_COLUMNS) + list(order)
    copies = functools.reduce(DataFrame.unionByName, [t.select(*cols) for t in tables])
    winners = keep_survivors(copies, order=order, key=key, keep_order=True, carry=["Q006_VALOR", "REGIAO"])
    return winners.select(*cols)


def merge_into_store(spark: SparkSession, store: str, incoming: DataFrame,
                     order: Sequence[str] = profile.LANDING_ORDER,
                     key: Sequence[str] = profile.CANDIDATE_KEY,
                     staging: str | None = None) -> None:
    """Upsert cleaned rows into the store by candidate key, by survivor order.

    ``incoming`` holds clean columns plus the landing columns of ``order``,
    and the store keeps those landing columns too, so a later arrival is
    compared with the stored row exactly as copies within one delivery are.
    Only the years present in ``incoming`` are rewritten: their stored rows
    and the incoming rows are reduced to one survivor per key, staged in the
    session's work folder, then written over those year partitions. Rows of
    other keys pass through unchanged; other years are not read.

    With a fixed ``staging`` folder the merge survives a crash while year
    partitions are being replaced: a rerun finds the finished staging and
    applies it again instead of merging against a half-replaced store. The
    staging folder is removed only by the run that wrote it.
    """
    from microdata.session import completed, remove_own_folder

    cols = list(profile.CLEAN_COLUMNS) + list(order)
    staged = staging or work_folder(spark, "merge")
    wrote = False
    if not (staging and completed(staging)):
        years = [r[0] for r in incoming.select(profile.YEAR).distinct().collect()]
        if not years:
            return
        current = read_lineage_store(spark, store, order).where(F.col(profile.YEAR).isin(years))
        merged_rows(current, incoming, order=order, key=key).write.mode("overwrite").partitionBy(profile.YEAR).parquet(staged)
        wrote = True
    write_years(spark.read.parquet(staged).select(*cols), store)
    if wrote and staging:
        remove_own_folder(staged)


def lineage_schema(order: Sequence[str]) -> str:
    types = {"LANDED_AT": "timestamp", "FILE_ID": "bigint", "LINE_NO": "bigint"}
    return profile.CLEAN_SCHEMA + "".join(f", {c} {types[c]}" for c in order)


def read_lineage_store(spark: SparkSession, store: str,
                       order: Sequence[str] = profile.LANDING_ORDER) -> DataFrame:
    """The store with its landing columns, for merges; empty when nothing is stored yet."""
    schema = lineage_schema(order)
    try:
        return read_store(spark, store, schema, list(profile.CLEAN_COLUMNS) + list(order))
    except Exception as err:  # a store that does not exist yet is empty
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
