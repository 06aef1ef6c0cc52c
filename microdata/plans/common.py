"""Shared inputs of the analyses: the raw rows, the code tables and the clean rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from microdata.operators.cleaning import clean_records
from microdata.session import materialize, read_table


class StoredRoot(str):
    """A folder of tables whose clean rows are already stored.

    Passed as ``root``, it lets the analyses that need only clean columns
    read ``clean_store``. Jobs that write a store clean the raw rows always.
    """

    clean_store: str

    def __new__(cls, root: str, clean_store: str) -> StoredRoot:
        new = super().__new__(cls, root)
        new.clean_store = clean_store
        return new


def raw_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw candidate rows, all file columns as text."""
    return read_table(spark, root, "exam_records")


def income_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "income_codes")


def state_regions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_regions")


def clean_rows(
    spark: SparkSession, root: str, carry: Sequence[str] = (), keep_order: bool = False
) -> DataFrame:
    """The clean yearly table of every year, optionally with raw columns carried along.

    Reads the stored clean table of a ``StoredRoot`` when no raw column is carried.
    """
    store = root.clean_store if isinstance(root, StoredRoot) else None
    if store and not carry and not keep_order:
        from microdata.sinks.store import read_store

        return read_store(spark, store)
    return clean_records(
        raw_records(spark, root),
        income_codes(spark, root),
        state_regions(spark, root),
        carry=carry,
        keep_order=keep_order,
    )


def stored_clean_rows(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The named columns of the clean rows, stored so that several passes clean them once."""
    rows = clean_rows(spark, root).select(*columns)
    return rows if isinstance(root, StoredRoot) else materialize(spark, rows, "clean-rows")
