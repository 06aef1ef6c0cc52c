"""Profiles of raw text columns: nulls, blanks, distinct values, variants.

Distinct counts are two-level aggregates (first per value, then per
group), which combine map-side and never expand rows per distinct column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microdata.functions import is_blank, normalise_name


def column_profile(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group and column: ``ROWS``, ``NULOS``, ``VAZIOS`` (empty or blank), ``DISTINTOS``."""
    by = list(by)
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("ROWS"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"__n_{i}") for i, c in enumerate(columns)],
        *[F.count(F.when(is_blank(c), 1)).alias(f"__b_{i}") for i, c in enumerate(columns)],
    )
    per_column = counts.select(
        *by, "ROWS",
        F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("COLUNA"),
                F.col(f"__n_{i}").alias("NULOS"),
                F.col(f"__b_{i}").alias("VAZIOS"),
            )
            for i, c in enumerate(columns)
        ])),
    )
    values = df.select(
        *by,
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("COLUNA"), F.col(c).cast("string").alias("__v"))
            for c in columns
        ])),
    ).where(F.col("__v").isNotNull())
    distinct = (
        values.groupBy(*by, "COLUNA", "__v").agg(F.count(F.lit(1)).alias("__k"))
        .groupBy(*by, "COLUNA").agg(F.count(F.lit(1)).alias("DISTINTOS"))
    )
    return per_column.join(distinct, [*by, "COLUNA"], "left").select(
        *by, "COLUNA", "ROWS", "NULOS", "VAZIOS",
        F.coalesce("DISTINTOS", F.lit(0)).alias("DISTINTOS"),
    )


def name_variants(df: DataFrame, code: str, name: str) -> DataFrame:
    """Codes spelled with more than one exact name, and the names left after normalising."""
    pairs = df.where(F.col(code).isNotNull() & F.col(name).isNotNull()).groupBy(code, name).agg(
        F.count(F.lit(1)).alias("__n")
    )
    per_norm = pairs.groupBy(code, normalise_name(name).alias("__norm")).agg(
        F.count(F.lit(1)).alias("__names"), F.sum("__n").alias("__n")
    )
    out = per_norm.groupBy(code).agg(
        F.sum("__names").alias("NOMES"),
        F.count(F.lit(1)).alias("NOMES_NORMALIZADOS"),
        F.sum("__n").alias("ROWS"),
    )
    return out.where(F.col("NOMES") > 1)


def distinct_with_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows and distinct non-null ``value`` per group, from one two-level aggregate."""
    by = list(by)
    return (
        df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
        .groupBy(*by).agg(F.sum("__n").alias("ROWS"), F.count(value).alias("DISTINCT"))
    )


def code_drift(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far each column's values shifted from the previous ``ANO``: ``ANO, COLUNA, DERIVA, NOVOS, SUMIDOS``.

    ``DERIVA`` is half the summed absolute difference of the values' shares,
    null being a value of its own; ``NOVOS`` and ``SUMIDOS`` count the other
    values that came and went. Years without rows the year before are left out.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("COLUNA"), F.col(c).alias("VALOR")) for c in columns])
    counts = rows.select("ANO", F.inline(cells)).groupBy("ANO", "COLUNA", "VALOR").agg(F.count(F.lit(1)).alias("n"))
    totals = rows.groupBy("ANO").agg(F.count(F.lit(1)).alias("total"))
    shares = counts.join(totals, "ANO").withColumn("share", F.col("n") / F.col("total"))
    now = shares.select("ANO", "COLUNA", "VALOR", F.col("share").alias("now"), F.lit(0.0).alias("before"))
    before = shares.select((F.col("ANO") + 1).alias("ANO"), "COLUNA", "VALOR", F.lit(0.0), "share")
    values = now.union(before).groupBy("ANO", "COLUNA", "VALOR").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    known = F.col("VALOR").isNotNull()
    return (
        values.groupBy("ANO", "COLUNA")
        .agg(
            (F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("DERIVA"),
            F.count(F.when(known & (F.col("before") == 0), 1)).alias("NOVOS"),
            F.count(F.when(known & (F.col("now") == 0), 1)).alias("SUMIDOS"),
            F.max("now").alias("now"), F.max("before").alias("before"),
        )
        .where("now > 0 AND before > 0")
        .drop("now", "before")
    )
