"""Comparisons built on grouped results: year pairs, extremes, gaps, pivots, ranks.

These run on small aggregates (one row per year and state, region or band),
so their windows and joins move a handful of rows; the heavy lifting is the
group-by underneath them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compare_years(
    df: DataFrame, keys: Sequence[str], value: str, year_a: int, year_b: int,
    year: str = "ANO",
) -> DataFrame:
    """``value`` of each key in two years side by side, with the change B - A.

    A full join: a key present in only one year gets a null on the other side.
    """
    a = df.where(F.col(year) == year_a).select(*keys, F.col(value).alias("MEDIA_A"))
    b = df.where(F.col(year) == year_b).select(*keys, F.col(value).alias("MEDIA_B"))
    return a.join(b, list(keys), "full").select(
        *keys, "MEDIA_A", "MEDIA_B", (F.col("MEDIA_B") - F.col("MEDIA_A")).alias("DIFERENCA")
    )


def extremes(
    df: DataFrame, by: Sequence[str], label: str, value: str,
    names: tuple[str, str, str, str] = ("LABEL_MAX", "VALUE_MAX", "LABEL_MIN", "VALUE_MIN"),
) -> DataFrame:
    """Highest and lowest ``value`` per ``by`` with their labels, and the gap.

    Null and not-a-number values are skipped. Ties go to the label that sorts
    first: the maximum takes the smallest struct of (-value, label), the
    minimum the smallest of (value, label).
    """
    ok = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    agg = ok.groupBy(*by).agg(
        F.min(F.struct((-F.col(value)).alias("v"), F.col(label).alias("l"))).alias("__hi"),
        F.min(F.struct(F.col(value).alias("v"), F.col(label).alias("l"))).alias("__lo"),
    )
    lmax, vmax, lmin, vmin = names
    return agg.select(
        *by,
        F.col("__hi.l").alias(lmax),
        (-F.col("__hi.v")).alias(vmax),
        F.col("__lo.l").alias(lmin),
        F.col("__lo.v").alias(vmin),
        ((-F.col("__hi.v")) - F.col("__lo.v")).alias("GAP"),
    )


def two_group_gap(
    df: DataFrame, by: Sequence[str], group: str, value: Column, low: str, high: str,
    names: tuple[str, str] = ("MEDIA_LOW", "MEDIA_HIGH"),
) -> DataFrame:
    """Mean of ``value`` for rows whose ``group`` is exactly ``low`` and ``high``, and high - low.

    One row per ``by`` with at least one row in either group; a conditional
    average per side keeps it one aggregate.
    """
    low_name, high_name = names
    g = F.col(group)
    sel = df.where(g.isin(low, high))
    agg = sel.groupBy(*by).agg(
        F.avg(F.when(g == low, value)).alias(low_name),
        F.avg(F.when(g == high, value)).alias(high_name),
    )
    return agg.withColumn("GAP", F.col(high_name) - F.col(low_name))


def pivot_means(
    df: DataFrame, by: Sequence[str], group: str, value: str, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Mean of ``value`` per ``by`` with one column per listed group value.

    ``columns`` pairs each group value with its output column name. The pivot
    values are fixed, so no extra job is run to find them.
    """
    g = F.col(group)
    return df.groupBy(*by).agg(
        *[F.avg(F.when(g == v, F.col(value))).alias(name) for v, name in columns]
    )


def share_within(df: DataFrame, by: Sequence[str], count: str, out: str) -> DataFrame:
    """Add ``out``: ``count`` divided by its total over ``by``.

    The totals are one small aggregate joined back on ``by``, so no window
    needs a whole ``by`` group in one task.
    """
    tot = df.groupBy(*by).agg(F.sum(count).alias("__total"))
    return df.join(tot, list(by)).withColumn(out, F.col(count) / F.col("__total")).drop("__total")


def dense_rank_desc(df: DataFrame, by: Sequence[str], value: str, out: str = "RANK") -> DataFrame:
    """Competition rank of ``value`` within ``by``: 1 plus the count of strictly higher values.

    Meant for small per-year tables such as state means.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return df.withColumn(out, F.rank().over(w).cast("int"))


def previous_year(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], year: str = "ANO",
    suffix: str = "_ANTERIOR",
) -> DataFrame:
    """Join each (year, key) row with the same key's row of the year before.

    Only keys present in both years are kept.
    """
    prev = df.select(
        (F.col(year) + 1).cast("int").alias(year), *keys,
        *[F.col(c).alias(c + suffix) for c in cols],
    )
    return df.join(prev, [year, *keys], "inner")
