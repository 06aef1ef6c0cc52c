"""Grouped statistics built from native aggregates.

All of them combine partial aggregates map-side, so a hot group costs one
buffer per map task and never gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two-sided 95 percent normal quantile.
Z_95 = 1.959963984540054


def varies(x: Column) -> Column:
    """Whether a group holds at least two different values of ``x``."""
    return F.min(x) != F.max(x)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation: sample covariance over the product of sample deviations.

    Null with fewer than two rows or when either side is constant. That is
    read off the extremes: merged partial deviations of equal values can come
    out slightly above zero. Built with ``try_divide`` because ``corr`` raises
    on a constant group under ANSI mode.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(varies(x) & varies(y), F.try_divide(F.covar_samp(x, y), denom))


def least_squares(x: str, y: str) -> tuple[Column, Column]:
    """Slope and intercept of y on x; null under two rows or with constant x."""
    var_x = F.var_samp(x)
    slope = F.when(varies(F.col(x)), F.try_divide(F.covar_samp(x, y), var_x))
    intercept = F.avg(y) - slope * F.avg(x)
    return slope, intercept


def correlation_interval(r: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Fisher-z confidence interval of a correlation ``r`` over ``n`` rows.

    Null when ``r`` is null, ``n`` is at most 3 or ``|r|`` is 1.
    """
    ok = r.isNotNull() & (n > 3) & (F.abs(r) < 1)
    fz = F.atanh(r)
    s = F.lit(1.0) / F.sqrt(n - F.lit(3))
    lo = F.when(ok, F.tanh(fz - F.lit(z) * s))
    hi = F.when(ok, F.tanh(fz + F.lit(z) * s))
    return lo, hi


def theil_by_group(
    df: DataFrame, by: Sequence[str], group: str, x: str
) -> DataFrame:
    """Theil index of ``x`` per ``by``, split into between and within ``group``.

    T = (1/n) sum (x/mu) ln(x/mu), which equals sum(x ln x)/(n mu) - ln mu, so
    one pass of sums per (by, group) is enough; zero scores add nothing.
    Within = sum_g (n_g mu_g / (n mu)) T_g and between = T - within.
    """
    by = list(by)
    xlx = F.when(F.col(x) > 0, F.col(x) * F.log(F.col(x))).otherwise(F.lit(0.0))
    parts = df.groupBy(*by, group).agg(
        F.count(F.lit(1)).alias("n_g"), F.sum(x).alias("s_g"), F.sum(xlx).alias("l_g")
    )
    mu_g = F.col("s_g") / F.col("n_g")
    t_g = F.when(mu_g != 0, F.col("l_g") / F.col("s_g") - F.log(mu_g))
    parts = parts.withColumn("t_g", t_g)
    tot = parts.groupBy(*by).agg(
        F.sum("n_g").alias("n"),
        F.sum("s_g").alias("s"),
        F.sum("l_g").alias("l"),
        F.sum(F.when(F.col("s_g") != 0, F.col("s_g") * F.col("t_g")).otherwise(0.0)).alias("w"),
    )
    mu = F.col("s") / F.col("n")
    ok = mu != 0
    theil = F.when(ok, F.col("l") / F.col("s") - F.log(mu))
    within = F.when(ok, F.col("w") / F.col("s"))
    return tot.select(
        *by,
        theil.alias("THEIL"),
        within.alias("WITHIN"),
        (theil - within).alias("BETWEEN"),
    )
