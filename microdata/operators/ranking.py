"""Exact rank statistics without gathering a group in one task.

Medians, quantiles, percentile ranks, rank correlations and the Gini
coefficient all need, for each value, how many rows of its group lie below
it. A window ordered over a whole group would put that group (a whole year,
say) in one task. Instead :func:`value_positions` works in three steps:

1. collapse rows to distinct (group, value) pairs with their counts, a
   partial aggregate that shrinks a hot value to one row per map task;
2. split each group's distinct values into range buckets whose edges come
   from ``percentile_approx`` (itself a mergeable aggregate), and take the
   running totals of the per-bucket counts: a small table of at most
   ``buckets`` rows per group;
3. inside each (group, bucket), a window over that bucket's distinct values
   adds the running count of the values before it.

Every window therefore spans one bucket of distinct values, and results are
exact whatever the bucket edges are; the edges only balance the work.

The distinct values and their positions are stored once. Their size is then
known when rows are joined to them: the planner broadcasts them while they
are small, so that a hot group's rows stay where they are, and picks a
sort-merge join beyond that. Null is a group like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from microdata.session import materialize

# Range buckets per group. Results are exact for any value; the count only
# spreads the ordering work: each bucket's window holds about 1/64 of a
# group's distinct values. Scores with one decimal have at most 10,001
# distinct values per group, so any count suffices for them; raise it for
# continuous values with billions of distinct values per group.
DEFAULT_BUCKETS = 64
_ALL = "__all_rows"


def join_groups(df: DataFrame, groups: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """``df`` with the other columns of ``groups``, joined on ``by`` with nulls equal."""
    named = groups.select(*[
        F.col(c).alias(f"__by_{c}") if c in by else F.col(c) for c in groups.columns
    ])
    return df.join(named, [F.col(c).eqNullSafe(F.col(f"__by_{c}")) for c in by], how).drop(
        *[f"__by_{c}" for c in by]
    )


def value_positions(
    df: DataFrame, by: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS, weight: str | None = None,
) -> DataFrame:
    """Per distinct non-null (by, value): ``cnt``, ``below``, ``sum_below``, ``n``, ``total``.

    ``cnt`` is the rows holding the value, ``below`` the rows of the group with
    a strictly lower value and ``sum_below`` their sum; ``n`` and ``total``
    are the group's row count and sum. ``weight`` names a column that says how
    many rows a row of ``df`` stands for.
    """
    by = list(by)
    keys = by or [_ALL]
    src = df if by else df.withColumn(_ALL, F.lit(0))
    v = F.col(value)
    d = src.where(v.isNotNull()).groupBy(*keys, value).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("cnt"),
        F.sum(v * F.col(weight) if weight else v).alias("__s"),
    )
    d = materialize(df.sparkSession, d, "distinct-values")
    probs = [i / buckets for i in range(1, buckets)]
    edges = d.groupBy(*keys).agg(
        F.percentile_approx(value, probs, 10 * buckets).alias("__edges")
    )
    d = join_groups(d, edges, keys).withColumn(
        "__bucket", _count_below(F.col("__edges"), v, 0, buckets - 1)
    ).drop("__edges")
    per_bucket = d.groupBy(*keys, "__bucket").agg(
        F.sum("cnt").alias("__bc"), F.sum("__s").alias("__bs")
    )
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*keys)
    per_bucket = per_bucket.select(
        *keys, "__bucket",
        F.coalesce(F.sum("__bc").over(before), F.lit(0)).alias("__c0"),
        F.coalesce(F.sum("__bs").over(before), F.lit(0)).alias("__s0"),
        F.sum("__bc").over(whole).alias("n"),
        F.sum("__bs").over(whole).alias("total"),
    )
    d = join_groups(d, per_bucket, [*keys, "__bucket"])
    inside = Window.partitionBy(*keys, "__bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = d.select(
        *keys, value, "cnt",
        (F.col("__c0") + F.coalesce(F.sum("cnt").over(inside), F.lit(0))).alias("below"),
        (F.col("__s0") + F.coalesce(F.sum("__s").over(inside), F.lit(0))).alias("sum_below"),
        "n", "total",
    )
    return out if by else out.drop(_ALL)


def _count_below(edges, v, lo: int, hi: int):
    """Number of the sorted ``edges`` (1-based, ``hi`` of them) that lie below ``v``.

    A binary search unrolled into nested conditions: each value takes about
    log2(hi) comparisons, all in generated code.
    """
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(
        F.element_at(edges, mid) < v, _count_below(edges, v, mid, hi)
    ).otherwise(_count_below(edges, v, lo, mid - 1))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
    names: Sequence[str], buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Linearly interpolated quantiles per group, one column per probability.

    With the group's n values sorted and positions 0 to n - 1, quantile p is
    the value at position p(n - 1), interpolated between its two neighbours;
    p = 0.5 is the usual median.
    """
    by = list(by)
    pos = value_positions(df, by, value, buckets)
    v = F.col(value)
    aggs = [F.first("n").alias("n")]
    for p, name in zip(probs, names):
        h = F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(h)
        hi = F.ceil(h)
        holds_lo = (F.col("below") <= lo) & (lo < F.col("below") + F.col("cnt"))
        holds_hi = (F.col("below") <= hi) & (hi < F.col("below") + F.col("cnt"))
        aggs += [
            F.max(F.when(holds_lo, v)).alias(f"__lo_{name}"),
            F.max(F.when(holds_hi, v)).alias(f"__hi_{name}"),
            F.first(h - lo).alias(f"__f_{name}"),
        ]
    g = pos.groupBy(*by).agg(*aggs) if by else pos.agg(*aggs)
    cols = [*by]
    for name in names:
        lo_v, hi_v, frac = F.col(f"__lo_{name}"), F.col(f"__hi_{name}"), F.col(f"__f_{name}")
        cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    cols.append(F.col("n"))
    return g.select(*cols)


def percent_rank(
    df: DataFrame, by: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``RANK`` (1 plus the rows strictly below) and ``PERCENTIL`` within ``by``.

    ``PERCENTIL`` is (RANK - 1) / (n - 1), and 0 for a group of one row.
    """
    by = list(by)
    pos = value_positions(df, by, value, buckets).select(
        *by, value, (F.col("below") + 1).alias("RANK"), "n"
    )
    out = join_groups(df, materialize(df.sparkSession, pos, "ranks"), [*by, value], "left")
    pct = F.when(F.col("n") > 1, (F.col("RANK") - 1) / (F.col("n") - 1)).otherwise(F.lit(0.0))
    return out.withColumn("PERCENTIL", pct).drop("n")


def rank_correlation(
    df: DataFrame, by: Sequence[str], x: str, y: str, out: str, buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Spearman's rank correlation of ``x`` and ``y`` per group, ties getting the mean of their ranks.

    Rows without either value are left out; a group in which one is constant
    gets a null. Rows are first reduced to distinct pairs with their counts.
    Ranks average (n + 1) / 2, so the sums start from centred ranks.
    """
    by = list(by)
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*by, x, y).agg(
        F.count(F.lit(1)).alias("__pairs")
    )
    ranked = pairs = materialize(df.sparkSession, pairs, "value-pairs")
    for value, rank in ((x, "__rx"), (y, "__ry")):
        centred = F.col("below") + (F.col("cnt") - F.col("n")) / 2.0
        pos = value_positions(pairs, by, value, buckets, "__pairs").select(*by, value, centred.alias(rank))
        ranked = join_groups(ranked, materialize(df.sparkSession, pos, "ranks"), [*by, value])

    def total(a: str, b: str):
        return F.sum(F.col("__pairs") * F.col(a) * F.col(b))

    spread = F.sqrt(total("__rx", "__rx")) * F.sqrt(total("__ry", "__ry"))
    return ranked.groupBy(*by).agg(F.try_divide(total("__rx", "__ry"), spread).alias(out))


def gini(df: DataFrame, by: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Gini coefficient per group: sum over ordered pairs |xi - xj| / (2 n^2 mean).

    The pair sum equals 2 * sum_v cnt_v (v * below_v - sum_below_v), so no
    pair is ever formed. Null when the mean is 0.
    """
    by = list(by)
    pos = value_positions(df, by, value, buckets)
    term = F.col("cnt") * (F.col(value) * F.col("below") - F.col("sum_below"))
    aggs = [F.sum(term).alias("__pairs"), F.first("n").alias("n"), F.first("total").alias("total")]
    g = pos.groupBy(*by).agg(*aggs) if by else pos.agg(*aggs)
    ratio = F.when(F.col("total") != 0, F.col("__pairs") / (F.col("n") * F.col("total")))
    return g.select(*by, ratio.alias("GINI"), F.col("n").alias("NUM_ESTUDANTES"))
