"""The result tables as they stood at the end of each month in which rows landed.

Each candidate key has one version per month with a valid copy, in force
until the next such month. Versions are reduced to one row per result group
and span of months first; only these few rows are repeated for the months
they cover and merged, so the candidate rows are read and shuffled once
however many months there are. Merging adds and never subtracts, which keeps
figures exact when a not-a-number score is replaced later.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microdata import profile
from microdata.functions import overall_score
from microdata.operators.cleaning import has_required, keep_survivors, parse_rows
from microdata.operators.lookups import add_income_value, add_region
from microdata.operators.results import DIMENSIONS, RESULT_KEYS, with_income_band

MONTH = "MES"
_UNTIL = "__until"
_INCOME = "Q006_VALOR"
_OVERALL = "__overall"


def landing_month(landed: str | Column) -> Column:
    """First day of the calendar month (UTC) of a timestamp, whatever the session time zone."""
    landed = F.col(landed) if isinstance(landed, str) else landed
    day = F.date_from_unix_date(F.floor(F.unix_seconds(landed) / 86400).cast("int"))
    return F.trunc(day, "month")


def landed_months(raw: DataFrame) -> list[datetime.date]:
    """The months in which any row landed, in order: one value per calendar month."""
    rows = raw.select(landing_month("LANDED_AT").alias(MONTH)).distinct().orderBy(MONTH).collect()
    return [r[MONTH] for r in rows]


def versions(raw: DataFrame, income_codes: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Clean rows with the month they came into force and the month a later valid copy replaced them.

    The second is null for rows still in force. Invalid copies replace nothing.
    The four scores are reduced to the overall score and the maths score before
    the versions of a candidate meet, so only these two are shuffled again.
    """
    dated = raw.where(has_required()).withColumn(MONTH, landing_month("LANDED_AT"))
    rows = parse_rows(dated, carry=[MONTH]).withColumn("__ok", F.col("REASON").isNull())
    kept = keep_survivors(rows, key=(*profile.CANDIDATE_KEY, MONTH), valid_flag="__ok")
    kept = kept.select(
        *profile.CANDIDATE_KEY, MONTH, "SG_UF_PROVA", "TP_ESCOLA", "Q006", profile.MATHS, overall_score().alias(_OVERALL)
    )
    replaced = F.lead(MONTH).over(Window.partitionBy(*profile.CANDIDATE_KEY).orderBy(MONTH))
    kept = add_income_value(kept.withColumn(_UNTIL, replaced), income_codes)
    return add_region(kept, state_regions)


def _in_force(months: Sequence[datetime.date], first: str, until: str | None = None) -> Column:
    """The given months from ``first`` on, up to but without ``until``."""
    every = F.array(*[F.lit(m) for m in months]).cast("array<date>")

    def covers(m: Column) -> Column:
        started = m >= F.col(first)
        return started & (F.col(until).isNull() | (m < F.col(until))) if until else started

    return F.filter(every, covers)


def revised_results(rows: DataFrame, months: Sequence[datetime.date]) -> DataFrame:
    """Every group of the five result tables at the end of each of ``months``.

    ``rows`` comes from :func:`versions`. The columns are ``MES`` and those of
    :func:`microdata.operators.results.results_aggregate`.
    """
    x, y = F.col(_INCOME).cast("double"), F.col(profile.MATHS)
    n = F.count(F.lit(1))
    sets = [[F.col(c) for c in (*keys, MONTH, _UNTIL)] for keys in RESULT_KEYS]
    flags = [f"__g_{d}" for d in DIMENSIONS]
    spans = with_income_band(rows).groupingSets(sets, *DIMENSIONS, MONTH, _UNTIL).agg(
        n.alias("n"),
        F.count(_OVERALL).alias("n_overall"), F.sum(_OVERALL).alias("overall"),
        F.avg(x).alias("x"), F.avg(y).alias("y"),
        (F.var_pop(x) * n).alias("xx"), (F.var_pop(y) * n).alias("yy"), (F.covar_pop(x, y) * n).alias("xy"),
        F.min(x).alias("x_min"), F.max(x).alias("x_max"), F.min(y).alias("y_min"), F.max(y).alias("y_max"),
        *[F.grouping(d).alias(f) for d, f in zip(DIMENSIONS, flags)],
    )
    monthly = spans.withColumn("__month", F.explode(_in_force(months, MONTH, _UNTIL))).drop(MONTH, _UNTIL)
    group = ["__month", *DIMENSIONS, *flags]
    whole = Window.partitionBy(*group)
    # How far each span's means lie from those of its whole group.
    dx = F.col("x") - F.sum(F.col("n") * F.col("x")).over(whole) / F.sum("n").over(whole)
    dy = F.col("y") - F.sum(F.col("n") * F.col("y")).over(whole) / F.sum("n").over(whole)
    monthly = monthly.select("*", dx.alias("dx"), dy.alias("dy"))

    def merged(own: str, a: str, b: str) -> Column:
        return F.sum(F.col(own) + F.col("n") * F.col(a) * F.col(b))

    total = F.sum("n")
    x_varies, y_varies = F.min("x_min") != F.max("x_max"), F.min("y_min") != F.max("y_max")
    deviation = F.when(y_varies, F.sqrt(merged("yy", "dy", "dy") / (total - 1))).when(total > 1, F.lit(0.0))
    spread = F.sqrt(merged("xx", "dx", "dx")) * F.sqrt(merged("yy", "dy", "dy"))
    return monthly.groupBy(*group).agg(
        F.try_divide(F.sum("overall"), F.sum("n_overall")).alias("MEDIA_GERAL_UF"),
        (F.sum(F.col("n") * F.col("y")) / total).alias("MEDIA_MT"),
        deviation.alias("STD_MT"),
        total.alias("NUM_ESTUDANTES"),
        F.when(x_varies & y_varies, F.try_divide(merged("xy", "dx", "dy"), spread)).alias("CORR_Q006_MT"),
    ).withColumnRenamed("__month", MONTH)


def landed_years(raw: DataFrame, months: Sequence[datetime.date]) -> DataFrame:
    """For each of ``months``, the file years of which something had landed by its end."""
    first = raw.groupBy("ANO").agg(F.min(landing_month("LANDED_AT")).alias("__first"))
    return first.select(F.explode(_in_force(months, "__first")).alias(MONTH), "ANO")
