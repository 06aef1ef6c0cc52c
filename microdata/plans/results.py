"""The yearly job's result tables and their companions, as analyses over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.operators import results, revisions
from microdata.operators.cleaning import clean_records
from microdata.operators.long_form import long_form
from microdata.plans.common import clean_rows, income_codes, raw_records, state_regions
from microdata.session import materialize


def _years(spark: SparkSession, root: str) -> DataFrame:
    return raw_records(spark, root).select("ANO").distinct()


def clean_yearly_records(spark: SparkSession, root: str) -> DataFrame:
    """The clean yearly table of every year."""
    return clean_rows(spark, root)


def mean_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean overall score per file year and exam state (``media_por_uf``)."""
    return results.mean_by_state(clean_rows(spark, root))


def income_score_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Income to maths Pearson correlation per file year (``correlacao_renda``)."""
    return results.income_score_correlation(clean_rows(spark, root), _years(spark, root))


def mean_by_school_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean maths score per file year and school type (``media_por_escola``)."""
    return results.mean_by_school_type(clean_rows(spark, root))


def regional_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Maths mean, deviation and count per region over all years (``desigualdade_regiao``)."""
    return results.regional_dispersion(clean_rows(spark, root))


def mean_by_income_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean maths score per file year and income band (``media_por_faixa_renda``)."""
    return results.mean_by_income_band(clean_rows(spark, root))


def yearly_variation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file year: clean rows and the deviations that guard the correlation."""
    return results.yearly_variation_profile(clean_rows(spark, root), _years(spark, root))


def clean_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows per file year and in total (ANO null)."""
    out = results.clean_record_counts(clean_rows(spark, root))
    return out.select(F.col("ANO").cast("int"), F.col("ROWS").cast("bigint"))


def known_income_results(spark: SparkSession, root: str) -> DataFrame:
    """The five result tables, in long form, over candidates whose family income is known."""
    clean = clean_records(
        raw_records(spark, root), income_codes(spark, root), state_regions(spark, root), income_default=None
    )
    aggregate = results.results_aggregate(clean)
    aggregate = materialize(spark, aggregate, "known-income")
    return long_form(results.split_results(aggregate, _years(spark, root)))


def result_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the five result tables as it stood at the end of each month in which rows landed.

    Rows that landed later count as if they did not exist, so a candidate
    keeps the version valid at the time until a later valid copy replaces it.
    """
    raw = raw_records(spark, root)
    months = revisions.landed_months(raw)
    rows = revisions.versions(raw, income_codes(spark, root), state_regions(spark, root))
    aggregate = materialize(spark, revisions.revised_results(rows, months), "revisions")
    by = [revisions.MONTH]
    return long_form(results.split_results(aggregate, revisions.landed_years(raw, months), by), by=by)
