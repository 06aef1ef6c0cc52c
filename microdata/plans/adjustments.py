"""Analyses that adjust or blur the clean rows before they are compared or published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microdata import profile
from microdata.operators import adjustments
from microdata.plans.common import clean_rows, income_codes, raw_records, state_regions
from microdata.session import materialize, work_folder


def maths_score_regression(spark: SparkSession, root: str) -> DataFrame:
    """What private schooling, income and region each add to the maths score per year, the others held equal."""
    return adjustments.score_regression(clean_rows(spark, root), income_codes(spark, root))


def participation_adjusted_means(spark: SparkSession, root: str) -> DataFrame:
    """Regional maths means, plain and corrected for who stayed away."""
    return adjustments.participation_means(raw_records(spark, root), income_codes(spark, root), state_regions(spark, root))


def anonymised_release(spark: SparkSession, root: str, least: int = 5, out: str | None = None) -> DataFrame:
    """Clean rows for publication, without registration numbers, written to ``out`` and read back."""
    clean = clean_rows(spark, root, carry=["TP_FAIXA_ETARIA", "TP_SEXO", "TP_COR_RACA", "CO_MUNICIPIO_PROVA"])
    # Stored, as the release reads the rows twice.
    clean = materialize(
        spark, clean.select(*adjustments.TRAITS, *adjustments.PLACES, "Q006", *profile.SCORE_COLUMNS), "release-rows"
    )
    folder = out or work_folder(spark, "release")
    adjustments.blurred_release(clean, least).select(
        "ANO", "NIVEL", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_COR_RACA", "TP_ESCOLA", *adjustments.PLACES, "Q006", *profile.SCORE_COLUMNS
    ).write.parquet(folder)
    return spark.read.parquet(folder)
