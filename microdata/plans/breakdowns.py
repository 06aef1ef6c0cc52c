"""Grouped breakdowns of the clean rows: by region, subject, demography, school, municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microdata import profile
from microdata.functions import parse_score
from microdata.operators import results
from microdata.operators.lookups import is_known_state
from microdata.plans.common import clean_rows, state_regions

def _mt():
    return F.col(profile.MATHS)


def _mean_count(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.avg(_mt()).alias("MEDIA_MT"), F.count(F.lit(1)).alias("NUM_ESTUDANTES")
    )


def regional_dispersion_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Maths mean, sample deviation and count per file year and region."""
    return clean_rows(spark, root).groupBy("ANO", "REGIAO").agg(
        F.avg(_mt()).alias("MEDIA_MT"),
        F.stddev_samp(_mt()).alias("STD_MT"),
        F.count(F.lit(1)).alias("NUM_ESTUDANTES"),
    )


def subject_means_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each of the four subject scores per file year and state."""
    return clean_rows(spark, root).groupBy("ANO", "SG_UF_PROVA").agg(
        F.avg("NU_NOTA_CN").alias("MEDIA_CN"),
        F.avg("NU_NOTA_CH").alias("MEDIA_CH"),
        F.avg("NU_NOTA_LC").alias("MEDIA_LC"),
        F.avg("NU_NOTA_MT").alias("MEDIA_MT"),
        F.count(F.lit(1)).alias("NUM_ESTUDANTES"),
    )


def mean_by_sex_and_race(spark: SparkSession, root: str) -> DataFrame:
    """Mean maths and count per file year, sex and colour or race (exact codes)."""
    clean = clean_rows(spark, root, carry=["TP_SEXO", "TP_COR_RACA"])
    return _mean_count(clean, "ANO", "TP_SEXO", "TP_COR_RACA")


def mean_by_parent_education(spark: SparkSession, root: str) -> DataFrame:
    """Mean maths and count per file year by father's (Q001) and mother's (Q002) schooling.

    Each clean row is counted once under each question: the two answers are
    unpivoted into (QUESTAO, RESPOSTA) pairs before one group-by.
    """
    clean = clean_rows(spark, root, carry=["Q001", "Q002"])
    pairs = clean.select(
        "ANO", profile.MATHS,
        F.inline(F.array(
            F.struct(F.lit("Q001").alias("QUESTAO"), F.col("Q001").alias("RESPOSTA")),
            F.struct(F.lit("Q002").alias("QUESTAO"), F.col("Q002").alias("RESPOSTA")),
        )),
    )
    return _mean_count(pairs, "ANO", "QUESTAO", "RESPOSTA")


def school_income_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Mean maths and count per file year, school type and income band."""
    banded = results.with_income_band(clean_rows(spark, root))
    return _mean_count(banded, "ANO", "TP_ESCOLA", "FAIXA_RENDA")


def region_band_cube(spark: SparkSession, root: str) -> DataFrame:
    """Counts and mean maths for every subset of (year, region, income band), subtotals included."""
    banded = results.with_income_band(clean_rows(spark, root))
    return banded.cube("ANO", "REGIAO", "FAIXA_RENDA").agg(
        F.count(F.lit(1)).alias("NUM_ESTUDANTES"), F.avg(_mt()).alias("MEDIA_MT")
    )


def state_rollup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean counts by region and state with region subtotals and a grand total."""
    return clean_rows(spark, root).rollup("REGIAO", "SG_UF_PROVA").agg(
        F.count(F.lit(1)).alias("NUM_ESTUDANTES")
    )


def municipality_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean maths and count per file year and test-site municipality.

    One municipality can hold a large share of all rows; the partial
    aggregate reduces it to one row per map task before the shuffle.
    """
    clean = clean_rows(spark, root, carry=["CO_MUNICIPIO_PROVA"])
    return _mean_count(clean, "ANO", "CO_MUNICIPIO_PROVA")


def top_municipalities_by_state(
    spark: SparkSession, root: str, k: int = 5, min_rows: int = 30
) -> DataFrame:
    """The ``k`` municipalities with the highest mean maths per state and year.

    Only known state codes and municipalities with at least ``min_rows``
    clean rows qualify; ties go to the smaller code as text. The ranking
    window runs over per-municipality aggregates, and the ``<= k`` filter
    lets Spark keep only the top rows of each state before the final sort.
    """
    clean = clean_rows(spark, root, carry=["CO_MUNICIPIO_PROVA"])
    clean = clean.where(F.col("CO_MUNICIPIO_PROVA").isNotNull())
    clean = is_known_state(clean, state_regions(spark, root)).where("__known_state")
    groups = _mean_count(clean, "ANO", "SG_UF_PROVA", "CO_MUNICIPIO_PROVA").where(
        F.col("NUM_ESTUDANTES") >= min_rows
    )
    w = Window.partitionBy("ANO", "SG_UF_PROVA").orderBy(
        F.col("MEDIA_MT").desc(), F.col("CO_MUNICIPIO_PROVA").asc()
    )
    ranked = groups.withColumn("POSICAO", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("POSICAO") <= k).select(
        "ANO", "SG_UF_PROVA", "POSICAO", "CO_MUNICIPIO_PROVA", "MEDIA_MT", "NUM_ESTUDANTES"
    )


def essay_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Clean candidates per file year and parsed essay score; missing essays are a group."""
    clean = clean_rows(spark, root, carry=["NU_NOTA_REDACAO"])
    return clean.groupBy(
        "ANO", parse_score("NU_NOTA_REDACAO").alias("NOTA_REDACAO")
    ).agg(F.count(F.lit(1)).alias("ROWS"))


def registration_reuse_across_years(spark: SparkSession, root: str) -> DataFrame:
    """Registration numbers found in the clean rows of two or more file years.

    Two plain aggregates (per number and year, then per number) instead of a
    distinct count, so no row is expanded.
    """
    per_year = clean_rows(spark, root).groupBy("NU_INSCRICAO", "ANO").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per_year.groupBy("NU_INSCRICAO").agg(
        F.count(F.lit(1)).alias("ANOS"),
        F.min("ANO").alias("PRIMEIRO_ANO"),
        F.max("ANO").alias("ULTIMO_ANO"),
        F.sum("n").alias("LINHAS"),
    )
    return out.where(F.col("ANOS") >= 2)
