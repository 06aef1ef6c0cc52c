"""Comparisons between years, states, regions, school types and income bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata import profile
from microdata.operators import comparisons as cmp
from microdata.operators import results
from microdata.operators.lookups import is_known_state
from microdata.plans.common import clean_rows, state_regions

BAND_COLUMNS = (
    ("Até 1k", "ATE_1K"),
    ("1k–3k", "DE_1K_A_3K"),
    ("3k–6k", "DE_3K_A_6K"),
    ("Acima de 6k", "ACIMA_6K"),
)


def compare_years(
    spark: SparkSession, root: str, year_a: int = 2019, year_b: int = 2023
) -> DataFrame:
    """Each state's mean overall score in two years side by side, and the change."""
    by_state = results.mean_by_state(clean_rows(spark, root))
    return cmp.compare_years(by_state, ["SG_UF_PROVA"], "MEDIA_GERAL_UF", year_a, year_b)


def state_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per file year: the states with the highest and lowest mean overall score, and the gap."""
    by_state = results.mean_by_state(clean_rows(spark, root))
    return cmp.extremes(
        by_state, ["ANO"], "SG_UF_PROVA", "MEDIA_GERAL_UF",
        ("UF_MAX", "MEDIA_MAX", "UF_MIN", "MEDIA_MIN"),
    )


def region_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The regions with the highest and lowest pooled maths mean, and the gap."""
    by_region = results.regional_dispersion(clean_rows(spark, root))
    return cmp.extremes(
        by_region, [], "REGIAO", "MEDIA_MT", ("REGIAO_MAX", "MEDIA_MAX", "REGIAO_MIN", "MEDIA_MIN")
    )


def school_type_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per file year: private minus public school mean maths score."""
    return cmp.two_group_gap(
        clean_rows(spark, root), ["ANO"], "TP_ESCOLA", F.col(profile.MATHS),
        profile.PUBLIC_SCHOOL, profile.PRIVATE_SCHOOL, ("MEDIA_PUBLICA", "MEDIA_PRIVADA"),
    )


def school_gap_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per file year and state: private minus public school mean maths score."""
    return cmp.two_group_gap(
        clean_rows(spark, root), ["ANO", "SG_UF_PROVA"], "TP_ESCOLA", F.col(profile.MATHS),
        profile.PUBLIC_SCHOOL, profile.PRIVATE_SCHOOL, ("MEDIA_PUBLICA", "MEDIA_PRIVADA"),
    )


def income_band_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per file year: mean maths of the highest income band minus the lowest, and their ratio."""
    banded = results.with_income_band(clean_rows(spark, root))
    gap = cmp.two_group_gap(
        banded, ["ANO"], "FAIXA_RENDA", F.col(profile.MATHS),
        profile.LOWEST_BAND, profile.HIGHEST_BAND, ("MEDIA_BAIXA", "MEDIA_ALTA"),
    )
    ratio = F.when(F.col("MEDIA_BAIXA") != 0, F.col("MEDIA_ALTA") / F.col("MEDIA_BAIXA"))
    return gap.withColumn("RAZAO", ratio)


def internet_access_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per file year: mean maths with and without internet at home, and the gap."""
    clean = clean_rows(spark, root, carry=["Q025"])
    q = F.col("Q025")
    mt = F.col(profile.MATHS)
    out = clean.groupBy("ANO").agg(
        F.avg(F.when(q == profile.NO_INTERNET, mt)).alias("MEDIA_SEM"),
        F.avg(F.when(q == profile.HAS_INTERNET, mt)).alias("MEDIA_COM"),
    )
    return out.withColumn("GAP", F.col("MEDIA_COM") - F.col("MEDIA_SEM"))


def income_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of clean candidates per file year and income band."""
    banded = results.with_income_band(clean_rows(spark, root))
    counts = banded.groupBy("ANO", "FAIXA_RENDA").agg(F.count(F.lit(1)).alias("NUM_ESTUDANTES"))
    return cmp.share_within(counts, ["ANO"], "NUM_ESTUDANTES", "SHARE")


def high_scorer_share_by_band(
    spark: SparkSession, root: str, threshold: float = 700.0
) -> DataFrame:
    """Share of candidates with maths at least ``threshold`` per file year and income band."""
    banded = results.with_income_band(clean_rows(spark, root))
    out = banded.groupBy("ANO", "FAIXA_RENDA").agg(
        F.count(F.lit(1)).alias("NUM_ESTUDANTES"),
        F.count(F.when(F.col(profile.MATHS) >= threshold, 1)).alias("NUM_ALTOS"),
    )
    return out.withColumn("SHARE_ALTOS", F.col("NUM_ALTOS") / F.col("NUM_ESTUDANTES"))


def income_band_state_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean maths per file year and state, one column per income band."""
    banded = results.with_income_band(clean_rows(spark, root))
    return cmp.pivot_means(banded, ["ANO", "SG_UF_PROVA"], "FAIXA_RENDA", profile.MATHS, BAND_COLUMNS)


def year_over_year_state_change(spark: SparkSession, root: str) -> DataFrame:
    """Each state's mean overall score against the previous year's."""
    by_state = results.mean_by_state(clean_rows(spark, root)).withColumnRenamed(
        "MEDIA_GERAL_UF", "MEDIA"
    )
    both = cmp.previous_year(by_state, ["SG_UF_PROVA"], ["MEDIA"])
    return both.select(
        "ANO", "SG_UF_PROVA", "MEDIA", "MEDIA_ANTERIOR",
        (F.col("MEDIA") - F.col("MEDIA_ANTERIOR")).alias("DIFERENCA"),
    )


def _ranked_states(spark: SparkSession, root: str) -> DataFrame:
    by_state = results.mean_by_state(clean_rows(spark, root))
    by_state = is_known_state(by_state, state_regions(spark, root))
    m = F.col("MEDIA_GERAL_UF")
    ok = by_state.where(F.col("__known_state") & m.isNotNull() & ~F.isnan(m)).drop("__known_state")
    return cmp.dense_rank_desc(ok, ["ANO"], "MEDIA_GERAL_UF", "RANK")


def state_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each state by mean overall score within each file year."""
    return _ranked_states(spark, root).select("ANO", "SG_UF_PROVA", "MEDIA_GERAL_UF", "RANK")


def state_rank_change(spark: SparkSession, root: str) -> DataFrame:
    """How each state's rank moved from the previous year; positive means up."""
    ranks = _ranked_states(spark, root).select("ANO", "SG_UF_PROVA", "RANK")
    both = cmp.previous_year(ranks, ["SG_UF_PROVA"], ["RANK"])
    return both.select(
        "ANO", "SG_UF_PROVA", "RANK", "RANK_ANTERIOR",
        (F.col("RANK_ANTERIOR") - F.col("RANK")).cast("int").alias("MUDANCA"),
    )
