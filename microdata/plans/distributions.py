"""Distributions, inequality measures and correlations of the maths score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata import profile
from microdata.operators import ranking, stats
from microdata.plans.common import clean_rows, raw_records, stored_clean_rows
from microdata.session import materialize

def _mt():
    return F.col(profile.MATHS)
DECILES = [i / 10 for i in range(1, 10)]


def maths_histogram(spark: SparkSession, root: str, width: int = 50, top: int = 1000) -> DataFrame:
    """Clean rows per file year in ``width``-point maths bins; the top score joins the last bin."""
    last = top - width
    bin_start = F.least(F.floor(_mt() / width) * width, F.lit(last)).cast("int")
    return clean_rows(spark, root).groupBy("ANO", bin_start.alias("BIN_START")).agg(
        F.count(F.lit(1)).alias("ROWS")
    )


def maths_deciles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate maths deciles per file year from a mergeable quantile sketch.

    ``percentile_approx`` returns values of the data whose rank error is at
    most n / ``accuracy``, and is monotone in the quantile.
    """
    q = clean_rows(spark, root).groupBy("ANO").agg(
        F.percentile_approx(_mt(), DECILES, accuracy).alias("__v")
    )
    return q.select(
        "ANO",
        F.posexplode("__v").alias("__i", "VALUE"),
    ).select(
        "ANO", ((F.col("__i") + 1) / F.lit(10.0)).alias("QUANTILE"), "VALUE"
    )


def maths_median_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact median maths score and row count per file year and state."""
    q = ranking.exact_quantiles(
        clean_rows(spark, root), ["ANO", "SG_UF_PROVA"], profile.MATHS, [0.5], ["MEDIANA_MT"]
    )
    return q.select("ANO", "SG_UF_PROVA", "MEDIANA_MT", F.col("n").alias("NUM_ESTUDANTES"))


def maths_gini_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Gini coefficient of maths scores per file year."""
    return ranking.gini(clean_rows(spark, root), ["ANO"], profile.MATHS)


def maths_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each clean candidate's rank and percentile position in maths within the file year."""
    clean = stored_clean_rows(spark, root, "ANO", "NU_INSCRICAO", "NU_ANO", profile.MATHS)
    return ranking.percent_rank(clean, ["ANO"], profile.MATHS).select(
        "ANO", "NU_INSCRICAO", "NU_ANO", profile.MATHS, F.col("RANK").cast("bigint"), "PERCENTIL"
    )


def maths_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Maths score standardised by the file year's mean and sample deviation."""
    clean = stored_clean_rows(spark, root, "ANO", "NU_INSCRICAO", "NU_ANO", profile.MATHS)
    year = clean.groupBy("ANO").agg(
        F.avg(_mt()).alias("__mu"), F.when(stats.varies(_mt()), F.stddev_samp(_mt())).alias("__sd")
    )
    z = F.when(F.col("__sd") != 0, (_mt() - F.col("__mu")) / F.col("__sd"))
    return clean.join(materialize(spark, year, "year-means"), "ANO").select(
        "ANO", "NU_INSCRICAO", "NU_ANO", profile.MATHS, z.alias("Z_MT")
    )


def score_outliers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows outside the interquartile fences of their year and state."""
    clean = stored_clean_rows(spark, root, "ANO", "NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", profile.MATHS)
    q = ranking.exact_quantiles(
        clean, ["ANO", "SG_UF_PROVA"], profile.MATHS, [0.25, 0.75], ["Q1", "Q3"]
    ).drop("n")
    iqr = F.col("Q3") - F.col("Q1")
    out = clean.join(materialize(spark, q, "quartiles"), ["ANO", "SG_UF_PROVA"]).where(
        (_mt() < F.col("Q1") - 1.5 * iqr) | (_mt() > F.col("Q3") + 1.5 * iqr)
    )
    return out.select("ANO", "NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", profile.MATHS, "Q1", "Q3")


def theil_index_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Theil index of maths per file year, split into between- and within-region parts."""
    return stats.theil_by_group(clean_rows(spark, root), ["ANO"], "REGIAO", profile.MATHS)


def income_score_correlation_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of income value and maths per file year and state, with N."""
    return clean_rows(spark, root).groupBy("ANO", "SG_UF_PROVA").agg(
        stats.pearson("Q006_VALOR", profile.MATHS).alias("CORR_Q006_MT"),
        F.count(F.lit(1)).alias("N"),
    )


def income_score_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of maths on income value per file year."""
    slope, intercept = stats.least_squares("Q006_VALOR", profile.MATHS)
    return clean_rows(spark, root).groupBy("ANO").agg(
        slope.alias("SLOPE"), intercept.alias("INTERCEPT"), F.count(F.lit(1)).alias("N")
    )


def correlation_confidence_interval(spark: SparkSession, root: str) -> DataFrame:
    """95 percent Fisher-z interval of each year's income to maths correlation."""
    clean = clean_rows(spark, root)
    years = raw_records(spark, root).select("ANO").distinct()
    per_year = clean.groupBy("ANO").agg(
        stats.pearson("Q006_VALOR", profile.MATHS).alias("R"), F.count(F.lit(1)).alias("N")
    )
    out = years.join(per_year, "ANO", "left").select(
        "ANO", "R", F.coalesce("N", F.lit(0)).alias("N")
    )
    lo, hi = stats.correlation_interval(F.col("R"), F.col("N"))
    return out.select("ANO", "R", "N", lo.alias("LO"), hi.alias("HI"))


def spearman_income_score(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of income value and maths score per file year (average ranks for ties)."""
    return ranking.rank_correlation(clean_rows(spark, root), ["ANO"], "Q006_VALOR", profile.MATHS, "RHO")
