"""The five result tables of the yearly job, and the inputs of its correlation guard.

Each takes a clean table (``microdata.profile.CLEAN_COLUMNS``) and returns
a small aggregate. All are single group-bys with map-side partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microdata import profile
from microdata.functions import income_band, overall_score
from microdata.operators.stats import pearson

# Keys of the result tables, and all columns that occur in them.
RESULT_KEYS = (("ANO", "SG_UF_PROVA"), ("ANO", "TP_ESCOLA"), ("REGIAO",), ("ANO", "FAIXA_RENDA"), ("ANO",))
DIMENSIONS = ("ANO", "SG_UF_PROVA", "TP_ESCOLA", "REGIAO", "FAIXA_RENDA")


def mean_by_state(clean: DataFrame) -> DataFrame:
    """``media_por_uf``: mean overall score per (ANO, SG_UF_PROVA).

    The overall score is null when any of the four scores is, and such rows
    are skipped by the mean; side scores are not range-checked.
    """
    return clean.groupBy("ANO", "SG_UF_PROVA").agg(
        F.avg(overall_score()).alias("MEDIA_GERAL_UF")
    )


def income_score_correlation(clean: DataFrame, years: DataFrame) -> DataFrame:
    """``correlacao_renda``: Pearson r of income value and maths score per year.

    ``years`` (one column ``ANO``) lists the years to report; a year without
    clean rows, or with a degenerate sample, gets a null.
    """
    corr = clean.groupBy("ANO").agg(pearson("Q006_VALOR", profile.MATHS).alias("CORR_Q006_MT"))
    return years.select(F.col("ANO").cast("int")).distinct().join(corr, "ANO", "left")


def mean_by_school_type(clean: DataFrame) -> DataFrame:
    """``media_por_escola``: mean maths score per (ANO, TP_ESCOLA); null is a group."""
    return clean.groupBy("ANO", "TP_ESCOLA").agg(F.avg(profile.MATHS).alias("MEDIA_MT"))


def regional_dispersion(clean: DataFrame) -> DataFrame:
    """``desigualdade_regiao``: maths mean, sample deviation and count per region, all years."""
    return clean.groupBy("REGIAO").agg(
        F.avg(profile.MATHS).alias("MEDIA_MT"),
        F.stddev_samp(profile.MATHS).alias("STD_MT"),
        F.count(F.lit(1)).alias("NUM_ESTUDANTES"),
    )


def with_income_band(clean: DataFrame, out: str = "FAIXA_RENDA") -> DataFrame:
    return clean.withColumn(out, income_band("Q006_VALOR"))


def mean_by_income_band(clean: DataFrame) -> DataFrame:
    """``media_por_faixa_renda``: mean maths score per (ANO, income band)."""
    return (
        with_income_band(clean)
        .groupBy("ANO", "FAIXA_RENDA")
        .agg(F.avg(profile.MATHS).alias("MEDIA_MT"))
    )


def yearly_variation_profile(clean: DataFrame, years: DataFrame) -> DataFrame:
    """Clean rows and sample deviations of income and maths per listed year."""
    stats = clean.groupBy("ANO").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.stddev_samp("Q006_VALOR").alias("STD_Q006"),
        F.stddev_samp(profile.MATHS).alias("STD_MT"),
    )
    return (
        years.select(F.col("ANO").cast("int")).distinct()
        .join(stats, "ANO", "left")
        .select("ANO", F.coalesce("ROWS", F.lit(0)).cast("bigint").alias("ROWS"), "STD_Q006", "STD_MT")
    )


def clean_record_counts(clean: DataFrame) -> DataFrame:
    """Clean rows per year, plus a total row whose ANO is null."""
    return clean.rollup("ANO").agg(F.count(F.lit(1)).alias("ROWS"))


def results_aggregate(clean: DataFrame) -> DataFrame:
    """Every group of the five result tables, from one pass over the clean rows.

    One grouping-sets aggregate computes the groups of every table (state,
    school type, region, income band, year) in a single scan and shuffle.
    Its output has a few hundred rows; callers that write several tables
    from it persist it first and unpersist it afterwards.
    """
    banded = with_income_band(clean).withColumn("__overall", overall_score())
    sets = [[F.col(c) for c in keys] for keys in RESULT_KEYS]
    return banded.groupingSets(sets, *DIMENSIONS).agg(
        F.avg("__overall").alias("MEDIA_GERAL_UF"),
        F.avg(profile.MATHS).alias("MEDIA_MT"),
        F.stddev_samp(profile.MATHS).alias("STD_MT"),
        F.count(F.lit(1)).alias("NUM_ESTUDANTES"),
        pearson("Q006_VALOR", profile.MATHS).alias("CORR_Q006_MT"),
        *[F.grouping(d).alias(f"__g_{d}") for d in DIMENSIONS],
    )


def split_results(agg: DataFrame, years: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The five result tables as selections of :func:`results_aggregate`'s output.

    Values equal those of the single-table functions. ``by`` names columns of
    both inputs that hold several editions of the tables apart.
    """

    def grouped_by(*cols: str) -> DataFrame:
        cond = None
        for d in DIMENSIONS:
            c = F.col(f"__g_{d}") == (0 if d in cols else 1)
            cond = c if cond is None else cond & c
        return agg.where(cond)

    per_year = grouped_by("ANO").select(*by, "ANO", "CORR_Q006_MT")
    return {
        "media_por_uf": grouped_by("ANO", "SG_UF_PROVA").select(*by, "ANO", "SG_UF_PROVA", "MEDIA_GERAL_UF"),
        "correlacao_renda": years.select(*by, F.col("ANO").cast("int")).distinct().join(per_year, [*by, "ANO"], "left"),
        "media_por_escola": grouped_by("ANO", "TP_ESCOLA").select(*by, "ANO", "TP_ESCOLA", "MEDIA_MT"),
        "desigualdade_regiao": grouped_by("REGIAO").select(*by, "REGIAO", "MEDIA_MT", "STD_MT", "NUM_ESTUDANTES"),
        "media_por_faixa_renda": grouped_by("ANO", "FAIXA_RENDA").select(*by, "ANO", "FAIXA_RENDA", "MEDIA_MT"),
    }


def write_all_results(clean: DataFrame, years: DataFrame, folder: str) -> dict[str, int]:
    """Write the five result tables under ``folder`` from one pass; returns their row counts.

    The small aggregate is cached while the tables are written and counted,
    then released.
    """
    from microdata.sinks.store import write_results

    agg = results_aggregate(clean).persist()
    try:
        tables = split_results(agg, years)
        write_results(tables.items(), folder)
        # Rows per grouping set from one small job over the cached aggregate.
        flags = [f"__g_{d}" for d in DIMENSIONS]
        per_set = {tuple(r[f] for f in flags): r["count"] for r in agg.groupBy(*flags).count().collect()}

        def rows(*cols: str) -> int:
            return per_set.get(tuple(0 if d in cols else 1 for d in DIMENSIONS), 0)

        return {
            "media_por_uf": rows("ANO", "SG_UF_PROVA"),
            "correlacao_renda": tables["correlacao_renda"].count(),
            "media_por_escola": rows("ANO", "TP_ESCOLA"),
            "desigualdade_regiao": rows("REGIAO"),
            "media_por_faixa_renda": rows("ANO", "FAIXA_RENDA"),
        }
    finally:
        agg.unpersist()
