"""Models of the clean rows: a maths score model, state clusters and income-code imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata import profile
from microdata.operators import models
from microdata.operators.lookups import add_income_value, is_known_state
from microdata.plans.common import clean_rows, income_codes, state_regions
from microdata.session import materialize

SCORE_FEATURES = ("ANO", "SG_UF_PROVA", "TP_ESCOLA", "Q006", "Q001", "Q002")
INCOME_FEATURES = ("ANO", "SG_UF_PROVA", "TP_ESCOLA", "Q001", "Q002", "Q025", "TP_SEXO", "TP_COR_RACA")


def maths_score_model(spark: SparkSession, root: str, test_percent: int = 20) -> DataFrame:
    """Predict the maths score from year, state, school type, income and parents' schooling.

    A regularised least-squares model over one-hot answers plus the income
    value, trained on about 80 percent of candidates (by key hash) and
    evaluated per year on the rest: RMSE, MAE and R2, against the RMSE of
    predicting the year's training mean.
    """
    clean = clean_rows(spark, root, carry=["Q001", "Q002"]).select(
        *profile.CANDIDATE_KEY, *[c for c in SCORE_FEATURES if c != "ANO"], "Q006_VALOR", profile.MATHS
    )
    clean = materialize(spark, clean, "score-model-input")
    test = models.held_out(profile.CANDIDATE_KEY, test_percent)
    return models.score_model_accuracy(
        clean, SCORE_FEATURES, ["Q006_VALOR"], profile.MATHS, ["ANO"], test
    )


def state_score_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Cluster the states by their mean score in each subject and year.

    Each known state's profile holds the mean of each subject per year (side
    scores outside 0 to 1000 or not a number are left out of the means);
    profiles are standardised and grouped by k-means. One row per state with
    its cluster and pooled subject means.
    """
    clean = clean_rows(spark, root)
    clean = is_known_state(clean, state_regions(spark, root)).where("__known_state")

    def valid(c):
        v = F.col(c)
        return F.when(~F.isnan(v) & v.between(0, 1000), v)

    per_year = clean.groupBy("SG_UF_PROVA", "REGIAO", "ANO").agg(
        *[F.sum(valid(c)).alias(f"__s_{c}") for c in profile.SCORE_COLUMNS],
        *[F.count(valid(c)).alias(f"__n_{c}") for c in profile.SCORE_COLUMNS],
        F.count(F.lit(1)).alias("__rows"),
    )
    per_year = materialize(spark, per_year, "state-profiles")
    years = sorted(r[0] for r in per_year.select("ANO").distinct().collect())
    means = per_year.select(
        "SG_UF_PROVA", "REGIAO", "ANO",
        *[(F.col(f"__s_{c}") / F.col(f"__n_{c}")).alias(c) for c in profile.SCORE_COLUMNS],
    )
    wide = means.groupBy("SG_UF_PROVA", "REGIAO").pivot("ANO", years).agg(
        *[F.first(c).alias(c) for c in profile.SCORE_COLUMNS]
    )
    pooled = per_year.groupBy("SG_UF_PROVA").agg(
        *[(F.sum(f"__s_{c}") / F.sum(f"__n_{c}")).alias(f"MEDIA_{c[-2:]}") for c in profile.SCORE_COLUMNS],
        F.sum("__rows").alias("NUM_ESTUDANTES"),
    )
    features = [f"{y}_{c}" for y in years for c in profile.SCORE_COLUMNS] if len(years) > 1 else [
        f"{c}" for c in profile.SCORE_COLUMNS
    ]
    if len(years) == 1:
        wide = wide.toDF(*["SG_UF_PROVA", "REGIAO", *profile.SCORE_COLUMNS])
    n_states = wide.count()
    clusters = models.cluster_profiles(wide, "SG_UF_PROVA", features, k=max(1, min(k, n_states)))
    return clusters.select("SG_UF_PROVA", "REGIAO", "CLUSTER").join(pooled, "SG_UF_PROVA").select(
        "SG_UF_PROVA", "REGIAO", "CLUSTER", "MEDIA_CN", "MEDIA_CH", "MEDIA_LC", "MEDIA_MT",
        "NUM_ESTUDANTES",
    )


def income_code_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with a predicted income code where the code is missing or unmapped.

    A multinomial logistic model of the income code on year, state, school
    type, parents' schooling, internet at home, sex and colour or race is
    fitted on the rows whose code is in the code list; scores are left out
    of the features so that income statistics computed afterwards are not
    driven by the scores themselves. Rows with a known code keep it.
    """
    clean = clean_rows(spark, root, carry=["Q001", "Q002", "Q025", "TP_SEXO", "TP_COR_RACA"])
    clean = materialize(spark, clean, "imputation-input")
    codes = income_codes(spark, root)
    known_codes = codes.select(F.col("Q006").alias("__code"), F.lit(True).alias("__known"))
    tagged = clean.join(known_codes, clean["Q006"] == known_codes["__code"], "left").drop("__code")
    tagged = tagged.withColumn("__known", F.coalesce("__known", F.lit(False)))
    model = models.fit_code_classifier(tagged.where("__known"), INCOME_FEATURES, "Q006")
    predicted = models.predict_codes(model, tagged.where(~F.col("__known")), INCOME_FEATURES, "__predicted")
    every = tagged.where("__known").withColumn("__predicted", F.lit(None).cast("string")).unionByName(predicted)
    filled = every.withColumn(
        "Q006_IMPUTADO", F.when(F.col("__known"), F.col("Q006")).otherwise(F.col("__predicted"))
    ).withColumn("IMPUTADO", ~F.col("__known"))
    filled = add_income_value(filled, codes, code="Q006_IMPUTADO", out="Q006_VALOR_IMPUTADO")
    return filled.select(
        "ANO", "NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", "Q006", "Q006_VALOR",
        "Q006_IMPUTADO", "Q006_VALOR_IMPUTADO", "IMPUTADO", profile.MATHS,
    )


def income_score_correlation_imputed(spark: SparkSession, root: str) -> DataFrame:
    """Per file year: the income to maths correlation with missing codes as 0 and as imputed.

    One row for every year of the raw rows. ``CORR_ZERO`` is the usual
    result (missing, sentinel and unmapped codes valued 0), ``CORR_IMPUTADA``
    uses the imputed codes instead, ``N`` is the clean row count and
    ``N_IMPUTADOS`` the rows whose code was imputed.
    """
    from microdata.operators.stats import pearson
    from microdata.plans.common import raw_records

    filled = income_code_imputation(spark, root)
    per_year = filled.groupBy("ANO").agg(
        pearson("Q006_VALOR", profile.MATHS).alias("CORR_ZERO"),
        pearson("Q006_VALOR_IMPUTADO", profile.MATHS).alias("CORR_IMPUTADA"),
        F.count(F.lit(1)).alias("N"),
        F.count(F.when(F.col("IMPUTADO"), 1)).alias("N_IMPUTADOS"),
    )
    years = raw_records(spark, root).select("ANO").distinct()
    return years.join(per_year, "ANO", "left").select(
        "ANO", "CORR_ZERO", "CORR_IMPUTADA",
        F.coalesce("N", F.lit(0)).alias("N"), F.coalesce("N_IMPUTADOS", F.lit(0)).alias("N_IMPUTADOS"),
    )
