"""Models over the clean rows, built with Spark MLlib.

Every fit here is a distributed aggregate (index counting, normal-equation
or L-BFGS passes, k-means iterations) over the partitioned rows; nothing is
collected to the driver except model coefficients. Held-out rows are chosen
by a hash of the candidate key, so the split is the same on every run and
on recomputation after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    Imputer,
    IndexToString,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microdata.session import materialize

# Stand-in categories for a missing and an empty answer, so that both are
# levels of their own (MLlib cannot name an empty level).
MISSING = "<null>"
EMPTY = "<empty>"


def held_out(key: Sequence[str], percent: int = 20, seed: int = 17) -> Column:
    """True for about ``percent`` percent of keys, chosen by a stable hash of the key."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(100)) < percent


def _categorical_stages(columns: Sequence[str]):
    """Index every categorical column in one pass over the data, then one-hot encode."""
    encoded = [f"{c}__i" for c in columns]
    stages = [StringIndexer(inputCols=[f"{c}__s" for c in columns], outputCols=encoded, handleInvalid="keep")]
    onehot = [f"{c}__v" for c in columns]
    stages.append(OneHotEncoder(inputCols=encoded, outputCols=onehot, handleInvalid="keep"))
    return stages, onehot


def _level(c: str) -> Column:
    v = F.col(c).cast("string")
    return F.when(v.isNull(), F.lit(MISSING)).when(v == "", F.lit(EMPTY)).otherwise(v)


def _as_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select("*", *[_level(c).alias(f"{c}__s") for c in columns])


def fit_score_model(
    train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str,
    reg: float = 0.01,
) -> PipelineModel:
    """Least-squares model of ``label`` on one-hot categories and numeric columns."""
    stages, onehot = _categorical_stages(categorical)
    stages.append(VectorAssembler(inputCols=[*onehot, *numeric], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol=label, regParam=reg,
                                   predictionCol="PREDICTION"))
    return Pipeline(stages=stages).fit(_as_levels(train, categorical))


def score_model_accuracy(
    data: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str,
    by: Sequence[str], test: Column,
) -> DataFrame:
    """Fit on the training rows; report held-out error per ``by`` group.

    Columns: group, training and test row counts, RMSE, MAE and R2 of the
    model on the test rows, and the RMSE of predicting the group's training
    mean, as a baseline the model should beat.
    """
    by = list(by)
    data = data.withColumn("__test", test)
    train = data.where(~F.col("__test"))
    model = fit_score_model(train, categorical, numeric, label)
    scored = model.transform(_as_levels(data.where(F.col("__test")), categorical))
    base = train.groupBy(*by).agg(F.avg(label).alias("__base"), F.count(F.lit(1)).alias("N_TREINO"))
    # Stored, so that the planner sees how small it is and the rows stay where they are.
    base = materialize(data.sparkSession, base, "group-means")
    err = F.col("PREDICTION") - F.col(label)
    per = scored.join(base, by, "left").groupBy(*by).agg(
        F.count(F.lit(1)).alias("N_TESTE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        F.avg(F.abs(err)).alias("MAE"),
        F.sum(err * err).alias("__sse"),
        F.var_pop(label).alias("__var"),
        F.sqrt(F.avg((F.col("__base") - F.col(label)) ** 2)).alias("RMSE_BASE"),
        F.first("N_TREINO").alias("N_TREINO"),
    )
    r2 = F.when(F.col("__var") > 0, 1 - F.col("__sse") / (F.col("__var") * F.col("N_TESTE")))
    return per.select(
        *by, F.coalesce("N_TREINO", F.lit(0)).cast("bigint").alias("N_TREINO"), "N_TESTE",
        "RMSE", "MAE", r2.alias("R2"), "RMSE_BASE",
    )


def cluster_profiles(
    profiles: DataFrame, label: str, features: Sequence[str], k: int, seed: int = 7
) -> DataFrame:
    """K-means clusters of standardised feature profiles; adds ``CLUSTER``.

    Missing or not-a-number features take the feature's mean first, so a
    state without rows in some year still gets a cluster.
    """
    filled_cols = [f"{c}__f" for c in features]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(features), outputCols=filled_cols, strategy="mean"),
        VectorAssembler(inputCols=filled_cols, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        KMeans(featuresCol="__features", predictionCol="CLUSTER", k=k, seed=seed),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).drop("__raw", "__features", *filled_cols).withColumn(
        "CLUSTER", F.col("CLUSTER").cast("int")
    )


def fit_code_classifier(
    train: DataFrame, categorical: Sequence[str], label: str, reg: float = 0.05,
) -> PipelineModel:
    """Multinomial logistic model of a code column on one-hot categories.

    Rows with equal categories and code are counted first and enter the fit
    once, weighted by their number, so that its passes grow with the
    combinations that occur, not with the rows.
    """
    levels = [f"{c}__s" for c in categorical]
    counted = _as_levels(train, categorical).groupBy(label, *levels).agg(F.count(F.lit(1)).alias("__weight"))
    counted = materialize(train.sparkSession, counted, "code-combinations")
    stages, onehot = _categorical_stages(categorical)
    stages.append(VectorAssembler(inputCols=onehot, outputCol="features"))
    label_index = StringIndexer(inputCol=label, outputCol="__label", handleInvalid="keep")
    stages.insert(0, label_index)
    stages.append(LogisticRegression(featuresCol="features", labelCol="__label", weightCol="__weight", family="multinomial",
                                     regParam=reg, maxIter=60, predictionCol="__pred"))
    return Pipeline(stages=stages).fit(counted)


def code_log_loss(model: PipelineModel, df: DataFrame, categorical: Sequence[str], label: str) -> float:
    """Mean negative log-likelihood of the true codes of ``df`` under the model."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_as_levels(df, categorical))
    p = F.element_at(vector_to_array("probability"), F.col("__label").cast("int") + 1)
    return scored.select(F.avg(-F.log(F.greatest(p, F.lit(1e-15))))).first()[0]


def predict_codes(model: PipelineModel, df: DataFrame, categorical: Sequence[str], out: str) -> DataFrame:
    """Adds ``out``: the code the classifier predicts for each row."""
    labels = model.stages[0].labels
    scored = model.transform(_as_levels(df, categorical))
    back = IndexToString(inputCol="__pred", outputCol=out, labels=labels)
    cols = [c for c in df.columns] + [out]
    return back.transform(scored).select(*cols)
