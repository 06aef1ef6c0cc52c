"""Table-driven code lookups: income code to value, state to region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata import profile


def income_code_table(spark: SparkSession) -> DataFrame:
    """The built-in income code list as a table ``(Q006, Q006_VALOR)``."""
    rows = sorted(profile.INCOME_VALUES.items())
    return spark.createDataFrame(rows, "Q006 string, Q006_VALOR int")


def state_region_table(spark: SparkSession) -> DataFrame:
    """The built-in state list as a table ``(SG_UF, REGIAO)``."""
    rows = sorted(profile.STATE_REGIONS.items())
    return spark.createDataFrame(rows, "SG_UF string, REGIAO string")


def lookup(
    df: DataFrame,
    key: str,
    table: DataFrame,
    table_key: str,
    table_value: str,
    out: str,
    default,
) -> DataFrame:
    """Add ``out``: the ``table_value`` of ``df[key]`` by exact text, else ``default``.

    The code table has one row per key; a null key never matches. The join
    is left to Spark's size-based selection: the planner broadcasts the code
    table when its measured size is under ``autoBroadcastJoinThreshold``
    (and adaptive execution re-checks it at run time), so the lookup adds no
    shuffle of ``df``; a code table that has grown past the threshold is
    joined by sort-merge instead.
    """
    right = table.select(
        F.col(table_key).alias("__lookup_key"), F.col(table_value).alias("__lookup_value")
    )
    joined = df.join(right, df[key] == right["__lookup_key"], "left")
    value = F.col("__lookup_value")
    if default is not None:
        value = F.coalesce(value, F.lit(default))
    return joined.withColumn(out, value).drop("__lookup_key", "__lookup_value")


def add_income_value(
    df: DataFrame, income_codes: DataFrame, code: str = "Q006", out: str = "Q006_VALOR",
    default: int | None = profile.DEFAULT_INCOME_VALUE,
) -> DataFrame:
    """Income value of the exact code text; unmapped, sentinel or null codes get ``default``."""
    return lookup(df, code, income_codes, "Q006", "Q006_VALOR", out, default).withColumn(
        out, F.col(out).cast("int")
    )


def add_region(
    df: DataFrame, state_regions: DataFrame, state: str = "SG_UF_PROVA", out: str = "REGIAO",
    default: str | None = profile.UNKNOWN_REGION,
) -> DataFrame:
    """Region of the exact state text; anything else gets ``default``."""
    return lookup(df, state, state_regions, "SG_UF", "REGIAO", out, default)


def is_known_state(df: DataFrame, state_regions: DataFrame, state: str = "SG_UF_PROVA",
                   out: str = "__known_state") -> DataFrame:
    """Add a boolean column: the exact state text is one of the table's codes."""
    known = state_regions.select(F.col("SG_UF").alias("__known_key")).distinct()
    known = known.withColumn("__known_flag", F.lit(True))
    joined = df.join(known, df[state] == known["__known_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__known_flag"), F.lit(False))).drop(
        "__known_key", "__known_flag"
    )
