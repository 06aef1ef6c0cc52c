"""Bounded batches for Python work on whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

# What Spark hands to a Python worker at once. Its own defaults suit narrow
# rows; ten thousand texts with all they are taken apart into do not fit.
SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "1000"),
    "spark.sql.execution.arrow.maxBytesPerBatch": ("67108864b", "8388608b"),
}


def text_batches(df: DataFrame) -> DataFrame:
    """``df`` unchanged, after lowering those batch limits of its session that stand at their default."""
    conf = df.sparkSession.conf
    for name, (default, bounded) in SETTINGS.items():
        if conf.get(name) == default:
            conf.set(name, bounded)
    return df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
