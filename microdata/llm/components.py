"""Connected components of a table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microdata.session import materialize


def components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """Label every linked id with the smallest id it can reach: columns ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b`` in any order and may repeat
    rows. Each round gives every id the smallest label among its neighbours
    and then the label of that label, so paths halve; the table is stored
    after each round, in ``folder`` if given, which also cuts the lineage. An
    empty table of links gives an empty table.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    edges = materialize(spark, both.toDF("a", "b"), "edges", folder)
    labels = edges.groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")
    )
    labels = materialize(spark, labels, "labels", folder)
    while True:
        near = (
            edges.join(labels, F.col("b") == F.col("id"))
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        hop = labels.select(F.col("id").alias("via"), F.col("component").alias("far"))
        better = (
            labels.join(near, F.col("id") == F.col("a"))
            .withColumn("via", F.least("component", "near"))
            .join(hop, "via")
            .select("id", F.least("via", "far").alias("component"), F.col("component").alias("was"))
        )
        better = materialize(spark, better, "labels", folder)
        labels = better.select("id", "component")
        if better.where("component != was").isEmpty():
            return labels
