"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a row's hash. A bucket that
outgrows the byte limit splits on one more bit, alone; the others keep their
depth. The sizes are first summed per fine cell, far fewer than the rows, and
the directory is read off these sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.session import materialize, read_table, work_folder

SHARD_BYTES = 64 * 2**20
# A cell has so many bits more than shards of equal size would need.
SPARE_BITS = 8
BITS = 62


def _prefix(bits, depth):
    return F.expr(f"shiftright({bits}, {BITS} - {depth})")


def directory(rows: DataFrame, limit: int, known: int, depth: int) -> DataFrame:
    """The bucket of every cell of ``depth`` bits: ``cell, shard_depth, shard_bytes``.

    ``rows`` has ``bits`` and ``bytes``. A cell whose rows exceed the limit
    even at full depth has no bucket here. ``known`` bits are the same for no
    more than one bucket, so the search for each bucket's depth starts there.
    """
    cells = rows.groupBy(_prefix("bits", depth).alias("cell")).agg(F.sum("bytes").alias("bytes"))
    cells = materialize(rows.sparkSession, cells, "shard-cells")
    levels = cells.select("*", F.explode(F.sequence(F.lit(known), F.lit(depth))).alias("level"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(cell, {depth} - level)"))
    fits = levels.groupBy("level", "prefix").agg(F.sum("bytes").alias("total")).where(F.col("total") <= limit)
    return (
        levels.join(fits, ["level", "prefix"])
        .groupBy("cell")
        .agg(F.min(F.struct("level", "total")).alias("leaf"))
        .select("cell", F.col("leaf.level").alias("shard_depth"), F.col("leaf.total").alias("shard_bytes"))
    )


def _bits(key: str):
    """62 bits of hash: the key's first, then the text's, so even one key with very many rows splits."""
    return F.expr(
        f"shiftleft(xxhash64({key}, 1) & {2**31 - 1}L, 31) | (xxhash64(text, {key}) & {2**31 - 1}L)"
    )


def directories(docs: DataFrame, limit: int, key: str) -> list[tuple[int, DataFrame]]:
    """The whole directory, as tables of cells of growing depth; each row of ``docs`` is in one of them."""
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = materialize(spark, docs.select(_bits(key).alias("bits"), size.alias("bytes")), "shard-sizes")
    total = rows.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    depth = min(BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    known, found = 0, []
    while True:
        cells = materialize(spark, directory(rows, limit, known, depth), "shard-directory")
        found.append((depth, cells))
        left = rows.withColumn("cell", _prefix("bits", depth)).join(cells, "cell", "left_anti")
        if left.isEmpty():
            return found
        if depth == BITS:
            # Equal rows, or one text, above the limit: a shard of their own.
            own = left.groupBy("cell").agg(F.lit(BITS).alias("shard_depth"), F.sum("bytes").alias("shard_bytes"))
            found.append((BITS, materialize(spark, own, "shard-directory")))
            return found
        # Only rows of cells that are still too large go on, with more bits.
        rows = materialize(spark, left.select("bits", "bytes"), "shard-sizes")
        known, depth = depth + 1, min(BITS, depth + SPARE_BITS)


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id") -> DataFrame:
    """``docs`` with the columns ``shard`` and ``shard_bytes``, no shard above ``limit`` bytes of text.

    The shard is named by its hash prefix in binary, ``all`` if one holds
    everything; older columns of these names are replaced. Rows hash by
    ``key`` and then by their text. Rows equal in both stay together; they, or
    a single text above the limit, form a shard of their own that may exceed
    it. Null texts weigh nothing and null keys hash like any other value.

    The directory is stored before it is joined, so Spark knows its size and
    moves the texts for the join only when it is too large to be sent along.
    """
    bits = _bits(key)
    rows, leaves = docs.drop("shard", "shard_bytes"), []
    for i, (depth, cells) in enumerate(directories(docs, limit, key)):
        cell, leaf = f"__shard_cell_{i}", f"__shard_leaf_{i}"
        own = cells.select(F.col("cell").alias(cell), F.struct("shard_depth", "shard_bytes").alias(leaf))
        rows = rows.join(own, F.shiftright(bits, BITS - depth) == F.col(cell), "left").drop(cell)
        leaves.append(leaf)
    leaf = F.coalesce(*leaves)
    prefix = F.substring(F.lpad(F.bin(bits), BITS, "0"), F.lit(1), leaf["shard_depth"])
    return rows.select(
        *[rows[c] for c in rows.columns if c not in leaves],
        F.when(leaf["shard_depth"] == 0, F.lit("all")).otherwise(prefix).alias("shard"),
        leaf["shard_bytes"].alias("shard_bytes"),
    )


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` as one Parquet folder per shard and return the table read back."""
    assign_shards(docs, limit).repartition("shard").write.partitionBy("shard").parquet(folder)
    spark = docs.sparkSession
    return spark.read.schema(spark.read.parquet(folder).drop("shard").schema.add("shard", "string")).parquet(folder)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard that each document was written to, from the written shards."""
    written = write_shards(read_table(spark, root, "documents"), work_folder(spark, "shards"))
    return written.select("doc_id", "shard", "shard_bytes", F.octet_length("text").alias("bytes"))
