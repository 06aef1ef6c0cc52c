"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

The limits below which an anchor's positives take their negatives cut the
scores into disjoint slots. Wherever an anchor meets a block of rows, only the
best few rows of each slot are kept, and so again when blocks are combined.
The slots of an anchor, highest first, then form one falling list: the
negatives of a positive are the first rows from its own slot on, so windows
that overlap share their slots and no row is searched for twice.

Anchors meet all rows block by block. A block of either has a bounded number
of rows, dealt by a hash of the id, so a common label or vector fills no task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from microdata.session import materialize

# Rows and anchors that meet in one task, and scores held at once there.
BLOCK_ROWS = 100_000
TILE_SCORES = 1 << 21
# Squared length from which a vector takes no part: a hundredfold score has to fit 64 bits.
MAX_SQUARE = 2**56

_FOUND = "anchor_id long, slot int, score long, vec_id long"


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    sizes = vectors.str.len().to_numpy()
    out = np.zeros((len(sizes), sizes.max()), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate(vectors.to_list())
    return out


def _exact(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which inner products of the rows of both are exact."""
    longest = [np.sqrt((m.astype(np.float64) ** 2).sum(1).max(initial=0)) for m in (a, b)]
    bound = longest[0] * longest[1] * 1.001
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


def _best(anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` rows of each anchor and slot: higher scores, then smaller ids."""
    order = np.lexsort((ids, -score, slot, anchor))
    group = np.stack((anchor[order], slot[order]))
    new = np.r_[True, (group[:, 1:] != group[:, :-1]).any(0)][: len(order)]
    begins = np.flatnonzero(new)
    return order[np.arange(len(order)) - begins[np.cumsum(new) - 1] < k]


def _search(k: int, low: int, high: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Compares a block of anchors with a block of rows.

    Anchors with ``limits``, the scores of their positives from the highest
    on, look for rows of other labels and keep ``k`` per slot. Anchors without
    look for ``k`` rows of their own label.
    """

    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if anchors.empty or rows.empty:
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("anchor_id", "slot", "score", "vec_id")})
        a, b = _matrix(anchors["vector"]), _matrix(rows["vector"])
        width = max(a.shape[1], b.shape[1])
        a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
        kind = _exact(a, b)
        a, b = a.astype(kind), b.astype(kind).T
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        names, own = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        step, found = max(1, TILE_SCORES // len(ids)), []
        for i in range(0, len(a), step):
            part = slice(i, i + step)
            scores = a[part] @ b
            same = own[part, None] == labels
            if "limits" in anchors:
                limits = anchors["limits"].iloc[part]
                count = limits.str.len().to_numpy()
                values = np.concatenate(limits.to_list())
                begins = np.cumsum(count) - count
                tops = np.full((len(count), count.max()), np.iinfo(np.int64).min)
                tops[np.arange(tops.shape[1]) < count[:, None]] = high * values // 100
                least = np.minimum.reduceat(-(-low * values // 100), begins)
                x, y = np.nonzero(~same & (scores <= tops[:, :1]) & (scores >= least[:, None]))
                score = scores[x, y].astype(np.int64)
                slot = (score[:, None] <= tops[x]).sum(1) - 1
            else:
                allowed = same & (names[part, None] != ids)
                open_scores = np.where(allowed, scores, np.iinfo(np.int64).min if kind is np.int64 else -np.inf)
                if k < len(ids):
                    allowed &= open_scores >= np.partition(open_scores, -k, axis=1)[:, -k, None]
                x, y = np.nonzero(allowed)
                score, slot = scores[x, y].astype(np.int64), np.zeros(len(x), np.int64)
            keep = _best(x, slot, score, ids[y], k)
            found.append(np.stack((names[part][x[keep]], slot[keep], score[keep], ids[y[keep]])))
        return pd.DataFrame(np.concatenate(found, 1).T, columns=["anchor_id", "slot", "score", "vec_id"])

    return run


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], search: Callable, k: int) -> DataFrame:
    """Every anchor against every row in blocks; the first ``k`` rows of each anchor and slot."""
    across, down = (
        -(-sizes[0] // BLOCK_ROWS) or 1,
        max(-(-sizes[1] // BLOCK_ROWS), 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )

    def blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = anchors.select("*", own(across).alias("i"), blocks(down).alias("j")).groupBy("i", "j")
    right = rows.select("*", blocks(across).alias("i"), own(down).alias("j")).groupBy("i", "j")
    found = left.cogroup(right).applyInPandas(search, _FOUND)
    place = F.row_number().over(W.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Rows of other labels that score between ``low`` and ``high`` percent of an anchor's positives.

    ``vectors`` has ``vec_id`` (long), ``label`` (integer) and ``vector`` (an
    array of integers); other columns are read by the condition ``anchor``
    alone, which picks the anchors. A score is the inner product with the
    anchor. Higher scores come first, and of equal ones the smaller ``vec_id``.
    An anchor's positives are its first ``positives`` other rows of its label.
    Each gets the first ``negatives`` rows of other labels with ``low *
    positive_score <= 100 * negative_score <= high * positive_score``.

    Rows with a null id, label, vector or component take no part, nor do
    vectors whose squared length reaches ``MAX_SQUARE``. Of rows that share an
    id the one with the smallest label and vector counts. A shorter vector
    counts as filled up with zeros. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``, with no row for a positive
    without negatives.
    """
    spark = vectors.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (square < MAX_SQUARE)
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<int>").alias("vector"), anchor.alias("anchor"))
    distinct = vectors.where(whole).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
    rows = materialize(spark, distinct.select("vec_id", "row.*"), "vectors")
    # Renaming gives the anchors columns of their own, so that they can meet the rows.
    anchors = rows.where("anchor").drop("anchor").toDF("vec_id", "label", "vector")
    rows = rows.drop("anchor")
    sizes = anchors.count(), rows.count()
    nearest = materialize(spark, _meet(anchors, rows, sizes, _search(positives, low, high), positives), "positives")
    ranked = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("limits"))
    asking = anchors.join(ranked, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    slots = _meet(asking, rows, sizes, _search(negatives, low, high), negatives)
    falling = slots.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))).alias("falling")
    )
    # One falling list serves all positives: each takes the first rows from its slot on.
    window = F.filter("falling", lambda n: (-n["order"] * 100 <= F.col("score") * high) & (-n["order"] * 100 >= F.col("score") * low))
    return (
        nearest.join(falling, "anchor_id")
        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                F.posexplode(F.slice(window, 1, negatives)).alias("at", "negative"))
        .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
                "positive_score", (-F.col("negative.order")).alias("negative_score"))
    )

