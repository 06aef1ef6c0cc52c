"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct shingles of five words. Each register
keeps the smallest of exponentially distributed values over the set, rounded
down to a power of a base just above one; equal registers are as likely as
the sets are similar, and registers of parts merge by taking the larger.
Documents that agree in a band of registers are candidates. The likelihood of
all their registers together, given both set sizes, estimates their
similarity and drops clear strangers; the full sets confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.llm.batches import text_batches
from microdata.llm.components import components
from microdata.llm.words import LOWER, mix, slices, windows, words_of
from microdata.session import materialize, read_table, scratch_folder

SHINGLE = 5
BAND_SIZE = 5
# At a similarity of 0.85 a pair shares no band once in a million times.
BANDS = 24
BASE = 1.001
# Pairs whose likeliest similarity lies this far below the threshold are
# dropped unseen: over four standard errors of an estimate from 120 registers.
ESTIMATE_MARGIN = 0.15
# Rows of a bucket that one task compares with as many others, and the shingles they may hold.
BLOCK = 4096
BLOCK_SHINGLES = 4_000_000

_REGISTERS = BAND_SIZE * BANDS
_SEEDS = np.random.RandomState(5).randint(1, 2**32, (2, _REGISTERS), np.uint64).astype(np.uint32)


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and their number per text.

    A to Z count as lower case. A text with fewer than five words has one
    shingle, all its words; a text without words has none.
    """
    words = words_of(texts, LOWER)
    hashes, whole = windows(words, SHINGLE)
    owner, n = words.owner(), np.diff(words.bounds)
    keys, owners = hashes[whole], owner[whole]
    for size in range(1, SHINGLE):
        short = words.bounds[:-1][n == size]
        if len(short):
            keys = np.r_[keys, windows(words, size)[0][short]]
            owners = np.r_[owners, owner[short]]
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])][: len(keys)]
    return keys[new], np.bincount(owners[new], minlength=len(texts))


def registers(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of registers for each non-empty set."""
    begins = (np.cumsum(counts) - counts)[counts > 0]
    lows = np.empty((len(begins), _REGISTERS), np.uint32)
    short = (keys >> np.uint64(32)).astype(np.uint32)
    for i in range(_REGISTERS if len(begins) else 0):
        lows[:, i] = np.minimum.reduceat((short ^ _SEEDS[0, i]) * (_SEEDS[1, i] | np.uint32(1)), begins)
    smallest = -np.log1p(-(lows + 0.5) / 2.0**32)
    return np.clip(4000 - np.floor(np.log(smallest) / np.log(BASE)), 0, 65535).astype("<u2")


def likeliest_similarity(a: np.ndarray, b: np.ndarray, na: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """Jaccard similarity that makes the comparison of two rows of registers likeliest."""
    same = (a == b).sum(1)[:, None]
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (na / (na + nb))[:, None]
    j = np.linspace(0.005, 0.995, 100)[None]
    j = np.minimum(j, np.minimum(share, 1 - share) / np.maximum(share, 1 - share) - 1e-9)
    fit = same * np.log(np.maximum(j, 1e-9))
    fit += more * np.log(np.maximum(share - (1 - share) * j, 1e-9))
    fit += less * np.log(np.maximum(1 - share - share * j, 1e-9))
    return np.take_along_axis(j, fit.argmax(1)[:, None], 1)[:, 0]


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = frame["text"].tolist()
        for first, last in slices(texts):
            keys, counts = shingle_sets(texts[first:last])
            has = counts > 0
            begins = (np.cumsum(counts) - counts)[has]
            names = np.zeros((2, last - first), np.uint64)
            if has.any():
                names[0, has] = np.add.reduceat(mix(keys), begins)
                names[1, has] = np.bitwise_xor.reduceat(mix(keys + np.uint64(1)), begins)
            rows = np.full(last - first, None, object)
            rows[has] = [r.tobytes() for r in registers(keys, counts)]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].values[first:last], "n_shingles": counts,
                "set_a": names[0].view(np.int64), "set_b": names[1].view(np.int64), "registers": rows,
            })


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = frame["text"].tolist()
        for first, last in slices(texts):
            keys, counts = shingle_sets(texts[first:last])
            parts = np.split(keys, np.cumsum(counts)[:-1])
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].values[first:last], "shingles": [p.tobytes() for p in parts],
            })


def _confirm(percent: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for a, b in zip(frame["set_a"], frame["set_b"]):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = np.concatenate((a, b))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield frame.loc[np.array(keep, bool), ["a", "b"]]

    return run


def _likely(least: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                a, b = (np.frombuffer(b"".join(frame[c]), "<u2").reshape(len(frame), -1) for c in ("ra", "rb"))
                like = likeliest_similarity(a, b, frame["na"].values, frame["nb"].values)
                yield frame.loc[like >= least, ["a", "b"]]

    return run


def _likely_across(least: float):
    """Rows of two blocks that have a likely partner in another component.

    A pair counts in the first band that its registers share and no other.
    """

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        regs = np.frombuffer(b"".join(frame["registers"]), "<u2").reshape(len(frame), -1)
        comp, side, band = frame["component"].values, frame["side"].values, frame["band"].values
        right = np.flatnonzero(side != 0)
        likely = np.zeros(len(frame), bool)
        for i in np.flatnonzero(side != 1):
            other = right[(comp[right] != comp[i]) & ((side[i] == 0) | (right > i))]
            same = regs[other] == regs[i]
            near = np.flatnonzero(same.mean(1) >= least - 0.05)
            shared = same[near].reshape(len(near), BANDS, BAND_SIZE).all(2)
            near = near[shared.any(1) & (shared.argmax(1) == band[i])]
            likely[other[near]] = True
            likely[i] |= len(near) > 0
        return frame.loc[likely, ["bucket", "i", "j", "side", "doc_id", "component"]]

    return run


def _links_across(percent: float):
    """Links between the components of two blocks, told from full sets: no more than join them all."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        begins = ends - sizes
        _, keys = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.zeros(len(keys), bool)
        ids, comp, side = frame["doc_id"].values, frame["component"].values.copy(), frame["side"].values
        out = []
        for i in np.flatnonzero(side != 1):
            other = (side != 0) & (comp != comp[i])
            if not other.any():
                continue
            own[keys[begins[i] : ends[i]]] = True
            shared = np.add.reduceat(own[keys], begins, dtype=np.int64)
            own[keys[begins[i] : ends[i]]] = False
            linked = np.flatnonzero(other & (100 * shared >= percent * (sizes + sizes[i] - shared)))
            joined, first = np.unique(comp[linked], return_index=True)
            out += [(ids[i], b) for b in ids[linked[first]]]
            comp[np.isin(comp, joined)] = comp[i]
        return pd.DataFrame(np.array(out, np.int64).reshape(-1, 2), columns=["a", "b"])

    return run


def _with_both(pairs: DataFrame, rows: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Each pair with columns of ``rows`` for its first and its second document."""
    for k, side in enumerate("ab"):
        own = rows.select(F.col("doc_id").alias(side), *[F.col(c).alias(n[k]) for c, n in columns.items()])
        pairs = pairs.join(own, side)
    return pairs


def near_copies(docs: DataFrame, percent: float = 85) -> DataFrame:
    """The group of near copies of every document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when 100 times the shingles they share is at
    least ``percent`` times all their shingles; a group is everything that
    links reach, named by its smallest ``doc_id``. ``docs`` needs ``doc_id``
    (an integer, unique and not null) and ``text``; other columns are not
    read. Documents without words, null texts included, stand alone. Equal
    sets form one class and only its first member is compared further.
    """
    with scratch_folder(docs.sparkSession, "near-copies") as folder:
        return materialize(docs.sparkSession, _groups(docs, percent, folder), "near-copy-groups")


def _groups(docs: DataFrame, percent: float, folder: str) -> DataFrame:
    """The groups, with all tables on the way stored in ``folder``."""
    spark = docs.sparkSession
    rows = text_batches(docs.select("doc_id", "text"))
    least = percent / 100 - ESTIMATE_MARGIN
    sketches = materialize(spark, rows.mapInPandas(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, registers binary"
    ), "sketches", folder)
    same = ["set_a", "set_b", "n_shingles"]
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    members = materialize(
        spark,
        filled.select("doc_id", *same).join(classes, same).select("doc_id", "first_id"),
        "classes", folder,
    )
    firsts = filled.join(members.where("doc_id = first_id").select("doc_id"), "doc_id")
    width = 2 * BAND_SIZE
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    banded = firsts.select("doc_id", "n_shingles", "registers", band.alias("band")).select(
        "doc_id",
        "n_shingles",
        "band",
        F.xxhash64("band", F.expr(f"substring(registers, 1 + {width} * band, {width})")).alias("bucket"),
    )
    # Three members that most buckets of one group agree on lead each bucket.
    leaders = banded.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.array(F.min("doc_id"), *[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))) for k in (1, 2)]).alias("leaders"),
    ).where("n > 1")
    shared = materialize(spark, banded.drop("n_shingles").join(leaders, "bucket"), "buckets", folder)
    sizes = {"registers": ("ra", "rb"), "n_shingles": ("na", "nb")}
    stars = shared.select(F.explode("leaders").alias("a"), F.col("doc_id").alias("b")).where("a != b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    stars = _with_both(stars, firsts, sizes).mapInPandas(_likely(least), "a long, b long")
    needed = shared.select("doc_id").distinct()
    sets = materialize(
        spark, rows.join(needed, "doc_id").mapInPandas(_sets, "doc_id long, shingles binary"), "sets", folder
    )

    full = _with_both(stars, sets, {"shingles": ("set_a", "set_b")})
    links = materialize(spark, full.mapInPandas(_confirm(percent), "a long, b long"), "links", folder)
    found = components(links, folder)
    # Members that no leader reached meet the other components of their buckets.
    labelled = shared.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "bucket", "band", "blocks", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    split = labelled.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low != high").select("bucket")
    rest = labelled.join(split, "bucket").join(firsts.select("doc_id", "registers"), "doc_id")
    across = materialize(spark, _joining_links(rest, sets, percent), "links", folder)
    found = components(links.union(across), folder)
    return (
        sketches.select("doc_id", "n_shingles")
        .join(members, "doc_id", "left")
        .join(found, F.col("first_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def _joining_links(rest: DataFrame, sets: DataFrame, percent: float) -> DataFrame:
    """Links that join the components which meet in a bucket, compared block by block.

    A bucket of up to ``BLOCK`` rows is one block. A larger one, or one of very
    long texts, is dealt into several, and each two of them meet in a task of
    their own, so memory stays bounded and no pair of a bucket is left out.
    Registers tell which rows need their full sets; pairs never leave their
    task, only links that join components do, fewer than the rows compared.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    meeting = F.transform(others, lambda k: F.struct(
        F.least(own, k).alias("i"), F.greatest(own, k).alias("j"),
        F.when(k == own, F.lit(2)).when(own < k, F.lit(0)).otherwise(F.lit(1)).alias("side"),
    ))
    dealt = rest.select("bucket", "band", "doc_id", "component", "registers", F.explode(meeting).alias("m"))
    dealt = dealt.select("bucket", "m.i", "m.j", "m.side", "band", "doc_id", "component", "registers")
    likely = dealt.groupBy("bucket", "i", "j").applyInPandas(
        _likely_across(percent / 100 - ESTIMATE_MARGIN),
        "bucket long, i int, j int, side int, doc_id long, component long",
    )
    return likely.join(sets, "doc_id").groupBy("bucket", "i", "j").applyInPandas(_links_across(percent), "a long, b long")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of every document and whether the document is the one to keep."""
    kept: Column = F.col("doc_id") == F.col("component_id")
    return near_copies(read_table(spark, root, "documents")).withColumn("kept", kept)
