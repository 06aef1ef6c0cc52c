"""Quality rules for text documents, led by how well a public tokenizer fits them.

Text that a vocabulary was made for takes few tokens for its characters,
rarely falls back to raw bytes and spreads over many different tokens. Each
language (or script) has a band for these three measures; text outside its
band is rejected, as is text with too few words or too many repeated ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.llm.batches import text_batches
from microdata.llm.vocabularies import byte_pieces, piece_file, piece_tokens
from microdata.llm.words import covered, lines_of, slices, windows, words_of
from microdata.session import materialize, read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"


# A document may differ from its language's typical characters per token by
# so many robust deviations for its length, and by this share in any case.
DEVIATIONS = 6.0
LEEWAY = 0.03
# More raw bytes among the tokens than the language's median plus this share,
# or an entropy below this share of the most possible, is no prose.
BYTE_SHARE_LEEWAY = 0.10
MIN_ENTROPY = 0.35

_MEASURES = (
    "n_words long, word_chars long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, n_byte_tokens long, token_entropy double"
)


def _repeats(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each key, its rank among equal keys of one owner: 0 for the first, and so on, -1 if alone."""
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.lexsort((keys, owner))
    k, o = keys[order], owner[order]
    new = np.r_[True, (k[1:] != k[:-1]) | (o[1:] != o[:-1])]
    begins = np.flatnonzero(new)
    sizes = np.diff(np.r_[begins, len(k)])
    rank = np.arange(len(k)) - np.repeat(begins, sizes)
    rank[np.repeat(sizes == 1, sizes)] = -1
    out = np.empty(len(k), np.int64)
    out[order] = rank
    return out


def _entropy(tokens: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Entropy of each owner's tokens over the most that so many tokens could have; 1 below two."""
    key, counts = np.unique((owner.astype(np.int64) << 16) | tokens, return_counts=True)
    who = key >> 16
    total = np.bincount(who, counts, n)
    inner = np.bincount(who, counts * np.log(counts), n)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(total > 1, 1 - inner / total / np.log(total), 1.0)


def measure(texts: list[str | None], model_file: str) -> pd.DataFrame:
    """The measures of each text; a null text has no words."""
    words = words_of(texts)
    owner, n = words.owner(), len(texts)
    characters = np.frombuffer(words.data, np.uint8) & 0xC0 != 0x80
    before = np.r_[0, np.cumsum(characters)]
    _, line_owner, line_hashes = lines_of(words)
    hashes, whole = windows(words, REPEAT_WINDOW)
    begins = np.flatnonzero(whole)
    again = begins[_repeats(hashes[begins], owner[begins]) >= 0]
    tokens, counts = piece_tokens(texts, model_file)
    token_owner = np.repeat(np.arange(n), counts)
    return pd.DataFrame({
        "n_words": np.diff(words.bounds),
        "word_chars": np.bincount(owner, before[words.ends] - before[words.starts], n).astype(int),
        "n_dup_lines": np.bincount(line_owner[_repeats(line_hashes, line_owner) > 0], minlength=n),
        "n_repeat_words": np.bincount(owner[covered(again, REPEAT_WINDOW, len(owner))], minlength=n),
        "n_tokens": np.bincount(token_owner, minlength=n),
        "n_byte_tokens": np.bincount(token_owner[byte_pieces(model_file)[tokens]], minlength=n),
        "token_entropy": _entropy(tokens, token_owner, n),
    })


def measures(text: Column | str, model_file: str) -> Column:
    """A struct of all measures of a text column, each text taken whole."""

    def run(texts: pd.Series) -> pd.DataFrame:
        rows = texts.tolist()
        parts = [measure(rows[a:b], model_file) for a, b in slices(rows)]
        return pd.concat(parts, ignore_index=True) if parts else measure([], model_file)

    return F.pandas_udf(run, _MEASURES).asNondeterministic()(text)


def measured(docs: DataFrame, model_file: str, into: str = "quality") -> DataFrame:
    """``docs`` with the struct column ``into`` of all measures of ``text``; an older one is replaced."""
    text_batches(docs)
    symbols = F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long")
    return docs.withColumn(into, measures("text", model_file)).withColumn(
        into, F.col(into).withField("n_symbols", symbols)
    )


def language_bands(rows: DataFrame, into: str = "quality") -> DataFrame:
    """Per language, the typical characters per token, their spread and the median byte share.

    The spread is the median absolute deviation scaled by the square root of
    the token count, so that short texts get the wider band they need. All
    rows that pass the word rules take part; every statistic is mergeable.
    """
    q = F.col(into)
    sound = rows.where(~_base_failed(q)).select(
        "lang",
        (q["word_chars"] / q["n_tokens"]).alias("fertility"),
        (q["n_byte_tokens"] / q["n_tokens"]).alias("byte_share"),
        F.sqrt(q["n_tokens"]).alias("weight"),
    )
    typical = sound.groupBy("lang").agg(
        F.percentile_approx("fertility", 0.5, 10_000).alias("typical"),
        F.percentile_approx("byte_share", 0.5, 10_000).alias("typical_bytes"),
    )
    away = F.abs(F.col("fertility") - F.col("typical")) * F.col("weight")
    spread = (
        sound.alias("s")
        .join(typical.alias("t"), F.expr("s.lang <=> t.lang"))
        .groupBy("t.lang")
        .agg(
            F.first("typical").alias("typical"),
            F.first("typical_bytes").alias("typical_bytes"),
            (1.4826 * F.percentile_approx(away, 0.5, 10_000)).alias("spread"),
        )
    )
    return spread.withColumnRenamed("lang", "band_lang")


def _base_failed(q: Column) -> Column:
    return (q["n_words"] < MIN_WORDS) | (
        100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"]
    )


def judge(docs: DataFrame, model_file: str, into: str = "quality", drop_text: bool = False) -> DataFrame:
    """``docs`` with one more column ``into``: a struct of the measures and the verdict ``kept``.

    ``docs`` needs ``text``; ``lang`` names the band, null being a language
    of its own, and without that column all rows share one band. Null and
    empty texts fail the word count. Repeated rows get equal verdicts; other
    columns pass through. The measures are stored once, because the bands
    come from all rows; ``drop_text`` leaves the texts out of that table.
    """
    rows = measured(docs, model_file, into)
    own_lang = "lang" in docs.columns
    rows = rows if own_lang else rows.withColumn("lang", F.lit(None).cast("string"))
    rows = materialize(docs.sparkSession, rows.drop("text") if drop_text else rows, "quality")
    bands = language_bands(rows, into).select(
        F.col("band_lang").alias(f"{into}_lang"),
        F.struct("typical", "typical_bytes", "spread").alias(f"{into}_band"),
    )
    q, band = F.col(into), F.col(f"{into}_band")
    tokens = F.greatest(q["n_tokens"], F.lit(1))
    reach = F.greatest(LEEWAY * band["typical"], DEVIATIONS * band["spread"] / F.sqrt(tokens))
    fits = (
        (F.abs(q["word_chars"] / tokens - band["typical"]) <= reach)
        & (q["n_byte_tokens"] / tokens <= band["typical_bytes"] + BYTE_SHARE_LEEWAY)
        & (q["token_entropy"] >= MIN_ENTROPY)
    )
    judged = rows.join(bands, F.expr(f"lang <=> {into}_lang"), "left")
    judged = judged.withColumn(into, q.withField("base_failed", _base_failed(q)))
    judged = judged.withColumn(
        into, q.withField("kept", ~q["base_failed"] & F.coalesce(fits, F.lit(False)))
    ).drop(f"{into}_lang", f"{into}_band")
    return judged if own_lang else judged.drop("lang")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    q = F.col("quality")
    names = (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "n_tokens", "n_byte_tokens", "token_entropy",
    )
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    judged = judge(docs, piece_file(), drop_text=True)
    return judged.select("doc_id", *[q[name].alias(name) for name in names])
