"""Allows or blocks pages by their URL: written rules first, then rules mined from labels.

FP-growth finds combinations of URL tokens that come with bad labels often
enough and surely enough. Each mined rule is filed under its rarest token, so
a URL meets only the rules that share a telling token with it. Everything is
a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.session import materialize, read_table

# (verdict, host, start of the path): a rule holds for its host and all subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Share of the labelled URLs that must show a combination, and share of those
# that must be bad.
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.7
_BAD = "label:bad"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty for null or without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def url_tokens(url: Column | str, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, path words and query keys; numbers count as one token."""
    url = F.col(url) if isinstance(url, str) else url
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))

    def named(kind: str, parts: Column) -> Column:
        filled = F.filter(parts, lambda x: x != "")
        return F.transform(filled, lambda x: F.concat(F.lit(kind), F.regexp_replace(x, r"^\d+$", "#")))

    return F.array_distinct(F.concat(
        named("host:", F.split(host, r"\.")),
        named("path:", F.split(F.lower(path), r"[/._-]+")),
        named("key:", F.transform(F.split(query, "&"), lambda x: F.split_part(x, F.lit("="), F.lit(1)))),
    ))


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, own_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(start)
        rule = F.struct(F.lit(own_host + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def mined_rules(tokens: DataFrame, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mark bad URLs: ``rule_tokens, key_token, confidence, lift``.

    ``tokens`` holds ``tokens`` and the boolean ``bad`` of each labelled URL.
    A combination stays out when a smaller part of it is as sure. Its key is
    the token fewest labelled URLs have.
    """
    baskets = tokens.where("size(tokens) > 0 and bad is not null").select(
        F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(_BAD)))).otherwise(F.col("tokens")).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == _BAD)
    rules = materialize(tokens.sparkSession, rules.select(
        F.array_sort("antecedent").alias("rule_tokens"), "confidence", "lift"
    ), "url-rules")
    # Every rule meets the rules that hold one token less by name, not by pairing all.
    parts = rules.select("rule_tokens", "confidence", F.explode("rule_tokens").alias("left_out")).select(
        "rule_tokens", "confidence", F.array_remove("rule_tokens", F.col("left_out")).alias("part")
    )
    smaller = rules.select(F.col("rule_tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    needless = parts.join(smaller, "part").where("part_confidence >= confidence").select("rule_tokens").distinct()
    rules = rules.join(needless, "rule_tokens", "left_anti")
    counts = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    keys = (
        rules.select("rule_tokens", F.explode("rule_tokens").alias("token"))
        .join(counts, "token")
        .groupBy("rule_tokens")
        .agg(F.min(F.struct("freq", "token"))["token"].alias("key_token"))
    )
    return rules.join(keys, "rule_tokens")


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES
) -> DataFrame:
    """Per page: ``page_id, host, path, rule, verdict`` and the confidence of a mined rule.

    ``pages`` needs ``page_id`` (unique) and ``url``; ``labels`` marks some
    ``page_id`` as ``bad`` or not. A written rule decides where one fits;
    otherwise a page that a mined rule matches is blocked and the rest is
    allowed, pages without a URL among them.
    """
    host, path = host_and_path("url")
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.select(
        "page_id", "host", "path", url_tokens("url", F.col("host"), F.col("path")).alias("tokens"),
        written_rule(F.col("host"), F.col("path"), rules).alias("written"),
    )
    labelled = rows.join(labels.select("page_id", "bad"), "page_id").select("tokens", "bad")
    mined = mined_rules(labelled)
    open_rows = rows.where("written is null").select("page_id", "tokens", F.explode("tokens").alias("key_token"))
    matched = (
        open_rows.join(mined, "key_token")
        .where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
        .groupBy(F.col("page_id").alias("matched_id"))
        .agg(F.max("confidence").alias("confidence"))
    )
    verdict = F.coalesce(
        F.col("written.verdict"), F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow")
    )
    return rows.join(matched, F.col("page_id") == F.col("matched_id"), "left").select(
        "page_id", "host", "path", F.col("written.rule").alias("rule"), verdict.alias("verdict"), "confidence"
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL; a page is bad when its label says low quality or toxic."""
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return judge_urls(read_table(spark, root, "pages"), labels)
