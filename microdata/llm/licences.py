"""Licence notices in documents: a trained classifier proposes, comparison with templates confirms.

Paragraphs (lines) are scored by a logistic regression over hashed single
words and word pairs. It is fitted on notices made from the templates and on
ordinary paragraphs of the documents at hand, which teach it the class
``unknown``. A first fit without every fifth wording and paragraph sets the
temperature that makes the probabilities honest for wordings never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.llm.batches import text_batches
from microdata.llm.leaks import plain_words
from microdata.llm.licence_texts import TEMPLATES
from microdata.llm.words import Words, lines_of, slices, windows
from microdata.session import read_table

UNKNOWN = "unknown"
BUCKETS = 1 << 14
# Ordinary paragraphs the classifier is fitted on, at most, and the characters it takes of each.
SAMPLED_PARAGRAPHS = 4000
SAMPLED_CHARACTERS = 2000
_SCHEMA = (
    "doc_id long, licence string, probability double, template_overlap double, n_notices int, "
    "families array<struct<licence:string,n_notices:int,probability:double,template_overlap:double>>"
)
# Parts of the texts that the classifier is fitted on in turn.
BATCHES = 10
MIN_PROBABILITY = 0.6
# Share of a template's word pairs that a paragraph must hold, or share of its
# own pairs that must come from one template, as in the lines of a wrapped notice.
MIN_OVERLAP = 0.5
# Pairs a paragraph needs for the latter.
MIN_LINE_PAIRS = 4


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and of the pair it begins (or the word again at a text's end)."""
    pairs, whole = windows(words, 2)
    single = words.hashes % np.uint64(BUCKETS)
    return single.astype(np.int64), np.where(whole, pairs % np.uint64(BUCKETS), single).astype(np.int64)


def _scores(weights: np.ndarray, one: np.ndarray, two: np.ndarray, begins: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.r_[begins, len(one)])
    return np.add.reduceat(weights[one] + weights[two], begins) / np.sqrt(sizes)[:, None]


def _chances(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


class Templates:
    """The word pairs of each template, and those that only one family has."""

    def __init__(self):
        self.pairs = [
            [np.unique(windows(plain_words([text]), 2)[0][:-1]) for text in texts] for texts in TEMPLATES.values()
        ]
        families = [np.unique(np.concatenate(own)) for own in self.pairs]
        every, count = np.unique(np.concatenate(families), return_counts=True)
        self.own = [np.intersect1d(family, every[count == 1]) for family in families]

    def overlap(self, pairs: np.ndarray, family: int) -> float:
        """The largest share that a paragraph's pairs have in common with a template of the family.

        It is 0 without a pair that tells this family from the others.
        """
        if not np.isin(pairs, self.own[family]).any():
            return 0.0
        best = 0.0
        for template in self.pairs[family]:
            best = max(best, np.isin(template, pairs).mean())
            if len(pairs) >= MIN_LINE_PAIRS:
                best = max(best, np.isin(pairs, template).mean())
        return float(best)


@dataclass(frozen=True)
class Classifier:
    """Weights per bucket and class, and the templates that confirm."""

    classes: tuple[str, ...]
    weights: np.ndarray
    temperature: float
    templates: Templates

    def notices(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, float]]:
        """Text, class, probability and template overlap of every confirmed notice."""
        words = plain_words(texts)
        if not len(words.hashes):
            return
        begins, owner, _ = lines_of(words)
        one, two = _features(words)
        chances = _chances(_scores(self.weights, one, two, begins) / self.temperature)
        best = chances.argmax(1)
        known = self.classes.index(UNKNOWN)
        pairs = windows(words, 2)[0]
        ends = np.r_[begins[1:], len(one)]
        for i in np.flatnonzero((best != known) & (chances.max(1) >= MIN_PROBABILITY)):
            overlap = self.templates.overlap(pairs[begins[i] : ends[i] - 1], best[i])
            if overlap >= MIN_OVERLAP:
                yield int(owner[i]), int(best[i]), float(chances[i, best[i]]), overlap


def _weights(one: np.ndarray, two: np.ndarray, sizes: np.ndarray, y: np.ndarray, n: int, rounds: int) -> np.ndarray:
    """Weights per bucket for ``n`` classes that all count alike. The rounds take turns over ``BATCHES`` of the texts."""
    balance = (1 / np.bincount(y, minlength=n).clip(1))[y] / np.sqrt(sizes)
    batches = []
    for k in range(min(BATCHES, len(y))):
        rows = np.arange(len(y)) % BATCHES == k
        inside, own = np.repeat(rows, sizes), sizes[rows]
        batches.append((one[inside], two[inside], own, y[rows], balance[rows]))
    weights, squares = np.zeros((BUCKETS, n)), np.full((BUCKETS, n), 1e-8)
    for k in range(rounds):
        one, two, own, labels, share = batches[k % len(batches)]
        wrong = _chances(_scores(weights, one, two, np.cumsum(own) - own))
        wrong[np.arange(len(labels)), labels] -= 1
        wrong *= share[:, None]
        slope = 1e-5 / len(batches) * weights
        for c in range(n):
            each = np.repeat(wrong[:, c], own)
            slope[:, c] += np.bincount(one, each, BUCKETS) + np.bincount(two, each, BUCKETS)
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
    return weights


def _made_notices(rng: np.random.Generator, filler: list[str]) -> Iterator[tuple[str, int, int]]:
    """Notices with the number of their family and wording: whole or cut as in wrapped lines, words lost or added."""
    wording = 0
    for c, texts in enumerate(TEMPLATES.values()):
        for text in texts:
            words = text.split()
            for _ in range(40):
                size = len(words) if rng.random() < 0.3 else min(len(words), int(rng.integers(6, 16)))
                first = rng.integers(0, len(words) - size + 1)
                own = [w for w in words[first : first + size] if rng.random() > 0.1]
                extra = [filler[i] for i in rng.integers(0, len(filler), rng.integers(0, 4))]
                yield " ".join([*extra, *own] if rng.random() < 0.5 else [*own, *extra]), c, wording
            wording += 1


def fit(paragraphs: list[str], seed: int = 3, rounds: int = 300) -> Classifier:
    """Fit on notices made from the templates and on ``paragraphs``, which are of no licence.

    Paragraphs that speak of licences or permission or match a template are
    left out of the latter, and made notices that lost what tells their family
    out of the former.
    """
    rng = np.random.default_rng(seed)
    classes, templates = (*TEMPLATES, UNKNOWN), Templates()
    unknown = len(classes) - 1
    plain = [p for p in paragraphs if p and p.split() and "licen" not in p.lower() and "permission" not in p.lower()]
    made = list(_made_notices(rng, " ".join(plain).split() or ["text"]))
    texts = [*(p.replace("\n", " ") for p in plain), *(text for text, _, _ in made)]
    y = np.array([unknown] * len(plain) + [c for _, c, _ in made])
    group = np.array([*range(len(plain)), *(wording for _, _, wording in made)])
    words = plain_words(texts)
    pairs, owner = windows(words, 2)[0], words.owner()
    sizes = np.diff(words.bounds)
    keep = sizes > 0
    for c in range(unknown):
        telling = np.zeros(len(y), bool)
        telling[owner[:-1][np.isin(pairs[:-1], templates.own[c]) & (owner[1:] == owner[:-1])]] = True
        keep &= telling | (y != c)
        for i in np.flatnonzero(telling & (y == unknown)):
            own = pairs[words.bounds[i] : words.bounds[i + 1] - 1]
            keep[i] &= templates.overlap(own, c) < MIN_OVERLAP
    one, two = _features(words)

    def part(rows: np.ndarray) -> tuple[np.ndarray, ...]:
        inside = np.repeat(rows, sizes)
        return one[inside], two[inside], sizes[rows], y[rows]

    held = part(keep & (group % 5 == 0))
    first = _weights(*part(keep & (group % 5 != 0)), len(classes), rounds)
    scores = _scores(first, *held[:2], np.cumsum(held[2]) - held[2])

    def loss(temperature: float) -> float:
        return -np.log(_chances(scores / temperature)[np.arange(len(scores)), held[3]] + 1e-12).mean()

    temperature = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss)
    return Classifier(classes, _weights(*part(keep), len(classes), rounds), temperature, templates)


def _families(found: list[tuple[str, float, float]]) -> list[dict]:
    """Every family among a text's notices with their number and the surest one's figures, surest first."""
    best: dict[str, tuple[float, float]] = {}
    for family, chance, overlap in found:
        best[family] = max(best.get(family, (0.0, 0.0)), (chance, overlap))
    return [
        {"licence": family, "n_notices": sum(f[0] == family for f in found), "probability": chance,
         "template_overlap": overlap}
        for family, (chance, overlap) in sorted(best.items(), key=lambda item: (-item[1][0], -item[1][1], item[0]))
    ]


def _scan(model: Classifier):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, ids = frame["text"].tolist(), frame["doc_id"].values
            for first, last in slices(texts):
                found: list[list] = [[] for _ in range(first, last)]
                for i, c, chance, overlap in model.notices(texts[first:last]):
                    found[i].append((model.classes[c], chance, overlap))
                families = [_families(own) for own in found]
                surest = [own[0] if own else {} for own in families]
                yield pd.DataFrame({
                    "doc_id": ids[first:last],
                    **{c: [f.get(c) for f in surest] for c in ("licence", "probability", "template_overlap")},
                    "n_notices": [len(own) for own in found], "families": families,
                })

    return run


def licences(docs: DataFrame) -> DataFrame:
    """Every licence family of which a document holds a notice, and the surest of them.

    ``docs`` needs ``doc_id`` and ``text``. ``families`` lists each family
    with its number of lines, surest first; ``licence`` is the first of them,
    null where there is none, and ``n_notices`` counts the lines of all. A
    line counts for one family. The unknown class is learnt from the first
    paragraphs, cut at ``SAMPLED_CHARACTERS``, of up to ``SAMPLED_PARAGRAPHS``
    documents that a hash of ``doc_id`` picks from the whole table; every
    paragraph of every document is scored. Null and empty texts have no notice.
    """
    rows = text_batches(docs.select("doc_id", "text"))
    first = F.substring(F.split_part("text", F.lit("\n"), F.lit(1)), 1, SAMPLED_CHARACTERS)
    # A few times as many documents as are needed, so that few reach the driver whatever the table's size.
    one_in = max(1, docs.count() // (4 * SAMPLED_PARAGRAPHS))
    place = F.xxhash64("doc_id", F.lit("sample"))
    sample = rows.where(F.pmod(place, F.lit(one_in)) == 0).select(first.alias("p"), place.alias("place")).where("p != ''")
    paragraphs = [r.p for r in sample.orderBy("place", "p").limit(SAMPLED_PARAGRAPHS).collect()]
    return rows.mapInPandas(_scan(fit(paragraphs)), _SCHEMA)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document."""
    return licences(read_table(spark, root, "documents"))
