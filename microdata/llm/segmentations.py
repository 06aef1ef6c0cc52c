"""Distinct random segmentations of texts into the pieces of a sentencepiece vocabulary.

All ways to cut a text into pieces form a lattice; a piece weighs less the
later the vocabulary learnt it. No piece reaches across most borders of white
space, so the text falls apart there into words, and each distinct word needs
its lattice once. White space belongs to the words, and every segmentation
decodes to the exact text. A text's segmentations are drawn without
replacement by the Gumbel top-k method: the first follows the lattice's
probabilities and carries the largest of all perturbed scores; each place on
its way where another piece could follow bounds a set of unseen
segmentations, whose best perturbed score is drawn below the path's own. The
search always continues with the best such place, so results come out in
order and nothing is drawn twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.llm.batches import text_batches
from microdata.llm.vocabularies import piece_file, piece_model
from microdata.llm.words import SPACE, Words, running_sums, span_hashes, slices
from microdata.session import read_table

SAMPLES = 2
BYTE_SCORE = -12.0
_SLOTS = 20


class Pieces:
    """The pieces of a vocabulary and the beginnings of longer ones, by the hash of their bytes.

    A beginning that is no piece itself has the id -1.
    """

    def __init__(self, path: str):
        model = piece_model(path)
        known: dict[bytes, tuple[int, float]] = {}
        self.bytes = np.zeros(256, np.int32)
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                self.bytes[int(model.id_to_piece(i)[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                name = model.id_to_piece(i).replace("▁", " ").encode()
                known[name] = i, -np.log(2 - model.get_score(i))
        # Whether white space begins or ends between two bytes, or within it, where no piece goes on.
        self.borders = SPACE[:, None] | SPACE
        for name in list(known):
            codes = np.frombuffer(name, np.uint8)
            self.borders[codes[:-1], codes[1:]] = False
            for size in range(1, len(name)):
                known.setdefault(name[:size], (-1, -np.inf))
        sizes = np.array([len(n) for n in known])
        ends = np.cumsum(sizes)
        ids, scores = zip(*known.values())
        self.ids, self.scores = np.array(ids, np.int32), np.array(scores)
        self.hashes = span_hashes(np.frombuffer(b"".join(known), np.uint8), ends - sizes, ends)
        # Three tables of slots; a piece whose slot is taken moves to the next table.
        self.tables = np.full((3, 1 << _SLOTS), -1, np.int32)
        left = np.arange(len(ids))
        for table, shift in zip(self.tables, (0, 20, 40)):
            slot = self._slot(self.hashes[left], shift)
            _, first = np.unique(slot, return_index=True)
            table[slot[first]] = left[first]
            left = np.delete(left, first)
        if len(left):
            raise ValueError("too many pieces for the slots")

    @staticmethod
    def _slot(hashes: np.ndarray, shift: int) -> np.ndarray:
        return ((hashes >> np.uint64(shift)) & np.uint64((1 << _SLOTS) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of the piece or beginning with each hash, or -1."""
        out = self.tables[0][self._slot(hashes, 0)]
        for table, shift in zip(self.tables[1:], (20, 40)):
            moved = np.flatnonzero((out >= 0) & (self.hashes[out] != hashes))
            out[moved] = table[self._slot(hashes[moved], shift)]
        out[self.hashes[out] != hashes] = -1
        return out


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def _likeliest_first(source: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Order of the pieces that puts those of one place by falling chance; ``source`` is sorted.

    A place has few pieces, so swapping neighbours takes fewer steps than sorting them all.
    """
    order, logs, odd = np.arange(len(source)), logs.copy(), 0
    together = source[1:] == source[:-1]
    while len(wrong := np.flatnonzero(together & (logs[1:] > logs[:-1]))):
        wrong = wrong[wrong % 2 == odd]
        for values in (order, logs):
            values[wrong], values[wrong + 1] = values[wrong + 1], values[wrong]
        odd = 1 - odd
    return order


class Lattice:
    """Every way to cut some words into pieces, with the chance of each piece at each place."""

    def __init__(self, words: list[bytes], pieces: Pieces):
        codes = np.frombuffer(b"\n".join([*words, b""]), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        stops = np.cumsum(sizes) - 1
        self.starts = stops - sizes + 1
        left = np.repeat(stops, sizes) - np.arange(len(codes))
        total = running_sums(codes)
        found = []
        alone = codes < 0x80
        begins, size = np.flatnonzero(left), 0
        while len(begins):
            size += 1
            at = pieces.find(span_hashes(codes, begins, begins + size, total))
            begins, at = begins[at >= 0], at[at >= 0]
            own = pieces.ids[at] >= 0
            source, at = begins[own], at[own]
            found.append((source, size, pieces.ids[at], pieces.scores[at]))
            if size <= 4:
                whole = source[(codes[source] >= 0xC0) & ((codes[source + size] & 0xC0) != 0x80)]
                for k in range(size):
                    alone[whole + k] = True
            begins = begins[left[begins] > size]
        ascii_found = np.zeros(len(codes), bool)
        ascii_found[found[0][0]] = True
        raw = np.flatnonzero((left > 0) & (~alone | ((codes < 0x80) & ~ascii_found)))
        found.append((raw, 1, pieces.bytes[codes[raw]], BYTE_SCORE))
        # The pieces that begin at one place stand together, the shorter first.
        ways = np.zeros(len(codes), np.int64)
        for source, *_ in found:
            ways[source] += 1
        first = np.cumsum(ways) - ways
        source = np.repeat(np.arange(len(codes)), ways)
        target, ids, scores = np.empty_like(source), np.empty(len(source), np.int32), np.empty(len(source))
        free = first.copy()
        for begins, size, own, score in found:
            at = free[begins]
            target[at], ids[at], scores[at] = begins + size, own, score
            free[begins] += 1
        # Total weight of what follows each place, from the ends of the words back.
        after = np.full(len(codes), -np.inf)
        after[stops] = 0.0
        places = np.flatnonzero(ways)
        small = left[places].astype(np.uint16) if left.max() < 1 << 16 else left[places]
        places = places[np.argsort(small, kind="stable")]
        n = ways[places]
        upto = np.cumsum(n)
        order = np.repeat(first[places] - upto + n, n) + np.arange(len(source))
        t, w = target[order], scores[order]
        steps = np.flatnonzero(np.diff(left[places], prepend=-1, append=-1))
        for i, j in zip(steps[:-1].tolist(), steps[1:].tolist()):
            a, b = upto[i] - n[i], upto[j - 1]
            total = w[a:b] + after[t[a:b]]
            begins = upto[i:j] - n[i:j] - a
            top = np.maximum.reduceat(total, begins)
            safe = np.where(np.isfinite(top), top, 0.0)
            with np.errstate(divide="ignore"):
                after[places[i:j]] = safe + np.log(np.add.reduceat(np.exp(total - np.repeat(safe, n[i:j])), begins))
        useful = np.isfinite(after[source]) & np.isfinite(after[target])
        source, target, ids, scores = source[useful], target[useful], ids[useful], scores[useful]
        logs = np.minimum(scores + after[target] - after[source], 0.0)
        order = _likeliest_first(source, logs)
        self.logs, self.targets, self.ids = logs[order], target[order], ids[order]
        self.first = np.r_[0, np.cumsum(np.bincount(source, minlength=len(codes)))]
        self.chances = np.exp(self.logs)
        total = np.r_[0.0, np.cumsum(self.chances)]
        # Chance of a piece or one before it at its place, the likeliest first.
        self.filled = total[1:] - total[self.first[source]]
        self.filled[self.first[1:][np.diff(self.first) > 0] - 1] = 1.0
        self.stop = np.zeros(len(codes), bool)
        self.stop[stops] = True

    def walk(self, places: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Random pieces from each place to the end of its word, in order, and whose they are."""
        who, owners, taken = np.arange(len(places)), [], []
        while len(places):
            piece, draw = self.first[places], rng.random(len(places))
            later = np.flatnonzero(self.filled[piece] <= draw)
            while len(later):
                piece[later] += 1
                later = later[self.filled[piece[later]] <= draw[later]]
            owners.append(who)
            taken.append(piece)
            places = self.targets[piece]
            going = ~self.stop[places]
            places, who = places[going], who[going]
        if not taken:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(taken)[order], owner[order]


def _below(place: np.ndarray, bound: float, rng: np.random.Generator, most: int) -> np.ndarray:
    """Gumbel values around each place, none above the bound; all but the ``most`` largest are left out."""
    every = place + rng.gumbel(size=len(place))
    # The bound keeps the order of the values.
    top = np.sort(np.argpartition(every, -most)[-most:]) if most < len(every) else np.arange(len(every))
    best, free, place = np.full(len(every), -np.inf), every[top], place[top]
    with np.errstate(invalid="ignore"):
        gap = bound - free + np.log1p(-np.exp(np.minimum(free - bound, -1e-12)))
        out = bound - np.maximum(gap, 0) - np.log1p(np.exp(-np.abs(gap)))
    best[top] = np.where(np.isfinite(place), out, -np.inf)
    return best


class _Path:
    """One segmentation and, for each of its pieces, the best unseen one that leaves there."""

    def __init__(self, lattice, pieces, words, score, rng, count, branch=0, excluded=()):
        self.pieces, self.words, self.branch, self.excluded = pieces, words, branch, excluded
        logs = lattice.logs[pieces]
        self.log = float(logs.sum())
        others = 1 - lattice.chances[pieces]
        if excluded:
            others[branch] -= lattice.chances[list(excluded)].sum()
        with np.errstate(divide="ignore", invalid="ignore"):
            mass = np.where(others > 1e-12, np.cumsum(logs) - logs + np.log(others), -np.inf)
        mass[:branch] = -np.inf
        # A path is left at fewer places than there are segmentations to draw.
        self.best = _below(mass, score, rng, count)


def segmentations(
    lattice: Lattice, words: np.ndarray, seed: int, count: int
) -> list[tuple[np.ndarray, float, float]]:
    """Up to ``count`` distinct segmentations: piece ids, log probability, inclusion probability.

    ``words`` numbers the text's words in the lattice. Fewer come out when
    there are no more. The last value is the chance that the segmentation is
    among those drawn, given the best score left out.
    """
    if not len(words):
        return [(np.zeros(0, np.int32), 0.0, 1.0)]
    rng = np.random.default_rng(seed & (2**64 - 1))
    starts = lattice.starts[words]
    paths = [_Path(lattice, *lattice.walk(starts, rng), float(rng.gumbel()), rng, count)]
    while True:
        tops = [float(p.best.max()) for p in paths]
        parent = paths[int(np.argmax(tops))]
        score = max(tops)
        if len(paths) == count or score == -np.inf:
            break
        at = int(parent.best.argmax())
        parent.best[at] = -np.inf
        seen = [int(parent.pieces[at]), *(parent.excluded if at == parent.branch else ())]
        place = np.searchsorted(lattice.first, seen[0], "right") - 1
        options = np.array([k for k in range(lattice.first[place], lattice.first[place + 1]) if k not in seen])
        weights = np.cumsum(lattice.chances[options])
        chosen = options[min(np.searchsorted(weights, rng.random() * weights[-1], "right"), len(options) - 1)]
        word, target = int(parent.words[at]), lattice.targets[chosen]
        ends = bool(lattice.stop[target])
        tail, owner = lattice.walk(starts[word + 1 :] if ends else np.r_[target, starts[word + 1 :]], rng)
        pieces = np.r_[parent.pieces[:at], chosen, tail]
        owners = np.r_[parent.words[: at + 1], owner + word + int(ends)]
        paths.append(_Path(lattice, pieces, owners, score, rng, count, at, tuple(seen)))
    return [
        (lattice.ids[p.pieces], p.log, 1.0 if score == -np.inf else float(-np.expm1(-np.exp(min(p.log - score, 50.0)))))
        for p in paths
    ]


def _words(texts: list[str | None], pieces: Pieces) -> Words:
    """The texts cut at every border of white space that no piece crosses, nothing left out.

    A text begins with the space that a vocabulary puts before it and drops on decoding.
    """
    parts = [b" " + t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    data = b"".join(parts)
    codes = np.frombuffer(data, np.uint8)
    offsets = np.cumsum([0, *map(len, parts)])
    cuts = np.zeros(len(codes) + 1, bool)
    cuts[1:-1] = pieces.borders[codes[:-1], codes[1:]]
    cuts[offsets] = True
    edges = np.flatnonzero(cuts)
    starts, ends = edges[:-1], edges[1:]
    return Words(data, starts, ends, np.searchsorted(starts, offsets), span_hashes(codes, starts, ends))


def _distinct(words: Words) -> tuple[list[bytes], np.ndarray]:
    _, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
    return [words.data[a:b] for a, b in spans], place


def _sample(path: str, count: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, keys = frame["text"].tolist(), frame["doc_id"].tolist()
            for first, last in slices(texts, 400_000):
                words = _words(texts[first:last], _pieces(path))
                distinct, place = _distinct(words)
                lattice = Lattice(distinct, _pieces(path)) if distinct else None
                rows = []
                for i, key in enumerate(keys[first:last]):
                    own = place[words.bounds[i] : words.bounds[i + 1]]
                    for n, found in enumerate(segmentations(lattice, own, key, count)):
                        rows.append((key, n, *found))
                yield pd.DataFrame(rows, columns=["doc_id", "sample", "ids", "log_probability", "inclusion"])

    return run


def sampled_segmentations(docs: DataFrame, model_file: str, count: int = SAMPLES) -> DataFrame:
    """Up to ``count`` distinct segmentations of each text, one row each, the best score first.

    ``docs`` needs an integer ``doc_id``, which seeds the draws, and
    ``text``. Each segmentation decodes to the exact text, white space
    included. Null and empty texts get one empty segmentation. Equal texts
    under one ``doc_id`` get equal segmentations.
    """
    return text_batches(docs.select("doc_id", "text")).mapInPandas(
        _sample(model_file, count),
        "doc_id long, sample int, ids array<int>, log_probability double, inclusion double",
    )


def decoded(ids: Column | str, model_file: str) -> Column:
    """The text that piece ids stand for."""

    def run(rows: pd.Series) -> pd.Series:
        model = piece_model(model_file)
        return pd.Series([None if r is None else model.decode(r.tolist()) for r in rows], dtype=object)

    return F.pandas_udf(run, "string")(ids)


def document_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Sampled segmentations of every document, with the MD5 digest of the text each one decodes to."""
    rows = sampled_segmentations(read_table(spark, root, "documents"), piece_file())
    return rows.withColumn("decoded_md5", F.md5(decoded("ids", piece_file())))
