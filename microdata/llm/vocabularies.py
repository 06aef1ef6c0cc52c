"""Token ids of whole texts under public vocabularies, as flat numpy arrays."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

from microdata.llm.words import Words

# Distinct words remembered by one Python worker before it starts anew. It
# bounds memory only: a forgotten word is encoded again.
REMEMBERED_WORDS = 400_000


def piece_file(folder: str | None = None) -> str:
    """The sentencepiece model in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def word_pair_file(folder: str | None = None) -> str:
    """The word-based tokenizers file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordPairs:
    """Byte pair encoding by a tokenizers file whose pre-tokenizer drops white space.

    Such a tokenizer never joins words across white space, so each distinct
    word is encoded once and its ids are copied to every place it stands.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[int, bytes] = {}

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of ids of each word."""
        distinct, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        known = self._known
        new = [(h, i) for h, i in zip(keys, first.tolist()) if h not in known]
        texts = [
            words.data[words.starts[i] : words.ends[i]].decode("utf-8", "replace") for _, i in new
        ]
        for (h, _), e in zip(new, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            known[h] = array("H", e.ids).tobytes()
        parts = [known[h] for h in keys]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 2
        ids = np.frombuffer(b"".join(parts), np.uint16)
        counts = sizes[place]
        begins = (np.cumsum(sizes) - sizes)[place]
        shift = np.repeat(begins - (np.cumsum(counts) - counts), counts)
        return ids[np.arange(len(shift)) + shift], counts


@lru_cache(maxsize=2)
def word_pairs(path: str) -> WordPairs:
    return WordPairs(path)


@lru_cache(maxsize=2)
def piece_model(path: str):
    """A sentencepiece model, loaded once per Python worker."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def piece_tokens(texts: Sequence[str | None], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts in order, white space taken as single spaces, and their number per text."""
    plain = [b" ".join((t or "").encode("utf-8", "replace").split()).decode() for t in texts]
    ids = piece_model(path).encode(plain, num_threads=1)
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())), counts


@lru_cache(maxsize=2)
def byte_pieces(path: str) -> np.ndarray:
    """For each piece of a sentencepiece model, whether it stands for a single raw byte."""
    model = piece_model(path)
    return np.array([model.is_byte(i) for i in range(model.get_piece_size())])
