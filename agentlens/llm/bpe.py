"""Byte-level byte-pair encoding and decoding with numpy.

The symbols of many words lie in one flat array. In each round every word merges its lowest-ranked
pair, found for all words at once by binary search over the sorted pair keys, until none has a pair left.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the vocabulary expects text to be split before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same for the standard module, which is faster, for texts of ASCII and of Latin characters alone. There it tells letters, digits and white space apart alike.
SPLIT_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.A)
SPLIT_LATIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
LATIN = re.compile("[\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027\u2030-\u205e\u20ac]*+")
#: Words whose ids a task keeps from batch to batch before it drops those not in use.
KEPT_WORDS = 150_000
NO_RANK = np.iinfo(np.int64).max


def split_words(text: str) -> list[str]:
    """The words of a text, each with the space before it."""
    return (SPLIT_ASCII if text.isascii() else SPLIT_LATIN if LATIN.fullmatch(text) else SPLIT).findall(text)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable ones for themselves, the
    others for the code points from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """A vocabulary with merges, read from a ``tokenizers`` JSON file of a byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = byte_letters()
        vocab = stored["model"]["vocab"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.pieces = np.full(max([*vocab.values(), *special.values()]) + 1, b"", object)
        for piece, i in vocab.items():
            if piece not in special:
                self.pieces[i] = bytes(letters[c] for c in piece)
        for piece, i in special.items():
            self.pieces[i] = piece.encode()
        self.special = {piece: np.array([i], "<u4").tobytes() for piece, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.single = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.single[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        keys = np.array([vocab[a] * len(self.pieces) + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.known: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        symbols = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        rank = self.pair_ranks(symbols, word, np.arange(len(symbols)))
        done_symbols, done_words = [], []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            stay = lowest != NO_RANK
            if not stay.all():
                done_symbols.append(symbols[~stay])
                done_words.append(word[~stay])
                symbols, word, rank, lowest = symbols[stay], word[stay], rank[stay], lowest[stay]
            chosen = np.flatnonzero(rank == lowest)
            if (np.diff(chosen) == 1).any():
                # Of overlapping pairs, as in "aaa", every second one merges, from the left.
                start = np.r_[True, np.diff(chosen) != 1]
                place = np.arange(len(chosen))
                chosen = chosen[(place - np.maximum.accumulate(np.where(start, place, 0))) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            # Only pairs with a merged symbol have changed.
            merged = chosen - np.arange(len(chosen))
            for changed in (merged, merged[merged > 0] - 1):
                rank[changed] = self.pair_ranks(symbols, word, changed)
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        ids, ends = symbols[order].astype("<u4").tobytes(), (4 * np.bincount(word, minlength=len(words)).cumsum()).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def pair_ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each of the places ``at``, or NO_RANK if it never merges."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * len(self.pieces) + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[found] == key) & (after > at) & (word[at] == word[after]), self.ranks[found], NO_RANK)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers. Special tokens written in a
        text get their own ids."""
        parts = []
        for text in texts:
            if self.special_pattern and any(s in text for s in self.special):
                parts.append([w for i, part in enumerate(self.special_pattern.split(text))
                              for w in ([part] if i % 2 else split_words(part))])
            else:
                parts.append(split_words(text))
        used = set().union(*parts)
        if len(self.known) > KEPT_WORDS:
            # The words in use now are likely to come again.
            self.known = {w: self.known[w] for w in used.intersection(self.known)}
        self.known.update(self.special)
        new = list(used.difference(self.known))
        for at in range(0, len(new), 50_000):
            self.known.update(zip(new[at:at + 50_000], self.merge([w.encode("utf-8", "replace") for w in new[at:at + 50_000]])))
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]

    def decode(self, ids: bytes) -> str:
        """The text of ids given as little-endian unsigned 32-bit integers; special tokens are written out."""
        return b"".join(self.pieces[np.frombuffer(ids, "<u4")].tolist()).decode("utf-8", "replace")


def encoder_path(folder: str | None = None) -> str:
    """The default vocabulary in a folder of public tokenizers, ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load(path: str) -> Encoder:
    """The encoder of a vocabulary file, read once by each Python worker."""
    return Encoder(path)


def encode(text: Column, path: str) -> Column:
    """The ids of each whole text as binary: little-endian unsigned 32-bit integers. Null and empty texts have none.

    ``path``: the vocabulary file, readable by every executor. Only the text is read."""
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(load(path).encode([t or "" for t in texts]), dtype=object)

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The text of ids as ``encode`` gives them; null ids give null."""
    @F.pandas_udf("string")
    def decoded(some: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else load(path).decode(i) for i in some], dtype=object)

    return decoded(ids)
