"""Language identification with unigram pieces, summed over all segmentations.

Every language has its own probabilities for the pieces of one fixed public vocabulary. The probability
of a word is the sum over all ways to cut it into pieces, found by the forward algorithm;
a text's is the product over its words. Learning is expectation maximisation over word counts.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = regex.compile(r"\p{L}+")
#: Words of more letters are scored one by one, as their probabilities have to be scaled on the way.
LONG_WORD = 32
#: Words whose scores a task keeps from batch to batch before it starts anew.
KEPT_WORDS = 120_000
UNKNOWN = "und"


def words(text: str | None) -> list[str]:
    """A text's words: runs of letters in lower case."""
    return LETTERS.findall(text.lower()) if text else []


class Lattice(NamedTuple):
    """For a batch of words: their lengths, and for each start and end the words that have a piece there
    with the pieces' numbers."""

    sizes: np.ndarray
    arcs: list[tuple[int, int, np.ndarray, np.ndarray]]


class Vocabulary:
    """Pieces by the hash of their letters, so that a whole column of words is looked up at once."""

    BASE = np.uint64(0x100000001B3)

    def __init__(self, pieces: list[str]):
        """``pieces``: lower-case; the first letter of a word is preceded by ``▁``."""
        self.pieces = sorted(set(pieces) - {""})
        by_size: dict[int, list[int]] = {}
        for i, piece in enumerate(self.pieces):
            by_size.setdefault(len(piece), []).append(i)
        self.tables = {}
        self.slots = {}
        for size, ids in by_size.items():
            keys = np.zeros(len(ids), np.uint64)
            for letter in np.array([[ord(c) for c in self.pieces[i]] for i in ids], np.uint64).T:
                keys = keys * self.BASE + letter
            order = np.argsort(keys)
            self.tables[size] = keys[order], np.array(ids)[order]
            self.slots[size] = np.zeros(1 << 20, bool)
            self.slots[size][self.slot(keys)] = True

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        """A place in a table of 2^20 flags, which rules out most letters that are no piece."""
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """The pieces of a public SentencePiece model, without its control and byte pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        return cls([model.id_to_piece(i).lower() for i in ids])

    def lattice(self, batch: list[str]) -> Lattice:
        """All places where a piece fits in one of the words, ``▁`` included.

        A letter that is no piece has number ``len(pieces)``."""
        sizes = np.array([len(w) for w in batch]) + 1
        width, none = int(sizes.max()), len(self.pieces)
        letters = np.frombuffer("".join("▁" + w.ljust(width - 1, "\0") for w in batch).encode("utf-32-le"), np.uint32)
        letters = letters.reshape(len(batch), width).T.astype(np.uint64)
        arcs, keys, hit = [], np.zeros_like(letters), np.zeros(0, np.int64)
        for size in range(1, min(max(self.tables), width) + 1):
            keys = keys[:width - size + 1] * self.BASE + letters[size - 1:]
            if size in self.tables:
                table, ids = self.tables[size]
                hit = np.flatnonzero(self.slots[size][self.slot(keys)])
                key = keys.ravel()[hit]
                at = np.minimum(np.searchsorted(table, key), len(table) - 1)
                hit, piece = hit[table[at] == key], ids[at[table[at] == key]]
                cuts = np.searchsorted(hit, np.arange(width - size + 2) * len(batch))
                arcs += [(start, start + size, hit[a:b] - start * len(batch), piece[a:b])
                         for start, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if size == 1:
                known = np.zeros(keys.size, bool)
                known[hit] = True
                known = known.reshape(keys.shape)
                for start in range(width):
                    rows = np.flatnonzero(~known[start] & (start < sizes))
                    arcs.append((start, start + 1, rows, np.full(len(rows), none)))
        return Lattice(sizes, arcs)


@dataclass
class LanguageModel:
    """``chance``: a row per piece, and one for letters that are none; a column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    chance: np.ndarray

    def forward(self, lattice: Lattice) -> np.ndarray:
        """The summed probability of all segmentations of each prefix: prefix length x words x languages."""
        total = np.zeros((int(lattice.sizes.max()) + 1, len(lattice.sizes), len(self.languages)))
        total[0] = 1
        for start, end, rows, piece in sorted(lattice.arcs, key=lambda arc: arc[0]):
            total[end, rows] += total[start, rows] * self.chance[piece]
        return total

    @cached_property
    def rows(self) -> dict[str, np.ndarray]:
        """Every piece's probabilities by its letters."""
        return dict(zip(self.vocabulary.pieces, self.chance))

    def long_word_score(self, word: str) -> np.ndarray:
        """Log probabilities of one word of any length.

        Only the sums of prefixes that the longest piece can reach are kept; now and then they are divided by the latest one."""
        marked, sizes = "▁" + word, sorted(self.vocabulary.tables)
        ahead, scale = deque([np.ones(len(self.languages))]), np.zeros(len(self.languages))
        for start in range(len(marked)):
            total = ahead.popleft()
            if start % 16 == 0:
                scale += np.log(total)
                for later in ahead:
                    later /= total
                total = np.ones(len(total))
            if marked[start] not in self.rows:
                self._reach(ahead, 1, total * self.chance[-1])
            for size in sizes:
                piece = self.rows.get(marked[start:start + size]) if start + size <= len(marked) else None
                if piece is not None:
                    self._reach(ahead, size, total * piece)
        return scale + np.log(ahead[0])

    @staticmethod
    def _reach(ahead: deque[np.ndarray], size: int, share: np.ndarray) -> None:
        while len(ahead) < size:
            ahead.append(np.zeros(len(share)))
        ahead[size - 1] += share

    def word_scores(self, batch: list[str]) -> np.ndarray:
        """Log probabilities, a row per word; words of like length are worked on together."""
        out, sizes = np.zeros((len(batch), len(self.languages))), np.array([len(w) for w in batch])
        for i in np.flatnonzero(sizes > LONG_WORD):
            out[i] = self.long_word_score(batch[i])
        order = np.argsort(sizes, kind="stable")[:np.count_nonzero(sizes <= LONG_WORD)]
        for rows in np.array_split(order, 1 + len(order) // 8192):
            if len(rows):
                lattice = self.vocabulary.lattice([batch[i] for i in rows])
                out[rows] = np.log(self.forward(lattice)[lattice.sizes, np.arange(len(rows))])
        return out

    def predict(self, texts: list[list[str]], known: dict[str, int], scores: list[np.ndarray]) -> pd.DataFrame:
        """Language and its posterior probability for texts given as words. ``known`` and ``scores``
        keep the words scored so far."""
        if len(known) > KEPT_WORDS:
            known.clear()
            scores.clear()
        new = list({w for text in texts for w in text if w not in known})
        known.update(zip(new, range(len(known), len(known) + len(new))))
        if new:
            scores[:] = [np.concatenate([*scores, self.word_scores(new)])]
        lang, sure = [], []
        for text in texts:
            if not text or not self.languages:
                lang.append(UNKNOWN)
                sure.append(0.0)
                continue
            total = scores[0][np.fromiter(map(known.__getitem__, text), np.int64, len(text))].sum(0)
            best = int(total.argmax())
            lang.append(self.languages[best])
            sure.append(float(1 / np.exp(total - total[best]).sum()))
        return pd.DataFrame({"lang": lang, "score": sure})


def fit_counts(vocabulary: Vocabulary, counts: pd.DataFrame, passes: int = 3, smoothing: float = 0.05) -> LanguageModel:
    """Learn piece probabilities from rows ``lang, word, n`` by expectation maximisation.

    Each pass counts how often a piece is expected at each place over all segmentations. Words have
    at most ``LONG_WORD`` letters; ``fit`` cuts longer ones."""
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel(vocabulary, [], np.ones((len(vocabulary.pieces) + 1, 0)))
    table = counts.pivot_table(index="word", columns="lang", values="n", aggfunc="sum", fill_value=0)[languages]
    batch, weight = list(table.index), table.to_numpy(float)
    order, end = np.argsort([len(w) for w in batch], kind="stable"), len(vocabulary.pieces)
    parts = [(vocabulary.lattice([batch[i] for i in rows]), weight[rows])
             for rows in np.array_split(order, 1 + len(batch) // 8192) if len(rows)]
    model = LanguageModel(vocabulary, languages, np.full((end + 1, len(languages)), 1.0 / (end + 1)))
    for _ in range(passes):
        expected = np.full_like(model.chance, smoothing)
        for lattice, n in parts:
            ahead, rows = model.forward(lattice), np.arange(len(n))
            behind = np.zeros_like(ahead)
            behind[lattice.sizes, rows] = n / ahead[lattice.sizes, rows]
            pieces, uses = [], []
            for start, stop, at, piece in sorted(lattice.arcs, key=lambda arc: -arc[1]):
                through = model.chance[piece] * behind[stop, at]
                behind[start, at] += through
                pieces.append(piece)
                uses.append(through * ahead[start, at])
            piece, use = np.concatenate(pieces), np.concatenate(uses)
            for k in range(len(languages)):
                expected[:, k] += np.bincount(piece, use[:, k], end + 1)
        model.chance = expected / expected.sum(0)
    return model


def fit(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", max_texts: int = 500) -> LanguageModel:
    """Learn from rows of ``docs`` with a text and a language.

    About ``max_texts`` rows of each language are used, or all if it has fewer. They are drawn by a hash of the id, so the
    model does not depend on the order of rows. Only their word counts reach the driver. Long words are learned from in
    parts of ``LONG_WORD`` letters, and scored whole.
    """
    usable = docs.where(F.col(lang_col).isNotNull()).select(id_col, text_col, lang_col)
    sizes = usable.groupBy(F.col(lang_col).alias("_of")).agg((F.lit(1_000_000) * max_texts / F.count("*")).alias("_share"))

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [w[at:at + LONG_WORD] for w in words(text) for at in range(0, len(w), LONG_WORD)])

    # One row per language, as the model has a column for each.
    drawn = usable.join(F.broadcast(sizes), F.col(lang_col) == F.col("_of")).where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.col("_share"))
    counts = (drawn.select(F.col(lang_col).alias("lang"), F.explode(split(text_col)).alias("word"))
              .groupBy("lang", "word").agg(F.count("*").alias("n")).toPandas())
    return fit_counts(Vocabulary.load(vocabulary_file), counts.sort_values(["lang", "word"]))


def identify(text: Column, model: LanguageModel) -> Column:
    """A column of ``struct<lang, score>``: the likeliest language of a whole text and its posterior
    probability, all languages being equally likely beforehand.

    Null texts and texts without a letter have language ``und`` and score 0, and so has every text if the model
    was learned from no rows. Only the text is read, so equal rows get equal results."""
    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        scores: list[np.ndarray] = []
        for texts in batches:
            parts = [texts.iloc[at:at + 200] for at in range(0, len(texts), 200)] or [texts]
            yield pd.concat([model.predict(list(map(words, part)), known, scores) for part in parts])

    return predicted(text)


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in a folder of public tokenizers, ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
