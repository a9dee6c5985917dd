"""Counts that describe a document, for quality rules and classifiers."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_chars", "n_upper",
          "n_digits", "n_marks", "n_distinct", "n_top")
SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
MARKS = b".,;:!?\"'()-"

#: Names of the columns of ``features``.
FEATURES = ("length", "word_length", "symbols", "dup_lines", "repeats", "upper", "digits", "marks", "variety", "top_word", "line_length")


def count(text: str | None) -> tuple[int, ...]:
    """The counts of COUNTS for one text; all 0 for a null or empty one.

    Words are parted by ASCII white space. ``n_dup_lines``: lines with a word, equal to an earlier line. ``n_repeat_words``:
    words in windows of three words that occur at least twice, the first included. ``n_top``: how often the commonest word occurs."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "replace")
    words = data.split()
    n = len(words)

    def number(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = 0
    if len(often) < len(windows):
        again = np.zeros(n + 3, np.int8)
        at = np.flatnonzero(np.fromiter((often[w] > 1 for w in windows), bool, len(windows)))
        for k in range(3):
            again[at + k] = 1
        repeated = int(again.sum())
    each = Counter(words)
    return (n, len(text) - number(SPACE), number(SYMBOLS), len(lines) - len(set(lines)), repeated, len(lines), len(text),
            number(UPPER), number(DIGITS), number(MARKS), len(each), max(each.values(), default=0))


def document_counts(text: Column) -> Column:
    """A column of ``struct`` with the counts of COUNTS for each whole text."""
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count(t) for t in texts], columns=list(COUNTS))

    return counted(text)


def features(counts: pd.DataFrame) -> np.ndarray:
    """A row of FEATURES for each row of counts: shares and averages on scales of like spread."""
    c = {name: counts[name].to_numpy(float) for name in COUNTS}
    words, chars, lines = (np.maximum(c[name], 1) for name in ("n_words", "word_chars", "n_lines"))
    share = [c["n_symbols"] / chars, c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_upper"] / chars, c["n_digits"] / chars]
    return np.column_stack([
        np.log1p(c["n_words"]), np.log1p(c["word_chars"] / words), *(np.log1p(100 * s) for s in share),
        np.log1p(10 * c["n_marks"] / words), np.log(np.maximum(c["n_distinct"], 1) / words) / np.log(words + 2),
        np.log1p(c["n_top"] / np.sqrt(words)), np.log1p(words / lines)])
