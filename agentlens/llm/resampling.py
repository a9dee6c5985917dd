"""Choosing documents that resemble a target text collection, by importance resampling.

Runs of one or more words are hashed into buckets. A bucket is worth more the more common it is in the target texts
compared with the documents. A document's weight is the mean over its runs; random noise drawn from its id is
added, and the documents with the highest sums are drawn, which samples without replacement in proportion to the weights.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.llm.radix import with_ranks
from agentlens.llm.tables import stored

#: Bytes of UTF-8 text as they count in words: A-Z in lower case, digits, letters and all that is not ASCII; the rest parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def buckets(text: str | None, run_words: int, size: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of up to ``run_words`` of them, repeats included."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    spaced = [b" " + word for word in words]
    # The checksum of a run goes on from that of the run without its last word.
    runs = [list(map(crc32, words))]
    for n in range(1, run_words):
        runs.append(list(map(crc32, spaced[n:], runs[-1])))
    return len(words), np.array([crc for run in runs for crc in run], np.int64) % size


def bucket_counts(texts: DataFrame, text_col: str, run_words: int, size: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(buckets(text.as_py(), run_words, size)[1], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    counts = np.zeros(size, np.int64)
    found = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    # One row per bucket at most, whatever the number of texts.
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share of the target to its share of the source, rounded down.

    One is added to every count."""
    wanted, held = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * wanted / ((s + 1) * held))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(name: str, seed: int) -> int:
    """A thousand times a standard Gumbel value that depends only on a name and the seed, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weighted(names: Column, text: Column, gains: np.ndarray, run_words: int, seed: int) -> Column:
    """A column of ``struct<n_words, n_features, weight, score>`` for whole texts."""
    @F.pandas_udf("n_words long, n_features long, weight long, score long")
    def weigh(names: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for name, text in zip(names, texts):
            n_words, runs = buckets(text, run_words, len(gains))
            weight = int(gains[runs].sum()) // len(runs) if len(runs) else 0
            rows.append((n_words, len(runs), weight, weight + noise(name, seed)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"])

    return weigh(names, text)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             percent: int = 25, min_words: int = 20, run_words: int = 2, size: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words so that they resemble the ``target`` texts.

    Returns ``id_col, n_features, weight, score, rank`` for every row of ``docs``: the number of its runs of words, its weight, the weight
    with noise, and its place among the documents drawn, highest score first and ties to the smaller id. ``rank`` is
    null for documents not drawn. Ids must be integers.

    Null and empty texts have no runs, weight 0, and are never drawn. A null id sorts after all others, and its noise is that of
    an empty name. Repeated rows count as often as they occur and get ranks of their own. Empty ``docs`` give an empty
    result; an empty target makes common words lower the weight. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, run_words, size), bucket_counts(target, target_text_col, run_words, size))
    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    scored = stored(docs.select(F.col(id_col).alias("id"), weighted(name, F.col(text_col), gains, run_words, seed).alias("w"))
                    .select("id", "w.*", F.monotonically_increasing_id().alias("row")), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    ranks = with_ranks(able.select("row", (-F.col("score")).alias("descending"), F.col("id").isNull().cast("int").alias("unnamed"),
                                   F.coalesce("id", F.lit(0)).cast("long").alias("id")), ["descending", "unnamed", "id"])
    drawn = ranks.where(F.col("rank") <= able.count() * percent // 100).select("row", "rank")
    return scored.join(drawn, "row", "left").select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
