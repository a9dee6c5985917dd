"""Document quality from statistics: rules with boosted trees, and a quadratic discriminant."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.llm import boosting
from agentlens.llm.statistics import COUNTS, FEATURES, features

#: More of these never makes a document better.
NEVER_BETTER = ("symbols", "dup_lines", "repeats", "top_word")


def fit_rules(labelled: DataFrame, label_col: str, id_col: str = "doc_id", max_rows: int = 20_000) -> boosting.Trees:
    """Boosted trees for ``label_col`` (1: good) from rows with the columns of COUNTS.

    About ``max_rows`` rows are used, or all if there are fewer, drawn by a hash of the id. Rows without a label
    are left out. Without any row, every document scores 0.5."""
    known = labelled.where(F.col(label_col).isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    rows = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000)) \
        .select(label_col, *COUNTS).orderBy(label_col, *COUNTS).toPandas()
    limits = np.array([-(name in NEVER_BETTER) for name in FEATURES])
    return boosting.fit(features(rows), rows[label_col].to_numpy(float), limits)


def rule_score(model: boosting.Trees, counts: list[str] | tuple[str, ...] = COUNTS) -> Column:
    """The trees' probability that a document is good, from its columns of counts."""
    @F.pandas_udf("double")
    def scored(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(features(rows)))

    return scored(F.struct(*counts))


@dataclass
class Discriminant:
    """For classes 0 and 1: means, inverse Cholesky factors of the covariances, and the log density that all rows share."""

    mean: np.ndarray
    whiten: np.ndarray
    offset: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        density = [self.offset[k] - ((rows - self.mean[k]) @ self.whiten[k].T) ** 2 @ np.full(rows.shape[1], 0.5) for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def moments(labelled: DataFrame, label_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of classes 0 and 1, over all labelled rows: their number, sums of features and sums of products."""
    width = len(FEATURES) + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width, width))
        for batch in batches:
            rows = batch.to_pandas()
            full = np.column_stack([np.ones(len(rows)), features(rows)])
            for k in (0, 1):
                part = full[rows[label_col].to_numpy() == k]
                total[k] += part.T @ part
        k, i, j = (x.ravel() for x in np.indices(total.shape))
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(i), pa.array(j), pa.array(total.ravel())], ["k", "i", "j", "v"])

    total = np.zeros((2, width, width))
    found = labelled.where(F.col(label_col).isin(0, 1)).select(label_col, *COUNTS).mapInArrow(summed, "k long, i long, j long, v double")
    for k, i, j, v in found.groupBy("k", "i", "j").agg(F.sum("v")).collect():  # 2 x 12 x 12 rows
        total[k, i, j] = v
    return total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:]


def fit_discriminant(labelled: DataFrame, label_col: str, shrinkage: float = 0.1, floor: float = 1e-3) -> Discriminant:
    """A regularised quadratic discriminant from all rows with a label 0 or 1 and the columns of COUNTS.

    Each class covariance is drawn by ``shrinkage`` towards that of both classes, and has ``floor`` added to its diagonal.
    A class without rows has the mean and covariance of all."""
    n, sums, products = moments(labelled, label_col)
    width = sums.shape[1]
    all_mean = sums.sum(0) / max(n.sum(), 1)
    mean = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], all_mean)
    own = np.array([products[k] / max(n[k], 1) - np.outer(sums[k], sums[k]) / max(n[k], 1) ** 2 for k in (0, 1)])
    pooled = (n[:, None, None] * own).sum(0) / max(n.sum(), 1)
    whiten, offset = np.zeros_like(own), np.zeros(2)
    for k in (0, 1):
        spread = (1 - shrinkage) * own[k] + shrinkage * pooled if n[k] > width else pooled
        factor = np.linalg.cholesky(spread + floor * np.eye(width))
        whiten[k] = np.linalg.inv(factor)
        offset[k] = np.log((n[k] + 1) / (n.sum() + 2)) - np.log(factor.diagonal()).sum()
    return Discriminant(mean, whiten, offset)


def discriminant_score(model: Discriminant) -> Column:
    """The discriminant's probability that a document is good, from its columns of counts."""
    @F.pandas_udf("double")
    def scored(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(features(rows)))

    return scored(F.struct(*COUNTS))
