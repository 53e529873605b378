"""Labelled training rows and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlytics.plans.workspace import materialize

MAX_LABELLED = 20_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: every fifth by its id's CRC."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int = MAX_LABELLED) -> DataFrame:
    """(text, label, fold) of labelled documents that are not held out.

    At most ``limit`` labels are used, drawn by a hash of doc_id; the bound keeps
    the fit as large as it is for any corpus.  A NULL label is no label.  Fold 0
    or 1 halves the rows at random.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return materialize(texts.select("text", "label", F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(2)).alias("fold")),
                       "labelled")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = penalty * max(1, len(x)) * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        p = logistic(x @ w)
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += move
        if np.abs(move).max() < 1e-8:
            break
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
