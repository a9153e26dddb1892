"""Bounded samples of labelled texts, and the logistic curve fitted to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, modulus: int) -> Column:
    """crc32 of an id written as text, modulo ``modulus``; a null id counts as an empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: tuple[int, int]) -> DataFrame:
    """``text``, ``label`` and ``part`` (0 or 1, at random) of at most ``per_class`` documents labelled 0 and 1.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; other values and nulls don't count, and an id with
    both counts as 0).  The sample is small, so it is sent to the documents, not the other way round.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).cast("int").alias("label")))
    mixed = F.xxhash64("doc_id", F.lit(11))
    picked = [known.where(F.col("label") == value).orderBy(mixed).limit(most) for value, most in enumerate(per_class)]
    sample = picked[0].unionAll(picked[1]).withColumn("part", F.pmod(mixed, F.lit(2)).cast("int"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "doc_id").select("text", "label", "part")


def label_shares(labels: DataFrame, label: str) -> dict[int, int]:
    """How many rows have each label."""
    return {row[0]: row[1] for row in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}


def fit_logistic(features: np.ndarray, label: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant; by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    found = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (weight * (label - p)) - penalty * found
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(bend, slope)
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return found


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -500, 500)))
