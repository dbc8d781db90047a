"""A quality classifier from trusted good documents and unlabelled text.

Positive-unlabelled learning needs no examples of bad text. The risk of a
classifier over all text is rewritten with the share of good documents, the
class prior: errors on unlabelled text taken as bad, less what good documents
among it account for. That difference can't be negative for a true risk, so
training turns round whenever it falls below zero, which keeps a flexible
model from fitting the trusted documents alone.

The class prior comes from the scores of a first classifier that tells the
trusted documents from unlabelled ones: above a high enough score both hold
good text only, so the ratio of their shares above it is the prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.style import document_features
from staylens.llm.texts import training_labels, with_labels

# Documents the classifier is fitted on, at most: trusted ones, and unlabelled ones.
TRUSTED_DOCUMENTS = 4_000
UNLABELLED_DOCUMENTS = 8_000
THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Weights of the document features; ``prior`` is the estimated share of good documents."""

    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def non_negative_fit(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800, rate: float = 0.05, decay: float = 1e-4
) -> np.ndarray:
    """Minimise the non-negative risk with logistic loss, by Adam over all rows."""
    weights = np.zeros(positive.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (positive, unlabelled))
        bad_part = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        bad_slope = unlabelled.T @ u / len(u) - prior * positive.T @ p / len(p)
        slope = -bad_slope if bad_part < 0 else prior * positive.T @ (p - 1) / len(p) + bad_slope
        slope = slope + decay * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled rows, from rows the scoring weights were not fitted on."""
    # With prior 1/2 the risk is that of telling the two sets apart.
    halves = [(positive[k::2], unlabelled[k::2]) for k in (0, 1)]
    tell = np.r_[np.ones(len(halves[0][0])), np.zeros(len(halves[0][1]))]
    rows = np.concatenate(halves[0])
    balance = np.where(tell == 1, 0.5 / max(tell.sum(), 1), 0.5 / max((1 - tell).sum(), 1))
    weights = np.zeros(rows.shape[1])
    for _ in range(400):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        weights += 2.0 * (rows.T @ (balance * (tell - guess)) - 1e-4 * weights)
    p, u = (np.sort(x @ weights) for x in halves[1])
    levels = np.unique(np.quantile(p, np.linspace(0, 0.9, 91)))
    above_p, above_u = (1 - np.searchsorted(x, levels) / len(x) for x in (p, u))
    slack = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(p)) + 1 / np.sqrt(len(u)))
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Estimate the prior, then minimise the non-negative risk.

    With fewer than two rows on either side nothing can be learned: every
    document then scores one half.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return QualityModel(np.zeros(len(document_features(""))), 0.5)
    prior = estimate_prior(positive, unlabelled)
    return QualityModel(non_negative_fit(positive, unlabelled, prior), prior)


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    trusted: int = TRUSTED_DOCUMENTS,
    unlabelled: int = UNLABELLED_DOCUMENTS,
) -> QualityModel:
    """Fit on bounded samples, taken by a hash of the id; only their features reach the driver."""

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([document_features(t) for t in texts])

    good = training_labels(labels, "quality", trusted).where("label = 1")
    ids = documents.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    sample = good.unionByName(ids.limit(unlabelled).withColumn("label", F.lit(0)))
    rows = with_labels(documents, sample).select(features("text").alias("f"), "label").collect()
    sides = [np.array([r["f"] for r in rows if r["label"] == k], dtype=float) for k in (1, 0)]
    return fit_quality(*sides)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good; null and empty texts are scored like any other."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = [document_features(t) for t in texts]
        return pd.Series(model.score(np.stack(rows)) if rows else [], dtype="float64")

    return score(text.cast("string"))


def keep_good_documents(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` scored ``threshold`` or higher, with all their columns."""
    return documents.where(quality_score(documents["text"], model) >= threshold)
