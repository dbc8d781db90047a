"""Toxic passages by maximum-scoring segment search, and a calibrated document score.

Every word has a score: the log-odds of meeting it in toxic against other
documents, with an informative Dirichlet prior that holds rare words near
zero. Only significant scores count, from a height that suits the labelled
documents: many weak scores add noise, but where few toxic documents are
labelled there are no high ones. A word that was never seen takes the score of
its beginning, if that is significant by itself; all other words cost a
little. A linear scan then finds every maximal passage whose scores sum
highest.

Long texts reach higher sums by chance alone. Extreme-value statistics say how
many passages of at least a given score turn up in clean text of a given length.
For log-odds scores that number falls by a factor of e with each point of
score, so only its rate is fitted. Every passage of a text counts: for the best
one, the best two and so on, the chance of so many passages that high is worked
out. The logarithm of the smallest chance, calibrated on labelled documents,
gives the score of the document.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.texts import held_out, training_labels, with_labels
from staylens.session import shared_dir

LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (5, 4)
# Labelled documents per class that scores and calibration are fitted on, at most.
TRAINING_DOCUMENTS = 6_000
PRIOR_DOCUMENTS = 100.0
# A word counts if its log-odds are this many standard errors above zero.
SIGNIFICANT = 3.0
# Least scores to choose from. The highest is used whose log-likelihood on the calibration documents is within this much of the best.
LEAST_SCORES = (2.0, 1.5, 1.0, 0.5, 0.0)
LIKE_BEST = 1.0
WORD_COST = 0.03
THRESHOLD = 0.7
KNOWN_WORDS = 500_000


def units(word: str) -> list[str]:
    """A word and its beginnings, longest first; beginnings end in a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def maximal_segments(scores: list[tuple[int, float]], cost: float = WORD_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as (first word, last word, score), in linear time.

    ``scores`` lists the words with a score of their own by position; every
    word between them costs ``cost``. A passage is maximal when no longer or
    shorter one around or inside it scores higher (Ruzzo and Tompa).
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, nearest lower
    total, expected = 0.0, 0
    for position, score in scores:
        total -= cost * (position - expected)
        expected = position + 1
        before, total = total, total + score
        if score <= 0:
            continue
        first, last, low, high = position, position, before, total
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
            j -= 1
        found.append((first, last, low, high, j))
    return [(first, last, high - low) for first, last, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Scores of words and beginnings, the extreme-value parameters and the final calibration."""

    scores: dict[str, float]
    rate: float = 1e-4
    slope: float = 1.0
    offset: float = -3.0
    loss: float = math.inf
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> float:
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        score = self.known[word] = next((self.scores[u] for u in units(word) if u in self.scores), 0.0)
        return score

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words and the maximal passages, as word positions and scores."""
        words = LETTERS.findall((text or "").lower())
        known, look = self.known.get, self.word
        own = [(i, s) for i, w in enumerate(words) if (s := known(w) if w in self.known else look(w))]
        return len(words), maximal_segments(own)

    def evidence(self, n_words: int, scores: list[float]) -> float:
        """Minus the logarithm of the chance of the passages in clean text of this length.

        Passages of at least the r-th best score are Poisson distributed in
        clean text, and the chance of r or more is taken for the r for which it
        is smallest.
        """
        best, log_rate = 0.0, math.log(max(self.rate * n_words, 1e-12))
        for r, s in enumerate(sorted(scores, reverse=True), start=1):
            expected = math.exp(log_rate - s)
            if expected < r:  # the chance of exactly r, and at most a geometric series of further ones
                best = max(best, expected - r * (log_rate - s) + math.lgamma(r + 1) + math.log1p(-expected / (r + 1)))
        return best

    def score(self, text: str | None) -> float:
        n_words, found = self.passages(text)
        x = self.slope * self.evidence(n_words, [s for _, _, s in found]) + self.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def word_scores(labelled: DataFrame) -> dict[str, float]:
    """Significant log-odds of words and beginnings from ``text`` and ``label``.

    Documents are counted, not occurrences. Only significant units of a
    bounded number of documents reach the driver.
    """

    @F.pandas_udf("array<string>")
    def seen(texts: pd.Series) -> pd.Series:
        return pd.Series([list({u for w in set(LETTERS.findall((t or "").lower())) for u in units(w)}) for t in texts])

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    counts = (
        labelled.select("label", F.explode(seen("text")).alias("unit"))
        .groupBy("unit")
        .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    )
    prior = F.lit(PRIOR_DOCUMENTS) * (F.col("t") / toxic + F.col("c") / clean) / 2
    odds = lambda n, size: F.log((n + prior) / (size + PRIOR_DOCUMENTS - n - prior + 0.5))
    scored = counts.withColumn("score", odds(F.col("t"), toxic) - odds(F.col("c"), clean)).withColumn(
        "z", F.col("score") / F.sqrt(1 / (F.col("t") + prior) + 1 / (F.col("c") + prior))
    )
    return {r["unit"]: r["score"] for r in scored.where(F.col("z") >= SIGNIFICANT).select("unit", "score").collect()}


def passage_scores(models: list[ToxicityModel], text: str | None) -> tuple[int, list[list[float]]]:
    """Number of words, and the scores of each model's passages; the last model must know every word of the others."""
    words = LETTERS.findall((text or "").lower())
    known = [(i, w) for i, w in enumerate(words) if models[-1].word(w)]
    own = [[(i, m.word(w)) for i, w in known if m.word(w)] for m in models]
    return len(words), [[s for *_, s in maximal_segments(o)] for o in own]


def calibrate(model: ToxicityModel, sample: list[tuple[int, list[float], int]], toxic_share: float) -> ToxicityModel:
    """Set the extreme-value and logistic parameters from (words, passage scores, label) of labelled documents.

    The model's loss is minus the log-likelihood of the labels, by which models can be compared.
    """
    clean = np.array([s for _, scores, label in sample if not label for s in scores])
    words = sum(n for n, _, label in sample if not label)
    level = float(np.median(clean)) if len(clean) else 0.0
    above = clean[clean >= level]
    # One imagined passage keeps the rate above zero.
    model.rate = (len(above) + 1) / (words + 1) * math.exp(level)
    x = np.array([model.evidence(n, scores) for n, scores, _ in sample])
    y = np.array([label for *_, label in sample], dtype=float)
    if not 0 < y.sum() < len(y):
        return model
    weight = np.where(y == 1, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean()))
    rows, value = np.stack([x, np.ones_like(x)], axis=1), np.array([0.1, -1.0])
    for _ in range(50):  # Newton steps with a light pull to zero
        p = 1 / (1 + np.exp(-np.clip(rows @ value, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 0.01 * value
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2)
        value = value + np.clip(np.linalg.solve(bend, slope), -1, 1)
    model.slope, model.offset = float(max(value[0], 0.0)), float(value[1])
    model.loss = float(np.sum(weight * np.logaddexp(0, np.where(y == 1, -1, 1) * (model.slope * x + model.offset))))
    return model


def signature(text: str | None) -> int:
    """The smallest hash of a text's three-word runs, which near copies mostly share; of all words if they are fewer."""
    words = LETTERS.findall((text or "").lower())
    runs = map(" ".join, zip(words, words[1:], words[2:], strict=False)) if len(words) > 2 else [" ".join(words)]
    return min(map(xxhash.xxh64_intdigest, runs)) >> 1


def learn_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit word scores on two thirds of a bounded labelled sample and calibrate on the rest.

    Of near copies the one with the smallest id is used: a toxic text copied a
    thousand times would make all its words look toxic. Repeated rows count once.

    Without labelled documents of both kinds no word has a score and all texts score alike.
    """
    chosen = training_labels(labels, "toxic", limit)

    @F.pandas_udf("long")
    def copy_of(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(t) for t in texts], dtype="int64")

    different = with_labels(documents, chosen).withColumn("copy_of", copy_of("text"))
    different = different.groupBy("label", "copy_of").agg(F.min(F.struct("doc_id", "text")).alias("first")).select("label", "copy_of", "first.text")
    # Written once: the sample is read several times, and which of the copies stays must not change between.
    shared_dir(documents.sparkSession)
    labelled = different.withColumn("part", F.pmod(F.xxhash64("copy_of"), F.lit(3))).checkpoint()
    scores = word_scores(labelled.where("part > 0"))
    models = [ToxicityModel({u: s for u, s in scores.items() if s >= least}) for least in LEAST_SCORES]

    @F.pandas_udf("n long, s array<array<double>>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([passage_scores(models, t) for t in texts], columns=["n", "s"])

    rows = labelled.where("part = 0").select(measured("text").alias("m"), "label").collect()
    share = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).agg(F.avg("toxic")).first()[0]
    fitted = [calibrate(m, [(r["m"]["n"], r["m"]["s"][i], r["label"]) for r in rows], share or 0.0) for i, m in enumerate(models)]
    best = min(m.loss for m in fitted)
    return next(m for m in fitted if m.loss <= best + LIKE_BEST)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null and empty texts have no passages and get the lowest score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text.cast("string"))


def toxic_passages(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``first_word``, ``last_word``, ``score`` of every maximal passage, words being runs of letters."""

    @F.pandas_udf("array<struct<first_word:long,last_word:long,score:double>>")
    def found(texts: pd.Series) -> pd.Series:
        names = ("first_word", "last_word", "score")
        return pd.Series([[dict(zip(names, p, strict=True)) for p in model.passages(t)[1]] for t in texts])

    return documents.select("doc_id", F.inline(found(F.col("text").cast("string"))))
