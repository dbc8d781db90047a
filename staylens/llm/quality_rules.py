"""Quality rules for documents: counts with fixed limits, then a line labeller that finds boilerplate.

Lines are labelled content or boilerplate by a linear-chain conditional random
field: a score for each line's features and for each pair of neighbouring
labels. Viterbi decoding finds the best labels of all lines together, so a
plain line inside a junk block is judged with its block. A document is kept
when enough of its words stand in content lines.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.style import FEATURES, MEASURES, THRESHOLDS, line_style
from staylens.llm.texts import training_labels, with_labels

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
MIN_CONTENT_SHARE = 0.5
# Labelled documents per class that the line labeller is fitted on, at most.
TRAINING_DOCUMENTS = 2_000
# Neighbouring lines taken of each of them, at most.
TRAINING_LINES = 500
CONTENT, BOILERPLATE = 0, 1
REPORT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"


@dataclass(frozen=True)
class LineLabeller:
    """``emission`` scores boilerplate against content per feature; ``transition[a, b]`` label b after a."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best label sequence, by Viterbi."""
        (cc, cb), (bc, bb) = self.transition.tolist()
        content, boilerplate = 0.0, 0.0
        back = []
        for i, score in enumerate((features @ self.emission).tolist()):
            if i:
                to_content = (content + cc) < (boilerplate + bc)
                to_boilerplate = (content + cb) < (boilerplate + bb)
                back.append((to_content, to_boilerplate))
                content, boilerplate = (
                    max(content + cc, boilerplate + bc),
                    max(content + cb, boilerplate + bb),
                )
            boilerplate += score
        label = int(boilerplate > content)
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return np.array(labels[::-1])


def starting_labeller() -> LineLabeller:
    """What is assumed before any labelled line is seen: signs of junk count against a line, labels persist."""
    emission = np.zeros(len(FEATURES))
    emission[: len(MEASURES) * len(THRESHOLDS)] = np.tile([0.0, 0.5, 1.0, 1.0, 1.0], len(MEASURES))
    emission[FEATURES.index("constant")] = -1.0
    return LineLabeller(emission, np.array([[0.5, -0.5], [-0.5, 0.5]]))


def fit_labeller(
    sequences: list[np.ndarray], labels: list[int], steps: int = 150, rate: float = 0.2, trust: float = 1.0
) -> LineLabeller:
    """Maximise the conditional likelihood of line labels, held near :func:`starting_labeller` by a Gaussian prior.

    ``labels`` has one label per document, given to all its lines. The
    forward and backward passes run over all documents at once, line by line.
    Without documents the starting labeller is returned.
    """
    start = starting_labeller()
    if not sequences:
        return start
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    lengths = np.array([len(sequences[i]) for i in order])
    truth = np.array([labels[i] for i in order])
    longest = int(lengths[0])
    active = [int((lengths > t).sum()) for t in range(longest)]
    rows = np.concatenate([np.stack([sequences[i][t] for i in order[: active[t]]]) for t in range(longest)])
    at = np.concatenate([[0], np.cumsum(active)])
    weight = 1 / np.sqrt(np.concatenate([lengths[: active[t]] for t in range(longest)]))  # long texts count less
    wanted = np.concatenate([truth[: active[t]] for t in range(longest)])
    emission, transition = start.emission.copy(), start.transition.copy()
    speed = [np.zeros_like(emission), np.zeros_like(transition)]
    for _ in range(steps):
        scores = np.zeros((len(rows), 2))
        scores[:, BOILERPLATE] = rows @ emission
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[: at[1]] = scores[: at[1]]
        for t in range(1, longest):
            before = forward[at[t - 1] : at[t - 1] + active[t]]
            forward[at[t] : at[t + 1]] = np.logaddexp(*(before[:, k, None] + transition[k] for k in (0, 1))) + scores[at[t] : at[t + 1]]
        for t in range(longest - 2, -1, -1):
            after = backward[at[t + 1] : at[t + 2]] + scores[at[t + 1] : at[t + 2]]
            backward[at[t] : at[t] + active[t + 1]] = np.logaddexp(*(after[:, k, None] + transition[:, k] for k in (0, 1)))
        total = np.logaddexp.reduce(forward + backward, axis=1)
        belief = np.exp(forward + backward - total[:, None])
        gradient = rows.T @ (weight * ((wanted == BOILERPLATE) - belief[:, BOILERPLATE]))
        pairs = np.zeros((2, 2))
        for t in range(1, longest):
            now = slice(at[t], at[t + 1])
            before = slice(at[t - 1], at[t - 1] + active[t])
            both = forward[before, :, None] + transition + (scores[now] + backward[now])[:, None, :] - total[now, None, None]
            pairs -= (weight[now, None, None] * np.exp(both)).sum(axis=0)
            for k in (0, 1):
                pairs[k, k] += weight[now][wanted[now] == k].sum()
        gradient -= trust * (emission - start.emission)
        pairs -= trust * (transition - start.transition)
        for value, slope, past in ((emission, gradient, speed[0]), (transition, pairs, speed[1])):
            past += slope**2
            value += rate * slope / np.sqrt(past + 1e-9)
    return LineLabeller(emission, transition)


def training_run(text: str | None) -> np.ndarray:
    """The line features that a text gives to the fit."""
    features = line_style(text).features
    start = zlib.crc32((text or "").encode()) % max(1, len(features) - TRAINING_LINES + 1)
    return features[start : start + TRAINING_LINES]


def learn_labeller(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineLabeller:
    """Fit on at most ``limit`` labelled documents of either quality; only their line features reach the driver.

    Of a text with more than ``TRAINING_LINES`` lines a run of that many is
    used, from a place that a hash of the text decides.
    """

    @F.pandas_udf("array<binary>")
    def lines(texts: pd.Series) -> pd.Series:
        return pd.Series([[np.packbits(r.astype(bool)).tobytes() for r in training_run(t)] for t in texts])

    rows = with_labels(documents, training_labels(labels, "quality", limit)).select(lines("text").alias("f"), "label").collect()
    unpack = lambda f: np.unpackbits(np.frombuffer(b"".join(f), np.uint8).reshape(len(f), -1), axis=1)
    features = [unpack(r["f"])[:, : len(FEATURES)].astype(float) for r in rows]
    return fit_labeller(features, [CONTENT if r["label"] else BOILERPLATE for r in rows])


def repeated_window_words(codes: np.ndarray, size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words (a power of two) that occur twice or more, the first included.

    Windows are compared exactly: equal halves have equal numbers, and a pair
    of numbers is numbered again for windows twice as long.
    """
    if len(codes) <= size:
        return 0
    numbers, width = codes, 1
    while width < size:
        pairs = numbers[:-width] * (int(numbers.max()) + 1) + numbers[width:]
        numbers = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    common = np.flatnonzero(np.bincount(numbers)[numbers] > 1)
    cover = np.zeros(len(codes) + 1, np.int64)
    np.add.at(cover, common, 1)
    np.add.at(cover, common + size, -1)
    return int((np.cumsum(cover[:-1]) > 0).sum())


def measure(text: str | None, labeller: LineLabeller) -> tuple[int, int, int, int, int, float]:
    """The columns of ``REPORT`` for one text. A text without words has content share 0."""
    style = line_style(text)
    n_words = len(style.all_words)
    if not n_words:
        return 0, 0, style.symbols, 0, 0, 0.0
    content = style.words[labeller.decode(style.features) == CONTENT].sum() / n_words
    word_chars = sum(map(len, style.all_words))
    return n_words, word_chars, style.symbols, int(style.repeated.sum()), repeated_window_words(style.codes), float(content)


def report_column(text: Column, labeller: LineLabeller) -> Column:
    """A struct with the columns of ``REPORT`` for a text column."""

    @F.pandas_udf(REPORT)
    def report(texts: pd.Series) -> pd.DataFrame:
        names = [part.split(" ")[0] for part in REPORT.split(", ")]
        return pd.DataFrame([measure(t, labeller) for t in texts], columns=names)

    return report(text.cast("string"))


def passes(report: Column, min_share: float = MIN_CONTENT_SHARE) -> tuple[Column, Column]:
    """Whether the counts break a limit, and whether the document is kept."""
    failed = (report["n_words"] < MIN_WORDS) | (
        report["n_repeat_words"] * 100 > report["n_words"] * MAX_REPEATED_PERCENT
    )
    return failed, ~failed & (report["content_share"] >= min_share)


def quality_report(documents: DataFrame, labeller: LineLabeller) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``content_share`` of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Null and empty texts have no words and fail. Repeated rows are judged
    alike and returned as often as they come.
    """
    counted = documents.select(F.col("doc_id").cast("long"), report_column(F.col("text"), labeller).alias("r"))
    failed, kept = passes(F.col("r"))
    return counted.select(
        "doc_id",
        *[f"r.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        kept.alias("kept"),
        "r.content_share",
    )


def keep_good_documents(documents: DataFrame, labeller: LineLabeller) -> DataFrame:
    """The rows of ``documents`` that pass the rules, with all their columns."""
    return documents.where(passes(report_column(documents["text"], labeller))[1])
