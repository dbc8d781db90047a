"""Language-independent features of the lines of a text: how much they look like running prose."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from staylens.llm.texts import WORDS

SYMBOLS = "#*$%&|<>"
CLASSES = (" \t\n\x0b\x0c\r", SYMBOLS, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "!", "|", "0123456789")
BLANK, SYMBOL, UPPER, LOWER, SHOUT, PIPE, DIGIT = range(len(CLASSES))
BYTE_CLASSES = np.zeros(256, np.uint8)
for _k, _characters in enumerate(CLASSES):
    for _c in _characters:
        BYTE_CLASSES[ord(_c)] |= 1 << _k

# Each measure becomes one feature per threshold it exceeds.
THRESHOLDS = (0.02, 0.1, 0.25, 0.5, 0.8)
MEASURES = ("symbols", "capitals", "shouts", "bars", "digits", "echoes", "repeats")
FEATURES = (*(f"{m}>{t}" for m in MEASURES for t in THRESHOLDS), "short", "stop", "constant")


@dataclass(frozen=True)
class LineStyle:
    """Per line of a text: ``features`` (one row each), word counts; the text's words and their codes."""

    lines: list[str]
    features: np.ndarray
    words: np.ndarray
    repeated: np.ndarray
    all_words: list[str]
    codes: np.ndarray
    symbols: int


def line_style(text: str | None) -> LineStyle:
    """Measure every ``\\n``-separated line; a null text is one empty line."""
    text = text or ""
    lines = text.split("\n")
    raw = np.frombuffer((text + "\n").encode("utf-8"), np.uint8)
    kinds = BYTE_CLASSES[raw]
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = lambda mask: np.add.reduceat(mask, starts, dtype=np.int64)
    blank = (kinds >> BLANK) & 1
    word_starts = (1 - blank).astype(np.uint8)
    word_starts[1:] &= blank[:-1]
    words = count(word_starts)
    characters = np.maximum(count(1 - blank), 1)
    per_class = {k: count((kinds >> k) & 1) for k in (SYMBOL, UPPER, LOWER, SHOUT, PIPE, DIGIT)}

    all_words = WORDS.findall(text)
    seen: dict[str, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in all_words), np.int64, len(all_words))
    line_of = np.repeat(np.arange(len(lines)), words)
    echoes = np.bincount(line_of[1:], codes[1:] == codes[:-1], len(lines)) if len(codes) > 1 else np.zeros(len(lines))
    earlier: set[str] = set()
    repeated = np.zeros(len(lines), bool)
    for i in np.flatnonzero(words):
        repeated[i] = lines[i] in earlier
        earlier.add(lines[i])

    n = np.maximum(words, 1)
    letters = np.maximum(per_class[UPPER] + per_class[LOWER], 1)
    measures = np.stack(
        [
            per_class[SYMBOL] / characters,
            per_class[UPPER] / letters,
            per_class[SHOUT] / n,
            per_class[PIPE] / n,
            per_class[DIGIT] / characters,
            echoes / n,
            repeated.astype(float),
        ],
        axis=1,
    )
    above = (measures[:, :, None] > np.array(THRESHOLDS)).reshape(len(lines), -1)
    last = raw[np.maximum(ends - 1, 0)]
    flags = np.stack([words < 4, np.isin(last, np.frombuffer(b".!?:;\"')", np.uint8)), np.ones(len(lines), bool)], axis=1)
    features = np.concatenate([above, flags], axis=1).astype(np.float32)
    return LineStyle(lines, features, words, repeated, all_words, codes, int(per_class[SYMBOL].sum()))


def document_features(text: str | None) -> np.ndarray:
    """One row for a whole text: line features averaged by words, and the share of distinct words."""
    style = line_style(text)
    total = len(style.codes)
    weights = style.words / total if total else np.full(len(style.lines), 1 / len(style.lines))
    distinct = (int(style.codes.max()) + 1) / total if total else 1.0
    # Long texts repeat more words, so the share is held against the length.
    variety = distinct * max(total, 1) ** 0.25
    return np.concatenate([weights @ style.features, [variety < t for t in (0.5, 1.0, 1.5, 2.0)]]).astype(np.float32)
