"""Recovering speakers from raw chat transcripts, and writing them in one canonical form.

A transcript is read as paragraphs. One that begins with a speaker marker opens
that speaker's turn; the others have lost their marker or continue the turn
before. Each paragraph has a hidden state: who speaks, and whether it opens a
turn. A hidden Markov model scores how states follow each other and which words
and line shapes they bring. Viterbi decoding finds the best states of all
paragraphs together, so an unmarked turn is recovered from its own words and its
neighbours.

The model needs no labels. Marked paragraphs show how turns begin, and chats
whose markers take turns without a gap mostly show how they go on. A second
round learns from the states that the first one finds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Hidden states: a role and whether the paragraph opens its turn.
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
# Speaker names as transcripts write them, by role.
SPEAKERS = {"system": ("system",), "user": ("user", "guest", "human", "q"), "assistant": ("assistant", "agent", "ai", "a")}
ROLE_OF_NAME = {name: role for role, names in SPEAKERS.items() for name in names}
NAME = f"({'|'.join(ROLE_OF_NAME)})"
# "Name:", "**Name:**" and "[Name]" before the text, or "### Name" on a line of its own.
MARKER = re.compile(rf"(?:{NAME}:|\*\*{NAME}:\*\*|\[{NAME}\]|###[ \t]*{NAME}[ \t]*$)", re.IGNORECASE)
WORDS = re.compile(r"[^\W\d_]+")
# Transcripts that a model learns from, and the most characters of each that it reads.
TRAINING_TRANSCRIPTS = 10_000
TRAINING_CHARACTERS = 100_000
ROUNDS = 2
# Signs seen less often say nothing about a state.
LEAST_SEEN = 3
# Paragraphs of average chats that every state is assumed to have had beforehand.
PRIOR_PARAGRAPHS = 5.0


@dataclass
class Paragraph:
    """Lines of a transcript up to the next marker or blank line; ``role`` is that of the marker, if it has one."""

    role: str | None
    lines: list[str]


def paragraphs(text: str | None) -> list[Paragraph]:
    """The paragraphs of a transcript, each with the blank lines after it. Text right after a bare marker belongs to it."""
    found: list[Paragraph] = []
    blank = True
    for line in (text or "").replace("\r\n", "\n").split("\n"):
        marker = MARKER.match(line)
        if marker:
            role = ROLE_OF_NAME[next(g for g in marker.groups() if g).lower()]
            found.append(Paragraph(role, [line[marker.end() :]]))
        elif not line.strip():
            if found:
                found[-1].lines.append(line)
        elif not found or (blank and any(x.strip() for x in found[-1].lines)):
            found.append(Paragraph(None, [line]))
        else:
            found[-1].lines.append(line)
        blank = not marker and not line.strip()
    return found


def signs(paragraph: Paragraph) -> list[str]:
    """What a paragraph shows: its words, its first word, how it ends and whether it is a list."""
    text = "\n".join(paragraph.lines).strip()
    words = WORDS.findall(text.lower())
    return [*set(words), f"^{words[0] if words else ''}", f"end {text[-1:] if text[-1:] in '?!.' else ''}", f"list {text[:2] in ('- ', '* ')}"]


@dataclass(frozen=True)
class SpeakerModel:
    """Log-probabilities of first states, of state changes, and of signs by state against all states.

    ``change`` holds for marked paragraphs and ``unmarked`` for the others,
    which go on with the turn before or open another speaker's.
    """

    first: np.ndarray
    change: np.ndarray
    unmarked: np.ndarray
    signs: dict[str, np.ndarray]

    def scores(self, found: list[Paragraph]) -> np.ndarray:
        """How well each state explains each paragraph. A marker settles the state."""
        rows = np.zeros((len(found), len(STATES)))
        for i, p in enumerate(found):
            if p.role:
                rows[i] = [0.0 if state == (p.role, True) else -np.inf for state in STATES]
            else:
                rows[i] = sum(self.signs[s] for s in signs(p) if s in self.signs)
        return rows

    def decode(self, scores: np.ndarray) -> list[int]:
        """The best state of every paragraph, by Viterbi."""
        best, back = self.first + scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + (self.change if np.isinf(row).any() else self.unmarked)
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        states = [int(best.argmax())]
        for step in reversed(back):
            states.append(int(step[states[-1]]))
        return states[::-1]


def sure_states(found: list[Paragraph]) -> list[int | None]:
    """The states that need no model: of marked paragraphs, and of the others if the markers take turns throughout."""
    marked = [p.role for p in found if p.role and p.role != "system"]
    complete = bool(found) and found[0].role is not None and all(a != b for a, b in zip(marked, marked[1:], strict=False))
    states, role = [], None
    for p in found:
        role = p.role or role
        states.append(STATES.index((role, p.role is not None)) if p.role or complete else None)
    return states


def state_changes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chances of first states, and of changes to marked and to unmarked paragraphs.

    A turn goes on with its own role, or another role's turn opens. Only a
    marker can open a second turn of the same role.
    """
    first = np.array([{"user": 0.9, "assistant": 0.05, "system": 0.05}[role] if opens else 1e-9 for role, opens in STATES])
    change = np.full((len(STATES), len(STATES)), 1e-9)
    for i, (role, _) in enumerate(STATES):
        for j, (following, opens) in enumerate(STATES):
            if not opens:
                change[i, j] = 0.3 if following == role else 1e-9
            else:
                change[i, j] = 0.02 if following == role else 0.01 if following == "system" else 0.6
    change = np.log(change / change.sum(axis=1, keepdims=True))
    same = np.array([[opens and following == role for following, opens in STATES] for role, _ in STATES])
    return np.log(first / first.sum()), change, np.where(same, -30.0, change)


def learn_speakers(transcripts: DataFrame, limit: int = TRAINING_TRANSCRIPTS) -> SpeakerModel:
    """Learn from at most ``limit`` transcripts (column ``text``), chosen by a hash of their text.

    Signs are counted by Spark; those seen a few times reach the driver. Without
    transcripts only markers and the order of turns decide.
    """
    model = None

    def seen(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found = paragraphs(text)
            states = model.decode(model.scores(found)) if model and found else sure_states(found)
            known = [(s, p) for s, p in zip(states, found, strict=True) if s is not None]
            out.append([{"state": s, "sign": sign} for s, p in known for sign in ["", *signs(p)]])
        return pd.Series(out)

    chosen = transcripts.where("text is not null").select("text").orderBy(F.xxhash64("text"), "text").limit(limit)
    for _ in range(ROUNDS):
        pairs = F.pandas_udf(seen, "array<struct<state:int,sign:string>>")(F.substring("text", 1, TRAINING_CHARACTERS))
        counted = chosen.select(F.inline(pairs)).groupBy("sign").pivot("state", list(range(len(STATES)))).count().na.fill(0)
        counts = {row[0]: np.array(row[1:], float) for row in counted.collect()}
        sizes = counts.pop("", np.zeros(len(STATES)))  # one for every paragraph
        share = lambda n: (n + PRIOR_PARAGRAPHS * n.sum() / sizes.sum()) / (sizes + PRIOR_PARAGRAPHS) / (n.sum() / sizes.sum())
        model = SpeakerModel(*state_changes(), {s: np.log(share(n)) for s, n in counts.items() if n.sum() >= LEAST_SEEN})
    return model


def parse(text: str | None, model: SpeakerModel) -> list[dict[str, str]]:
    """The turns of one transcript as role and content. Every marker opens a turn; empty turns are left out."""
    found = paragraphs(text)
    if not found:
        return []
    turns: list[tuple[str, list[str]]] = []
    for p, state in zip(found, model.decode(model.scores(found)), strict=True):
        role, opens = STATES[state]
        if opens or not turns:
            turns.append((role, []))
        turns[-1][1].extend(p.lines)
    joined = ((role, "\n".join(lines).strip()) for role, lines in turns)
    return [{"role": role, "content": content} for role, content in joined if content]


def render(turns: list[dict[str, str]]) -> str:
    """Turns in the ChatML form. Its delimiters inside a turn are broken up, so the text can be read back."""
    clean = lambda s: s.replace("<|im_", "<| im_")
    return "".join(f"<|im_start|>{t['role']}\n{clean(t['content'])}<|im_end|>\n" for t in turns)


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """All columns of ``transcripts`` but ``text``, with ``turns`` (role, content) and ``chat``, the canonical text.

    Columns named like the results are replaced. Null and blank transcripts
    have no turns and an empty chat. Transcripts of any length are decoded whole.
    Repeated rows are returned as often as they come.
    """

    def parsed(texts: pd.Series) -> pd.DataFrame:
        turns = [parse(t, model) for t in texts]
        return pd.DataFrame({"turns": turns, "chat": [render(t) for t in turns]})

    kept = [c for c in transcripts.columns if c.lower() not in ("text", "turns", "chat")]
    run = F.pandas_udf(parsed, "turns array<struct<role:string,content:string>>, chat string")
    return transcripts.select(*kept, run(F.col("text").cast("string")).alias("__parsed")).select(*kept, "__parsed.*")
