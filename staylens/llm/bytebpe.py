"""Byte-level BPE: the ids of whole texts, and exact token counts of every prefix.

A byte-level BPE tokenizer first splits a text by a pattern whose pieces never
run from a non-blank character into a blank one. A text can therefore be cut
before every run of blanks and each chunk counted alone: the counts add up to
that of the whole text. Natural text repeats its chunks, so each worker keeps
what it has worked out for them.

The number of tokens of every prefix comes from dynamic programming. A
tokenization is the one BPE gives exactly when each two neighbouring tokens
are what BPE gives for their joined bytes. The last token of a prefix is thus
the one token ending there that fits the last token of the prefix before it,
and the count is that prefix's count plus one. What is known of one word serves
all words that begin like it.
"""

from __future__ import annotations

import json
import re
from itertools import accumulate

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Unicode white space, as the tokenizers' split pattern understands \s.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(rf"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
# The same chunks, found faster, in texts without the separators that only
# Python counts as white space.
PLAIN_CHUNKS = re.compile(r"\s*\S+|\s+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
LEADING_BLANKS = re.compile(f"[{BLANK}]*")
# The published split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
)
# The same pattern as Rust libraries read it.
RUST_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Chunks kept per worker, about 150 MB, and the longest chunk worth keeping.
KEPT_CHUNKS = 600_000
KEPT_LENGTH = 48
# Beginnings of words kept per worker, about 150 MB.
KEPT_BEGINNINGS = 800_000
KEPT_PAIRS = 1_000_000


def chunks(text: str) -> list[str]:
    """The text cut before every run of blanks."""
    return (CHUNKS if any(s in text for s in SEPARATORS) else PLAIN_CHUNKS).findall(text)


def byte_symbols() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files: itself where printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The tokens of a byte-level ``tokenizers`` JSON file, as bytes."""

    def __init__(self, spec: str):
        """``spec`` is the text of the file."""
        content = json.loads(spec)
        model, symbols = content["model"], byte_symbols()
        raw = lambda token: bytes(symbols[c] for c in token)
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.ids = {raw(token): i for token, i in model["vocab"].items() if token not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(raw(a), raw(b)) for a, b in merges]


class Encoder:
    """The ids of whole texts, special strings included."""

    def __init__(self, spec: str):
        vocabulary = Vocabulary(spec)
        merged = [vocabulary.ids[a + b] for a, b in vocabulary.merges]
        if any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
            raise ValueError("the vocabulary does not list its tokens in the order of its merges")
        self.spec = spec
        self.fast = tiktoken.Encoding(
            "byte-level", pat_str=RUST_PIECES, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special
        )

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern matcher refuses runs of about a million blanks
            ids = np.array(Tokenizer.from_str(self.spec).encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()


class ChunkTotals(dict[str, int]):
    """Tokens of each chunk, counted when first asked for."""

    def __init__(self, counter: PrefixCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, chunk: str) -> int:
        total = sum([self.counter.piece(p.encode("utf-8"))[-1] for p in PIECES.findall(chunk)])
        if len(chunk) <= KEPT_LENGTH:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[chunk] = total
        return total


class PrefixCounter:
    """Exact token counts of all prefixes of a text, for one byte-level BPE vocabulary."""

    def __init__(self, spec: str):
        """``spec`` is the text of a ``tokenizers`` JSON file."""
        vocabulary = Vocabulary(spec)
        self.ids, self.special = vocabulary.ids, vocabulary.special
        self.ranks = {pair: i for i, pair in enumerate(vocabulary.merges)}
        # Every ending of a token: a search for the tokens that end somewhere stops at the first miss.
        self.endings = {token[i:] for token in self.ids for i in range(len(token))}
        self.stable: dict[tuple[bytes, bytes], bool] = {}
        self.kept: dict[str, list[int]] = {}
        self.totals = ChunkTotals(self)
        # Counts and last tokens of a word that begins so.
        self.begun: dict[bytes, tuple[list[int], list[bytes]]] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """Plain BPE: join the neighbouring pair of lowest rank until none is left."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (lowest := min(ranks)) < none:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), none)
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), none)
        return parts

    def fits(self, before: bytes, token: bytes) -> bool:
        """Whether BPE leaves ``before`` and ``token`` as they are when they stand together."""
        fits = self.merge(before + token) == ([before, token] if before else [token])
        if len(self.stable) >= KEPT_PAIRS:
            self.stable.clear()
        self.stable[before, token] = fits
        return fits

    def piece(self, data: bytes) -> list[int]:
        """Token counts after 0, 1, ... bytes of one piece of the split pattern."""
        counts, last, begun = [0], [b""], self.begun
        keep = len(data) <= KEPT_LENGTH
        if keep:
            for known in range(len(data), 0, -1):
                if found := begun.get(data[:known]):
                    counts = found[0][: known + 1]
                    if known == len(data):
                        return counts
                    last = found[1][: known + 1]
                    break
            if len(begun) >= KEPT_BEGINNINGS:
                begun.clear()
        ids, endings, stable = self.ids, self.endings, self.stable
        own = counts, last
        for end in range(len(counts), len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = data[start:end]
                if token in ids:
                    before = last[start]
                    fits = stable.get((before, token))
                    if fits or (fits is None and self.fits(before, token)):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
                elif token not in endings:
                    raise ValueError(f"the vocabulary cannot encode {data!r}")
            if keep:
                begun[data[:end]] = own
        return counts

    def characters(self, piece: str) -> list[int]:
        """Token counts after 1, 2, ... characters of one piece."""
        counts = self.piece(piece.encode("utf-8"))
        if len(counts) == len(piece) + 1:
            return counts[1:]
        return [counts[i] for i in accumulate(len(c.encode("utf-8")) for c in piece)]

    def chunk(self, text: str) -> list[int]:
        """Token counts after 1, 2, ... characters of one chunk, each as if the text ended there."""
        found = self.kept.get(text)
        if found is not None:
            return found
        counts: list[int] = []
        for piece in PIECES.findall(text):
            done = counts[-1] if counts else 0
            own = self.characters(piece)
            if piece in LONG_CONTRACTIONS:
                own[1] = 2  # cut after its first letter it is a mark and a letter
            counts += [done + n for n in own]
        blanks = LEADING_BLANKS.match(text).end()
        if 1 < blanks < len(text):
            # A text that ends after these blanks holds them as one piece.
            counts[blanks - 1] = self.characters(text[:blanks])[-1]
            # Where the text goes on, the last blank is a piece of its own or opens the next.
        if len(text) <= KEPT_LENGTH:
            if len(self.kept) >= KEPT_CHUNKS:
                self.kept.clear()
                self.stable.clear()
            self.kept[text] = counts
        return counts

    def parts(self, text: str) -> list[str]:
        """The text cut at special strings, which stand in the list themselves."""
        if not any(s in text for s in self.special):
            return [text]
        pattern = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        return [p for p in regex.split(f"({pattern})", text) if p]

    def total(self, text: str) -> int:
        """Tokens of the whole text: the last counts of its pieces."""
        return sum(
            1 if part in self.special else sum(map(self.totals.__getitem__, chunks(part))) for part in self.parts(text)
        )

    def prefixes(self, text: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of the text.

        Inside a special string the prefix holds only its beginning, which is
        ordinary text and is counted with the characters before it.
        """
        out: list[int] = []
        before = ""
        done = 0
        for part in self.parts(text):
            if part in self.special:
                opening = self.prefixes_plain(before + part[:-1])[len(before) :]
                out += [done + n for n in opening]
                done += (self.total(before) if before else 0) + 1
                out.append(done)
                before = ""
            else:
                out += [done + n for n in self.prefixes_plain(part)]
                before = part
        return out

    def prefixes_plain(self, text: str) -> list[int]:
        out: list[int] = []
        done = 0
        for c in chunks(text):
            counts = self.chunk(c)
            out += [done + n for n in counts]
            done += counts[-1]
        return out
