"""Frequent phrases (collocations) by Rabin-Karp fingerprints.

Texts are read as bytes. A prefix polynomial over the bytes hashes every word,
and one over the word hashes every phrase of up to four words, a whole chunk of
text at a time. Spark adds up the fingerprints, at first shortened ones, whose
sums can only be too high. A phrase can only be frequent if all shorter phrases
in it are, so words are counted first, then pairs of frequent words, then longer
phrases of frequent pairs; a Bloom filter of bounded size tells the tasks which
those are and can only let more through.

The fingerprints that remain are added up in full, each with a pointer to one
occurrence. Only there is text read back. Every fingerprint has a second hash, whose smallest and largest
value over all occurrences must equal that of the text. If they don't, two
phrases share the fingerprint, and its phrases are counted by their text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.bloom import build_filter
from staylens.llm.rolling import BASES, mixed, range_hashes
from staylens.operators.joins import sized_join
from staylens.session import shared_dir

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2_000
# A phrase gives way to a longer one with at least this percentage of its occurrences.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"
# Bytes of text hashed at a time; a task needs about 100 times as much memory.
CHUNK_BYTES = 1 << 21
# Most phrases whose places are sent to all tasks that read text back.
BROADCAST_PHRASES = 1_000_000
# Parts of each language that are ranked on their own before its last ranking.
RANKING_PARTS = 16
# What the first counts keep of a fingerprint: 40 bits.
SHORT = np.uint64(0xFFFFFFFFFF000000)
# A pointer is the upper bits of a row's key, then the first byte of the phrase times eight plus its words.
PLACE_BITS = 30

BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANK, BREAK = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(BREAKS)] = BREAK
# Bytes as hashed: from 1, and with A to Z as a to z.
CODE = np.array([b + 1 + 32 * (65 <= b <= 90) for b in range(256)], np.uint64)
PHRASE = [re.compile(rb"(?:[^ \t.,;:!?\n-\r]+[ \t]*){%d}" % n) for n in range(MAX_WORDS + 1)]


class Words:
    """The words of one chunk of text: where they start, which piece and row they are in, and their two hashes."""

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        """``edges`` has the first byte of each row's text within ``data``, and the end of the last."""
        kind = KIND[data]
        first = np.zeros(len(data) + 1, bool)  # first bytes of rows
        first[edges] = True
        inside = np.concatenate([[False], kind == 0, [False]])
        self.start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        self.piece = np.cumsum((kind == BREAK) | first[:-1], dtype=np.int64)[self.start]
        self.row = np.searchsorted(edges, self.start, side="right") - 1
        codes = CODE[data]
        self.hashes = [range_hashes(codes, self.start, end, base) for base in BASES]

    def phrases(self, size: int, salt: np.ndarray, bits: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first word, fingerprint and second hash (31 bits) of each phrase of ``size`` words within a piece.

        ``salt`` is added per row, so that equal phrases of different languages
        differ. Fewer ``bits`` make fingerprints collide.
        """
        count = max(0, len(self.start) - size + 1)
        at = np.arange(count)[self.piece[:count] == self.piece[size - 1 :]] if count else np.zeros(0, np.int64)
        own = salt[self.row[at]] + np.uint64(size)
        one, two = (mixed(range_hashes(h, at, at + size, b) + own) for h, b in zip(self.hashes, BASES, strict=True))
        return at, one & np.uint64((1 << 64) - (1 << (64 - bits))), two >> np.uint64(33)


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, offset in its text, bytes and row edges of each chunk of a column of binary texts.

    A text longer than a chunk is cut after a break, where no phrase can cross.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole is not None else np.zeros(0, np.uint8)
    row, at, last = 0, int(offsets[0]), int(offsets[-1])
    while at < last:
        row = int(np.searchsorted(offsets, at, side="right")) - 1
        end = int(offsets[np.searchsorted(offsets, at + CHUNK_BYTES, side="right") - 1])
        if end <= at:
            end, look = int(offsets[row + 1]), at + CHUNK_BYTES
            breaks = np.flatnonzero(KIND[data[at:look]] == BREAK)
            while not len(breaks) and look < end:
                breaks = np.flatnonzero(KIND[data[look : look + CHUNK_BYTES]] == BREAK) + (look - at)
                look += CHUNK_BYTES
            if len(breaks):
                end = at + int(breaks[-1]) + 1
        inner = offsets[(offsets > at) & (offsets < end)]
        yield row, at - int(offsets[row]), data[at:end], np.concatenate([[at], inner, [end]]) - at
        at = end


def scan(texts: DataFrame, schema: str, columns: Callable[[Words, dict], list[np.ndarray] | None]) -> DataFrame:
    """Run ``columns`` on the words of every chunk; its arrays become the columns of ``schema``.

    The second argument holds the chunk's ``lang_key``, ``row_key`` and ``data``, and the ``offset`` of its first text.
    """
    names = [part.split(" ")[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in ("lang_key", "row_key")}
            for row, offset, data, edges in chunks(batch.column("text")):
                own = {k: v[row : row + len(edges)] for k, v in keys.items()}
                found = columns(Words(data, edges), {**own, "data": data, "offset": offset, "edges": edges})
                if found is not None and len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=names)

    return texts.select("lang_key", "row_key", "text").mapInArrow(run, schema)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, where each distinct one starts in it, and how often it occurs."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(keys)])
    return order, first, np.diff(np.append(first, len(keys)))


def salts(own: dict) -> np.ndarray:
    """The language of each row as a number to add to its fingerprints."""
    return own["lang_key"].astype(np.int64).view(np.uint64)


def hashed_texts(documents: DataFrame) -> DataFrame:
    """``lang``, ``lang_key``, ``row_key`` and ``text`` (bytes) of every document."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        lang.alias("lang"),
        F.xxhash64(lang).alias("lang_key"),
        F.xxhash64(F.col("doc_id").cast("string"), lang, text).alias("row_key"),
        text.cast("binary").alias("text"),
    )


def frequent_filter(counted: DataFrame, size: int, min_count: int):
    """The frequent fingerprints ``fp`` of one phrase size as a broadcast filter, in the shard of that number."""
    frequent = counted.where(F.col("n") >= min_count).select(F.lit(size).alias("shard"), F.col("fp").alias("key"))
    return counted.sparkSession.sparkContext.broadcast(build_filter(frequent))


def linked(held: np.ndarray, at: np.ndarray, words: int, size: int) -> np.ndarray:
    """Per phrase start ``at``, whether all ``size`` neighbouring shorter phrases from there on are ``held``."""
    ok = np.zeros(words + size, bool)
    ok[at] = held
    every = ok[:words].copy()
    for k in range(1, size):
        every &= ok[k : words + k]
    return every


def sums(keys: np.ndarray) -> list[np.ndarray]:
    """Each distinct shortened fingerprint and how often it occurs."""
    order, first, n = grouped(keys & SHORT)
    return [(keys[order[first]] & SHORT).view(np.int64), n]


def count_words(texts: DataFrame, bits: int) -> DataFrame:
    """Occurrences ``n`` of each word's fingerprint by language."""

    def columns(words: Words, own: dict) -> list[np.ndarray] | None:
        at, fp, _ = words.phrases(1, salts(own), bits)
        lang, parts = own["lang_key"][words.row[at]], []
        for key in np.unique(lang):
            found, n = sums(fp[lang == key])
            parts.append([np.full(len(n), key), found, n])
        return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else None

    return scan(texts, "lang_key long, fp long, n long", columns).groupBy("lang_key", "fp").agg(F.sum("n").alias("n"))


def possible_phrases(words: Words, own: dict, filters: list, bits: int) -> Iterator[tuple]:
    """Size, first words, fingerprints and second hashes of the phrases that may be frequent.

    ``filters`` has what is known so far: the frequent words, then pairs, then
    longer phrases. Phrases are found up to one step beyond it.
    """
    salt, held, at = salts(own), None, None
    for size in range(1, (2, 3, MAX_WORDS + 1, MAX_WORDS + 1)[len(filters)]):
        starts, fp, check = words.phrases(size, salt, bits)
        possible = np.ones(len(starts), bool)
        if size > 1:  # all words, or all pairs, of the phrase are frequent
            possible = linked(held, at, len(words.start), 2 if size == 2 else size - 1)[starts]
        if len(filters) >= min(size, 3):
            possible &= filters[min(size, 3) - 1].value.may_hold(min(size, 3), fp & SHORT)
        if size < 3:
            held, at = possible, starts
        yield size, starts[possible], fp[possible], check[possible]


def count_longer(texts: DataFrame, filters: list, bits: int) -> DataFrame:
    """Occurrences ``n`` of the fingerprints one step beyond ``filters``: pairs, or phrases of three and more words."""

    def columns(words: Words, own: dict) -> list[np.ndarray]:
        return sums(np.concatenate([fp for size, _, fp, _ in possible_phrases(words, own, filters, bits) if size > len(filters)]))

    return scan(texts, "fp long, n long", columns).groupBy("fp").agg(F.sum("n").alias("n"))


def locate_phrases(texts: DataFrame, filters: list, min_count: int, bits: int) -> DataFrame:
    """Frequent fingerprints ``fp``: ``n``, the range ``low`` to ``high`` of the second hash, and a ``pointer``.

    The smallest pointer of all occurrences stays. As row keys are hashes, the
    pointers spread over all parts of the table.
    """

    def columns(words: Words, own: dict) -> list[np.ndarray] | None:
        parts = []
        for size, at, fp, check in possible_phrases(words, own, filters, bits):
            if not len(at):
                continue
            row = words.row[at]
            place = (words.start[at] - own["edges"][row] + np.where(row == 0, own["offset"], 0)) * 8 + size
            # A place beyond the reach of a pointer becomes 0, which no phrase has.
            pointer = own["row_key"][row] >> PLACE_BITS << PLACE_BITS | np.where(place >> PLACE_BITS, 0, place)
            order, first, n = grouped(fp)
            check, pointer = check[order].astype(np.int64), pointer[order]
            bounds = [np.minimum.reduceat(check, first), np.maximum.reduceat(check, first), np.minimum.reduceat(pointer, first)]
            parts.append([fp[order[first]].view(np.int64), n, *bounds])
        return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else None

    merged = scan(texts, "fp long, n long, low long, high long, pointer long", columns).groupBy("fp").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("pointer").alias("pointer")
    )
    return merged.where(F.col("n") >= min_count)


def phrase_at(text: bytes, place: int) -> bytes:
    """The phrase at a place of a text in lower case, its words joined by single spaces; empty if none is there."""
    found = PHRASE[place % 8].match(text, place // 8) if place % 8 <= MAX_WORDS else None
    return b" ".join(found[0].split()) if found else b""


def read_phrases(texts: DataFrame, located: DataFrame, bits: int) -> DataFrame:
    """``fp``, ``lang``, ``phrase``, ``a`` of the located fingerprints whose text accounts for all occurrences."""
    place = F.col("pointer").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("place")
    places = located.groupBy(F.shiftright("pointer", PLACE_BITS).alias("row")).agg(
        F.collect_list(F.struct("fp", "n", "low", "high", place)).alias("places")
    )
    if located.count() <= BROADCAST_PHRASES:
        places = F.broadcast(places)
    schema = "fp long, lang string, phrase string, a long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in range(batch.num_rows):  # a text at a time, as each may hold many phrases
                lang, key, text, places = (batch.column(c)[one].as_py() for c in ("lang", "lang_key", "text", "places"))
                found = [phrase_at(text.lower(), p["place"]) for p in places]
                words = Words(np.frombuffer(b"\n".join(found), np.uint8), np.array([0, len(b"\n".join(found))]))
                salt = np.array([key], np.int64).view(np.uint64)
                first = np.cumsum([0, *[len(f.split()) for f in found]])
                right = np.zeros(len(places), bool)
                for size in range(1, MAX_WORDS + 1):
                    at, fp, check = words.phrases(size, salt, bits)
                    known = dict(zip(at.tolist(), zip(fp.view(np.int64).tolist(), check.tolist(), strict=True), strict=True))
                    for i, p in enumerate(places):
                        if p["place"] % 8 == size:
                            right[i] = known.get(int(first[i])) == (p["fp"], p["low"]) and p["low"] == p["high"]
                rows = [(p["fp"], lang, f.decode("utf-8", "replace"), p["n"]) for p, f, r in zip(places, found, right, strict=True) if r]
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["fp", "lang", "phrase", "a"])

    rows = texts.join(places, F.shiftright("row_key", PLACE_BITS) == places["row"]).select("lang", "lang_key", "text", "places")
    return rows.mapInArrow(run, schema).dropDuplicates(["fp"])  # rows may be repeated or share the bits of their key


def recount(texts: DataFrame, doubtful: DataFrame, filters: list, min_count: int, bits: int) -> DataFrame:
    """``lang``, ``phrase``, ``a`` of the frequent phrases behind shared fingerprints, counted by their text."""
    shared = texts.sparkSession.sparkContext.broadcast(build_filter(doubtful.select(F.lit(0).alias("shard"), F.col("fp").alias("key"))))

    def columns(words: Words, own: dict) -> list[np.ndarray] | None:
        text, counts = own["data"].tobytes().lower(), Counter()
        for size, at, fp, _ in possible_phrases(words, own, filters, bits):
            chosen = shared.value.may_hold(0, fp)
            for i, key in zip(at[chosen].tolist(), fp[chosen].view(np.int64).tolist(), strict=True):
                counts[int(own["lang_key"][words.row[i]]), key, phrase_at(text, int(words.start[i]) * 8 + size).decode("utf-8", "replace")] += 1
        if not counts:
            return None
        lang, fp, phrase = zip(*counts, strict=True)
        return [np.array(lang), np.array(fp), np.array(phrase, object), np.array(list(counts.values()))]

    counted = scan(texts, "lang_key long, fp long, phrase string, a long", columns).join(doubtful.select("fp"), "fp", "left_semi")
    names = texts.groupBy("lang_key").agg(F.min("lang").alias("lang"))
    totals = counted.groupBy("lang_key", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)
    return totals.join(F.broadcast(names), "lang_key").select("lang", "phrase", "a")


def count_phrases(documents: DataFrame, min_count: int = MIN_COUNT, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to 4 words that occur ``min_count`` times in a language, and the words of each language.

    The first table has ``lang``, ``phrase`` and ``a``, the second ``lang_key`` and ``n``.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = hashed_texts(documents)
    words = count_words(texts, bits).checkpoint()
    sizes = words.groupBy("lang_key").agg(F.sum("n").alias("n"))
    filters = [frequent_filter(words, 1, min_count)]
    for size in (2, 3):
        counted = count_longer(texts, filters, bits).where(F.col("n") >= min_count).checkpoint()
        filters.append(frequent_filter(counted, size, min_count))
    located = locate_phrases(texts, filters, min_count, bits).checkpoint()
    verified = read_phrases(texts, located, bits).checkpoint()
    counted = verified.select("lang", "phrase", "a")
    doubtful = located.join(verified, "fp", "left_anti")
    if not doubtful.isEmpty():
        counted = counted.unionByName(recount(texts, doubtful, filters, min_count, bits)).checkpoint()
    return counted, sizes


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language whose parts mostly occur together.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of the two parts at its weakest cut, the language's
    words ``n`` and ``score``, which is 1,000,000 when the parts never occur
    apart. Phrases have 2 to 4 words and don't cross punctuation or lines. One
    that mostly stands within a longer one is left out.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; other columns are
    ignored. Null and empty texts have no words; a null ``lang`` is ``und``.
    Repeated rows count as often as they come, and an empty table gives an
    empty result. ``bits`` shortens the fingerprints, for tests of collisions.
    """
    counted, sizes = count_phrases(documents, min_count, bits)
    key = lambda phrase: F.concat(F.col("lang"), F.lit("\n"), phrase)
    words = F.split("phrase", " ")
    candidates = counted.withColumn("words", words).where(F.size("words") > 1)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cut = lambda k: F.struct(k.alias("k"), key(part(F.lit(1), k)).alias("first"), key(part(k + 1, F.size("words") - k)).alias("rest"))
    cuts = candidates.select("lang", "phrase", "a", F.inline(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut)))
    parts = counted.select(key(F.col("phrase")).alias("part"), F.col("a").alias("part_count"))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = sized_join(cuts, parts, side, "part", "left").drop("part", side).withColumnRenamed("part_count", count)
    cuts = cuts.withColumn("score", F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_SCALE}) div (l + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))

    inner = lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: part(start, size))
    longer = candidates.where(F.size("words") > 2).select("lang", "a", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), inner))).alias("phrase"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    free = F.col("within").isNull() | (F.col("within").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * ABSORBED_PERCENT)
    kept = scored.join(longest, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "weakest.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part_of = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(part_of)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), F.xxhash64(ranked["lang"]) == sizes["lang_key"]).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
