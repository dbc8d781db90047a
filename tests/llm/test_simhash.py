"""Near copies by fingerprint, against brute force over all pairs."""

from __future__ import annotations

import random

import xxhash

from staylens.llm import simhash
from staylens.llm.components import connected_components
from tests.llm.support import documents, prose


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    """Smallest reachable index of each value, by searching all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            low = min(root[j] for j, b in enumerate(values) if near(a, b))
            if low < root[i]:
                root[i], changed = low, True
    return root


def test_documents_match_brute_force(spark):
    rnd = random.Random(5)
    texts = [None, "", " \n\t ", "one", "Two words", "No\xa0break É", prose(1) * 60]
    for k in range(12):
        base = prose(100 + k).split(" ")
        texts.append(" ".join(base))
        for _ in range(4):
            base = list(base)
            base[rnd.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
    texts += texts[8:14]
    got = simhash.near_duplicates(documents(spark, list(enumerate(texts)))).collect()
    assert len(got) == len(texts)
    fps = [plain_fingerprint(t) for t in texts]
    roots = components(fps, lambda a, b: (a ^ b).bit_count() <= 3)
    assert len(set(roots)) < len(set(fps))  # some links join different fingerprints
    for row in got:
        assert row["fingerprint"] == f"{fps[row['doc_id']]:016x}"
        assert row["component_id"] == roots[row["doc_id"]]


def test_links_find_every_pair_within_the_distance(spark):
    rnd = random.Random(9)
    values = {0, (1 << 64) - 1}
    for _ in range(25):
        value = rnd.getrandbits(64)
        values.add(value)
        for _ in range(6):
            value ^= 1 << rnd.randrange(64)
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fp long")
    for distance in (0, 1, 2, 3, 4):
        got = {frozenset((r["a"], r["b"])) for r in simhash.near_links(table, distance).collect()}
        want = {
            frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance
        }
        assert got == want


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (4, None), (1, 0)], "x long, y long")
    for local in (0, 20, 10_000):  # by rounds alone, by rounds and one task, by one task
        got = {r["node"]: r["root"] for r in connected_components(links, local).collect()}
        assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(links.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(5, prose(1)), (2, prose(1)), (9, prose(2)), (9, prose(2)), (7, None), (8, ""), (None, prose(2)), (None, prose(3))]
    table = documents(spark, rows)
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect()) == [
        (False, 2),
        (False, 7),
        (False, 9),
        (True, 0),
    ]
    assert simhash.drop_near_duplicates(table.limit(0)).count() == 0


def test_clashing_columns_are_ignored(spark):
    table = documents(spark, [(1, "a b c d"), (2, "a b c d")]).selectExpr("*", "'x' as fp", "'y' as component_id")
    assert {r["component_id"] for r in simhash.near_duplicates(table).collect()} == {1}
    assert simhash.drop_near_duplicates(table).columns == table.columns


def test_different_texts_under_one_id_all_stay(spark):
    # Document 4 has two texts, one of them a near copy of document 1; two documents have no id.
    rows = [(1, prose(1)), (4, prose(1)), (4, prose(2)), (4, prose(3)), (4, prose(3)), (None, prose(4)), (None, prose(5)), (None, prose(2))]
    kept = simhash.drop_near_duplicates(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    got = sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect()))
    assert got == sorted([(1, prose(1)), (4, prose(2)), (4, prose(3)), (0, prose(4)), (0, prose(5))])
