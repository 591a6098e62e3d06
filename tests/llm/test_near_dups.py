from __future__ import annotations

import random
import re

from contrail.llm.near_dups import group_similar_documents, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets, root = {k: shingle_set(t) for k, t in rows}, {k: k for k, _ in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return {k: (len(sets[k]), find(k), find(k) == k) for k in ids}


def varied(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_brute_force(documents, folder, spark):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows = []
    for _ in range(60):
        base = text(rng.randrange(5, 400))
        rows += [varied(rng, base, rng.randrange(0, 1 + len(base) // 40)) for _ in range(rng.randrange(1, 5))]
    large, other = text(300), text(200)
    rows += [varied(rng, large, rng.randrange(0, 7)) for _ in range(150)]
    rows += [" ".join(other + text(60)) for _ in range(80)]
    rows += ["one two", "ONE\ttwo ", "É one", "é one", "", None, " \n", "x " * 3000, "word " * 4]
    rng.shuffle(rows)
    rows = [(k * 3 + 1, t) for k, t in enumerate(rows)]
    found = group_similar_documents(spark, folder(documents=documents(rows))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows)


def test_repeated_and_missing_ids(documents, folder, spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (9, "A B C D E F")]
    found = group_similar_documents(spark, folder(documents=documents(rows))).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 2, 5, True), (5, 2, 5, True), (None, 2, None, True), (9, 2, 5, False)], key=str)


def test_empty_table(documents, folder, spark):
    assert group_similar_documents(spark, folder(documents=documents([(1, "a")]).limit(0))).collect() == []


def test_pairs_under_a_shared_template_are_found(documents, spark):
    """Every document holds the template, so pairs meet in nodes of many other documents."""
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    template, rows = text(300), []
    for k in range(250):
        own = text(100)
        rows += [(2 * k, " ".join(template + own)), (2 * k + 1, " ".join(template + own[:62] + text(38)))]
    found = {r.doc_id: r.component_id for r in similar_documents(documents(rows), 0.8).collect()}
    assert found == {k: k - k % 2 for k in range(500)}
