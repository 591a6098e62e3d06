from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm.outliers import COUNTS, check_document_quality, judge_documents, text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    return (len(lines), len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab \n\t\x1cé#", max_size=120))
def test_counts_match_plain_counting(text):
    assert text_counts(text) == plain_counts(text)


def test_junk_is_rejected_and_prose_kept(documents, folder, spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    prose = lambda: " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(40, 600)))
    rows = [(k, prose()) for k in range(600)]
    rows += [(k, " ".join(w + "%%%" for w in prose().split())) for k in range(600, 615)]
    rows += [(700, None), (701, "too short"), (702, "again and again " * 40), (1, "repeated id " + prose())]
    rows += [(800, prose(), None, None, 5), (801, "### " * 3000, None, "other", 5)]
    found = check_document_quality(spark, folder(documents=documents(rows))).collect()
    assert Counter((r.doc_id, *(r[c] for c in COUNTS[1:])) for r in found) == Counter(
        (row[0], *plain_counts(row[1] or "")[1:]) for row in rows)
    assert {r.doc_id for r in found if r.base_failed} == {700, 701, 702, 801}
    assert not any(r.kept for r in found if r.base_failed or 600 <= r.doc_id < 615)
    assert all(r.kept for r in found if r.doc_id < 600 or r.doc_id == 800)


def test_empty_table(documents, folder, spark):
    assert check_document_quality(spark, folder(documents=documents([(1, "a")]).limit(0))).collect() == []


def test_growing_groups_change_no_verdict(documents, spark):
    rng = random.Random(6)
    prose = lambda n: "\n".join(" ".join(f"w{rng.randrange(3000)}" for _ in range(12)) for _ in range(n))
    rows = [(k, prose(rng.randrange(8, 20))) for k in range(300)]
    text = prose(12)
    rows += [(500, text + "\n" + text.split("\n")[0]), (501, " ".join("%%%" + w for w in text.split()))]
    table = documents(rows)
    verdicts = lambda docs: {(r.doc_id, r.kept) for r in judge_documents(docs).select("doc_id", "kept").distinct().collect()}
    once = verdicts(table)
    assert (500, True) in once and (501, False) in once
    assert verdicts(table.crossJoin(spark.range(100).select())) == once
