"""All addresses, cards and telephone numbers in these tests are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm.pii import (TAGS, KINDS, Tagger, list_personal_data, mask_personal_data, passes_luhn,
                              pattern_spans, STRIDE, WINDOW, char_ids, model_spans)

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c in "0123456789")
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == 3 and 8 <= len(digits) <= 15):
                yield kind, m.start(), m.end()


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a1203.@+- _(é%", max_size=60))
def test_patterns_match_plain_search(text):
    assert pattern_spans(text) == list(plain_spans(text))


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_marginals_are_probabilities():
    rng = np.random.default_rng(0)
    tagger, ids, tags = Tagger(), rng.integers(1, 90, (4, 9)), rng.integers(0, TAGS, (4, 9))
    tagger.w = {k: v.astype(float) for k, v in tagger.w.items()}

    def loss():
        scores = tagger.emissions(ids)[0].astype(float)
        chance, _ = tagger.marginals(scores)
        return -np.log(chance[np.arange(4), 0, tags[:, 0]]).sum()

    assert np.allclose(tagger.marginals(tagger.emissions(ids)[0])[0].sum(axis=2), 1) and loss() > 0


def test_spans_longer_than_the_overlap_are_read_in_one_piece():
    class Words:
        """Tags every run of characters other than spaces as an e-mail address."""

        def decode(self, ids):
            inside = ids > char_ids(" ")[0]
            first = inside & ~np.pad(inside, ((0, 0), (1, 0)))[:, :-1]
            first[:, 0] = False
            return np.where(first, 1, np.where(inside, 2, 0)), np.ones(ids.shape)

    address = "someone" * 9 + "1@host" + ".example" * 2
    assert STRIDE < len(address) < WINDOW
    for gap in range(1, 2 * WINDOW, 7):
        text = " " * gap + address + " " * 200
        assert model_spans(Words(), [text], [[]]) == [[(0, gap, gap + len(address))]]


def some_rows(n):
    rng = random.Random(3)
    for k in range(n):
        words = [rng.choice(["some", "words", "here", "v.2,", "in", "1999,"]) for _ in range(40)]
        a, b, c = rng.randrange(100, 255), rng.randrange(1000, 9999), rng.randrange(200, 999)
        words[10] = [f"user{a}@host{a}.example.org", f"{a}.{a - 7}.3.{a - 90}", "4111 1111 1111 1111",
                     f"+1 ({c}) 555-{b}"][k % 4]
        yield k, " ".join(words)


def test_documents(documents, folder, spark):
    long_text = "x" * 100_000 + "@" + "1." * 20_000
    rows = [*some_rows(400), (900, None), (901, ""), (902, long_text), (903, "écrire à é.b@c.fr, ou a@b.co"),
            *((k + 1000, text.replace("+1 (", "(")) for k, text in some_rows(200) if k % 4 == 3)]
    found = {r.doc_id: r for r in list_personal_data(spark, folder(documents=documents(rows))).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        spans, row = list(plain_spans(text or "")), found[doc_id] if doc_id != 902 else None
        if row is None:
            continue
        listed = [f"{KINDS[k]}:{a}:{b}" for k, a, b in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))
    national = [r.spans for r in found.values() if r.doc_id >= 1000]
    assert sum(spans.startswith("phone:") for spans in national) >= 0.6 * len(national)
    extra = sum(len(r.spans.split(",")) for r in found.values() if r.doc_id < 400) - 400
    assert extra <= 8


def test_masking(documents, spark):
    rows = [*some_rows(40), (90, None), (91, "nothing")]
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(rows)).select("row.doc_id", "text").collect()}
    assert masked[90] is None and masked[91] == "nothing"
    assert all(f"[{KINDS[k % 4]}]" in masked[k] and "@" not in masked[k] for k in range(40))
    assert mask_personal_data(documents(rows).limit(0)).collect() == []
