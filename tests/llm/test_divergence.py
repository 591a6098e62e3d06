from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from contrail.llm.divergence import audit_source_divergence, compare_sources
from contrail.llm.words import PATTERN


def brute_force(rows, top=200):
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(PATTERN, text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
        groups[lang or ""].add(source or "")
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(found, term):
            return 1 + 1_000_000_000 * (found[term] + 1) // (sum(found[t] for t in kept) + len(kept))

        shares = {s: {t: share(counts[lang, s], t) for t in kept} for s in sources}
        in_lang = {t: share(whole, t) for t in kept}
        for s in sources:
            pairs = [(o, sum((shares[s][t] - shares[o][t]) ** 2 // shares[o][t] for t in kept))
                     for o in sources if o != s]
            terms = [(t, (shares[s][t] - in_lang[t]) ** 2 // in_lang[t]) for t in kept
                     if counts[lang, s][t] and shares[s][t] > in_lang[t]]
            for part, found, size in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:size]
                out += [(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_matches_brute_force(documents, folder, spark):
    draw = random.Random(3)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)] + ["Äpfel", "äpfel", "日本", "\U0001f600x"]
    rows = []
    for k in range(240):
        source = draw.choice(["hot", "hot", "hot", "b", "c", None, ""])
        own = words[:150] if source == "hot" else words[100:]
        text = " ".join(draw.choice(own).upper() if draw.random() < 0.2 else draw.choice(own)
                        for _ in range(draw.randrange(40)))
        rows.append((k, text.replace(" ", draw.choice([" ", "-", "7", "\n", "\x7f"])), draw.choice(["en", "de", None]),
                     source, 0))
    rows += [(300, None, "en", "empty", None), (301, "", "xx", "alone", 0), (302, "once only", "xx", "other", 0),
             (303, "a long text " * 30_000, "de", "b", 0), rows[0], rows[0]]
    found = audit_source_divergence(spark, folder(documents=documents(rows))).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_ties_are_cut_in_byte_order(documents):
    rows = [(k, " ".join(f"t{chr(97 + j)}" for j in range(20)) if k < 3 else "other words here", "en", f"s{k // 3}", 0)
            for k in range(6)]
    found = compare_sources(documents(rows), top=7)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, top=7)


def test_clashing_names_and_empty_table(documents):
    rows = [(k, "same text in all", "en", f"s{k % 2}", 0) for k in range(4)]
    table = documents(rows).selectExpr("*", "1 AS term", "2 AS n", "3 AS places", "4 AS value", "5 AS kept")
    assert sorted(map(tuple, compare_sources(table).collect())) == brute_force(rows)
    assert compare_sources(documents(rows).limit(0)).collect() == []
