from __future__ import annotations

import hashlib
from collections import defaultdict

from contrail.llm.line_dedup import dedup_document_lines, drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(UPPER)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines
                if len(k := x.strip(SPACE).translate(UPPER)) < 20 or len(holders[k]) < 3
                or doc_id == max(holders[k])]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out.append((doc_id, len(lines), len(lines) - len(kept), digest))
    return sorted(out)


def test_matches_brute_force(documents, folder, spark):
    often, unicode_line = "A line that many documents repeat", "ÄÖ Überall dieselbe Zeile, ÜBERALL"
    rows = [(k, f"own text of document {k}\n  {often.upper() if k % 2 else often}\t\nshort") for k in range(40)]
    rows += [(k, f"{unicode_line}\n\n{unicode_line}\n") for k in range(40, 43)]
    rows += [(50, None), (51, ""), (52, "\n"), (53, "in two documents, not three"),
             (54, "in two documents, not three"), (55, "\n".join(f"line number {n} of a long text" for n in range(5000))),
             (56, f"{often}\x1f"), (60, often), (61, " " * 30)]
    path = folder(documents=documents(rows))
    found = dedup_document_lines(spark, path).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows)


def test_repeated_ids_null_ids_and_extra_columns(spark):
    line = "the same line in every document here"
    rows = [(1, line, "a"), (1, line, "a"), (1, line + "\nmore", "b"), (2, line, "c"), (None, line, "d")]
    table = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    kept = drop_repeated_lines(table).select("row.doc_id", "text", "row.dropped").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, "", "a"), (1, "", "a"), (1, "more", "b"), (2, line, "c"), (None, "", "d")], key=str)
    assert drop_repeated_lines(table.limit(0)).collect() == []
