from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(documents, folder, spark):
    """The documents and the address in them are made up."""
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice("river stone cloud green walks under seven hills".split()) + str(rng.randrange(99))
                             for _ in range(90))
    banner = "subscribe to our weekly letter today"
    rows = [(k, f"{banner}\n{prose()}") if k % 3 else (k, prose().upper().replace(" ", "!! ")) for k in range(300)]
    copied = rows[1][1]
    rows += [(500, copied + " end"), (501, prose() + " mail a.person@host.example.org now"), (502, None), (503, "")]
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(200)], "doc_id long, quality int, toxic int")
    path = folder(documents=documents(rows), labels=labels)
    docs, seen = spark.read.parquet(f"{path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, path), "test")
        assert docs.columns == columns, name
        seen.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, single, masked = seen
    assert sum(k % 3 == 0 for k in good if k < 300) <= 5 and sum(k % 3 > 0 for k in good if k < 300) >= 195
    assert sum(banner in (t or "") for t in lines.values()) == 1
    assert 500 not in single and 1 in single and len(single) >= len(lines) - 3
    assert "[email]" in masked[501]
    packed = corpus_pipeline.pack(spark, docs, path)
    assert {r.doc_id for r in packed.collect()} == set(masked)


def test_copies_are_dropped_from_a_similarity_of_four_fifths(documents, spark):
    """Two changed words of a hundred leave 86 of 106 shingles shared, three leave 81 of 111."""
    words = [f"w{k}" for k in range(100)]
    changed = lambda *places: " ".join("new" if k in places else word for k, word in enumerate(words))
    docs = documents([(1, changed()), (2, changed(30, 60)), (3, changed(20, 45, 70))])
    assert {r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()} == {1, 3}


def test_one_row_of_repeated_rows_stays(documents, spark):
    text, other = " ".join(f"w{k}" for k in range(50)), " ".join(f"v{k}" for k in range(50))
    docs = documents([(7, text), (7, text), (None, text), (5, text), (None, other), (None, other), (8, None), (8, None)])
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(5, text), (None, other), (8, None), (8, None)], key=str)
