from __future__ import annotations

import random

import numpy as np

from contrail.llm.quality import (
    CHUNK_BYTES, FEATURES, SURE, both_views, classify_documents, gather_pseudo_labels, log_odds, score_document_quality)


def made_up(rng, good):
    words = [rng.choice(["alpha", "river", "stone", "cloud", "green", "walks"]) + str(rng.randrange(9)) for _ in range(80)]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_documents_are_told_apart(documents, folder, spark):
    rng = random.Random(6)
    rows = [(k, made_up(rng, k % 3 > 0)) for k in range(600)]
    toxic = {k for k in range(600) if k % 3 and k % 5 == 0}
    rows = [(k, text + " dreadful insult" * (k in toxic)) for k, text in rows] + [(900, None), (901, ""), (5, "again")]
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k in toxic)) for k in range(400)] + [(None, 1, 0), (7, None, None)],
                                   "doc_id long, quality int, toxic int")
    table = documents(rows).selectExpr("*", "1 AS good", "2 AS words", "3 AS page", "4 AS quality", "5 AS kept")
    found = score_document_quality(spark, folder(documents=table, labels=labels)).collect()
    assert len(found) == len(rows)
    held = [r for r in found if 400 <= r.doc_id < 600]
    right = sum(r.kept == (r.doc_id % 3 > 0 and r.doc_id not in toxic) for r in held)
    assert right >= 0.95 * len(held)


def test_without_labels_everything_stays(documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = classify_documents(documents([(1, "a b"), (2, None)]), labels).select("row.doc_id", "quality", "kept")
    assert sorted(map(tuple, found.collect())) == [(1, None, True), (2, None, True)]
    assert classify_documents(documents([(1, "a")]).limit(0), labels).collect() == []


def views_of(*texts):
    return [tuple(map(set, map(list, v))) for v in both_views(list(texts), ["en"] * len(texts), ["src"] * len(texts))]


def test_capitals_are_counted_over_the_whole_text():
    first, moved, none = views_of("Aaaaaaa" * 20, "aaaAaaa" * 20, "aaaaaaa" * 20)
    assert first[1] == moved[1] != none[1]


def test_features_do_not_depend_on_the_texts_read_together():
    texts = [None, "", " ", "Stone (stones), STONE!", "(!)", "\u00c4pfel \u65e5\u672c\u8a9e 7%", "a\n\na\nb", "x" * CHUNK_BYTES,
             "many words " * (CHUNK_BYTES // 8), "last one."]
    together = views_of(*texts)
    assert together == [views_of(t)[0] for t in texts]
    assert not together[0][0] and not together[2][0]
    stone, short = views_of("Stone (stones), STONE!", "stone")
    assert short[0] < stone[0] and len(short[0]) == 2 and len(stone[0]) == 5
    assert views_of("a\na\nb\nc")[0][1] != views_of("a\nd\nb\nc")[0][1]


def test_all_other_documents_teach_the_other_view(documents, spark):
    rng = random.Random(3)
    rows = [(k, made_up(rng, k % 2)) for k in range(50)] + [(None, None), (60, ""), (1, made_up(rng, True))]
    weights = [np.zeros(FEATURES + 1) for _ in range(2)]
    for view in weights:
        view[:FEATURES] = np.random.default_rng(1).normal(0, 2, FEATURES)
    table = documents(rows)
    counts = gather_pseudo_labels(table.repartition(5), weights)
    wanted = np.zeros((2, 2, FEATURES + 1))
    for row in table.collect():
        views = next(both_views([row.text], [row.lang], [row.source]))
        for v in (0, 1):
            score = weights[v][-1] + weights[v][views[v]].sum()
            if abs(score) >= np.log(SURE / (1 - SURE)):
                for feature in [*views[1 - v], FEATURES]:
                    wanted[1 - v, int(score > 0), feature] += 1
    assert wanted.any() and (counts == wanted).all()


def test_log_odds_follow_the_counts_and_say_nothing_of_unseen_features():
    taught = np.zeros((2, FEATURES + 1))
    assert not log_odds(taught).any()
    taught[:, [3, 4, FEATURES]] = [[9, 0, 10], [1, 20, 40]]
    odds = log_odds(taught)
    assert odds[3] < 0 < odds[4] and abs(odds[5]) < 1e-12
