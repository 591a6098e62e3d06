from __future__ import annotations

import numpy as np

from contrail.llm import vectors
from contrail.llm.vectors import group_similar_vectors


def brute_force(rows):
    good = {k: np.array(v, float) for k, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(good)
    unit = np.stack([good[k] / np.linalg.norm(good[k]) for k in ids])
    near = unit @ unit.T >= 0.9
    root = np.arange(len(ids))
    while (low := np.where(near, root, len(ids)).min(axis=1)).tolist() != root.tolist():
        root = low
    out = {k: (0, k, True) for k, _ in rows}
    return out | {k: (int(near[i].sum()) - 1, ids[root[i]], root[i] == i) for i, k in enumerate(ids)}


def test_matches_brute_force(folder, spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vectors, "FAN_OUT", 3)
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((60, 8))
    data = np.concatenate([centers[rng.integers(0, 60, 500)] + 0.25 * rng.standard_normal((500, 8)),
                           np.repeat(centers[:1], 40, axis=0), 3 * centers[:5]]).astype("f4")
    values = [v.tolist() for v in data] + [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7]
    rows = [(int(k) * 2, v) for k, v in zip(rng.permutation(len(values)), values)]
    path = folder(embeddings=spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_similar_vectors(spark, path).collect()}
    assert found == brute_force(rows)


def test_few_or_no_vectors(folder, spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    one = spark.createDataFrame([(4, [1.0, 2.0]), (None, [1.0, 2.0]), (4, [1.0, 2.0])], schema)
    found = vectors.similar_vectors(one).collect()
    assert sorted(map(tuple, found), key=str) == [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
    assert vectors.similar_vectors(one.limit(0)).collect() == []


def test_vectors_move_once_for_each_span(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 4)
    rows = np.random.default_rng(5).standard_normal((600, 8))
    near = rows[:1] + 0.05 * np.random.default_rng(6).standard_normal((60, 8))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate([*rows, *near])], "vec_id long, embedding array<double>")
    groups, spans = [], vectors.near_spans
    monkeypatch.setattr(vectors, "near_spans", lambda *args: groups.append(spans(*args).count()) or spans(*args))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.similar_vectors(table).collect()}
    assert found == brute_force([(k, v.tolist()) for k, v in enumerate([*rows, *near])])
    assert 0 < groups[0] <= vectors.SPANS * (vectors.SPANS + 1) // 2
