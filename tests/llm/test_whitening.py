from __future__ import annotations

import math

import numpy as np
import pytest

from contrail.llm.whitening import (
    add_product, combine, combined_spectrum, empty_spectrum, partition_spectra, whiten_embeddings, whiten_vectors)

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("kind", ["plain", "repeated", "flat", "scaled"])
def test_updates_give_the_eigenvalues_of_the_scatter(kind):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(60, 8))
    if kind == "repeated":
        rows = np.repeat(rows[:5], 12, axis=0)
    if kind == "flat":
        rows[:, 3:] = np.round(rows[:, 3:4])
    if kind == "scaled":
        rows *= 10.0 ** -np.arange(8)
    values, vectors = np.zeros(8), np.eye(8)
    for row in rows:
        values, vectors = add_product(values, vectors, row)
    scatter = rows.T @ rows
    assert np.allclose(values, np.linalg.eigvalsh(scatter), atol=1e-12 * np.trace(scatter))
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, scatter, atol=1e-11 * np.trace(scatter))


def test_blocks_combine_to_the_whole():
    rows, total = np.random.default_rng(2).normal(3, 1, size=(100, 5)), empty_spectrum(5)
    for part in np.split(rows, [1, 30, 31]):
        total = combine(total, len(part), part.mean(axis=0), part - part.mean(axis=0))
    assert np.allclose(total.values / 100, np.linalg.eigvalsh(np.cov(rows.T, ddof=0)))
    assert np.allclose(total.mean, rows.mean(axis=0))


def test_many_partitions_combine_in_levels(spark):
    x = np.random.default_rng(3).integers(-50, 50, size=(300, 4))
    table = spark.createDataFrame([((row + 1_000_000).tolist(),) for row in x], "x array<long>").repartition(40)
    found = combined_spectrum(partition_spectra(table, 4), 4)
    assert found.n == 300 and np.allclose(found.values / 300, np.linalg.eigvalsh(np.cov(x.T, ddof=0)))


def whole(vector):
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector]


def test_matches_a_direct_decomposition(spark, folder):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(200, 20)) * np.linspace(1, 3, 20)).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 50)) + [(900, None), (901, [math.nan] + [0.0] * 19),
                                                          (902, [None] + [0.0] * 19), (903, [math.inf] * 20), (904, [1.0])]
    usable = {k: whole(v) if len(v) == 20 else whole(v + [0.0] * 19) for k, v in rows if k < 900 or k == 904}
    distinct = sorted(set(map(tuple, usable.values())))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    values, basis = np.linalg.eigh(np.cov(np.array(distinct, float).T, ddof=0))
    found = whiten_embeddings(spark, folder(embeddings=spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    assert sorted((r.vec_id, r.component) for r in found) == sorted((k, c) for k in usable for c in range(1, 17))
    by_id = {(r.vec_id, r.component): r for r in found}
    signs = [np.sign(by_id[0, c].whitened * ((np.array(usable[0]) - np.array(sums) / n) @ basis[:, -c])) for c in range(1, 17)]
    for (vec_id, c), row in by_id.items():
        x = usable[vec_id]
        expected = (np.array(x) - np.array(sums) / n) @ basis[:, -c] / math.sqrt(values[-c]) * signs[c - 1]
        assert math.isclose(row.whitened, expected, abs_tol=1e-8)
        assert (row.n, row.deviation) == (n, sum((n * a - s) ** 2 for a, s in zip(x, sums)))
        assert math.isclose(row.explained, values[-c] / values.sum(), rel_tol=1e-9) and row.identity_error < 1e-8


def test_flat_large_and_empty_tables(spark):
    def run(vectors):
        table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
        return whiten_vectors(table.selectExpr("*", "1 AS x", "2 AS n", "3 AS p", "4 AS part")).collect()

    same = run([[0.5, 1.0]] * 3)
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [None, None])] * 3
    line = run([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]])
    assert [r.whitened[1] for r in line] == [None] * 3 and abs(line[0].whitened[0]) == pytest.approx(math.sqrt(1.5))
    large = run([[1e9, 0.0], [0.0, 0.0], [1e300, 0.0]])
    assert [(r.n, r.deviation) for r in large] == [(2, None)] * 2
    assert run([[], []])[0].whitened == [] and run([None]) == []
