from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from contrail.llm.sharding import (communication_matrix, draw_hypergeometric, shard_documents,
                                   shuffle_into_shards)


def test_matrix_keeps_row_and_column_sums():
    matrix = communication_matrix([5, 0, 17, 40], [21, 21, 20], seed=3)
    assert [sum(r) for r in matrix] == [5, 0, 17, 40]
    assert [sum(c) for c in zip(*matrix)] == [21, 21, 20]


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    ours = [draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    theirs = rng.hypergeometric(30, 70, 20, 20_000)
    assert abs(np.mean(ours) - 6) < 0.05 and abs(np.var(ours) - np.var(theirs)) < 0.15
    large = draw_hypergeometric(rng, 3 * 10**11, 7 * 10**11, 10**9)
    assert abs(large - 3 * 10**8) < 10**6


def test_documents_fill_shards_evenly_and_without_gaps(documents, folder, spark):
    rows = [(k, None if k % 9 == 0 else "ü" * (k % 7)) for k in range(500)] + [(7, "same")] * 30
    path = folder(documents=documents(rows))
    found = shard_documents(spark, path).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (k, 16 + len((t or "").encode()), zlib.crc32((t or "").encode())) for k, t in rows)
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 40 and set(sizes.values()) <= {13, 14}
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in range(40) for k in range(sizes[s])]
    assert {r.law for r in found} == {"rows"} and {r.grown_shard for r in found} == {None}
    again = shard_documents(spark, path)
    assert Counter(found) == Counter(again.collect())


def test_clashing_names_nulls_and_empty_tables(spark):
    table = spark.createDataFrame([(1, None, "a"), (None, 2, "b")], "shard int, slot int, row string")
    placed = shuffle_into_shards(table, 2).select("row.row", "shard").collect()
    assert sorted(r.row for r in placed) == ["a", "b"] and {r.shard for r in placed} == {0, 1}
    assert shuffle_into_shards(table.filter(F.lit(False)), 4).collect() == []
