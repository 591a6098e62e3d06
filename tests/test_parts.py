from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contrail.sources.parts import PartTable

KEYS, ORDER, PART = ["id"], ["at"], "day"


@pytest.fixture
def table(spark, tmp_path):
    return PartTable(spark, f"{tmp_path}/table")


def rows(spark, *values):
    return spark.createDataFrame(values, "id long, at int, day string")


def found(spark, table, parts=None):
    return sorted(map(tuple, table.read(rows(spark).schema, parts).collect()), key=str)


def test_merge_keeps_the_newest_row_and_rewrites_touched_parts_only(spark, table):
    assert found(spark, table) == []
    first = rows(spark, (1, 5, "2026-03-01"), (1, 4, "2026-03-01"), (2, 1, "2026-03-02"), (None, 1, None))
    table.merge(first, PART, KEYS, ORDER)
    state = [(1, 5, "2026-03-01"), (2, 1, "2026-03-02"), (None, 1, None)]
    assert found(spark, table) == state
    table.merge(first, PART, KEYS, ORDER)
    assert found(spark, table) == state
    table.merge(rows(spark, (2, 3, "2026-03-02"), (3, 1, "2026-03-02")), PART, KEYS, ORDER)
    assert found(spark, table) == [(1, 5, "2026-03-01"), (2, 3, "2026-03-02"), (3, 1, "2026-03-02"), (None, 1, None)]
    assert found(spark, table, ["2026-03-02"]) == [(2, 3, "2026-03-02"), (3, 1, "2026-03-02")]
    last = [name for name in os.listdir(table.path) if name.startswith("update=3-")]
    assert [name for name in os.listdir(f"{table.path}/{last[0]}") if name.startswith("part=")] == ["part=2026-03-02"]


def test_an_update_without_a_commit_is_not_seen(spark, table):
    table.merge(rows(spark, (1, 5, "a")), PART, KEYS, ORDER)
    rows(spark, (1, 9, "a")).withColumn("part", F.lit("a")).write.partitionBy("part").parquet(f"{table.path}/update=2-stopped")
    assert found(spark, table) == [(1, 5, "a")]


def test_parts_can_be_emptied_and_marks_last(spark, table):
    mark = dt.datetime(2026, 3, 1)
    with_part = lambda *values: rows(spark, *values).withColumn("part", F.col("day"))
    table.replace(with_part((1, 1, "a"), (2, 1, "b")), mark=mark)
    table.replace(with_part((3, 1, "b")), emptied=["a"], mark=mark + dt.timedelta(1))
    assert found(spark, table) == [(3, 1, "b")] and table.mark() == mark + dt.timedelta(1)
    table.replace(with_part(), emptied=["b"], mark=mark)
    assert found(spark, table) == [] and table.mark() == mark
