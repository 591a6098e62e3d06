"""Large tables are not moved or sorted where a short list or a digest decides."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.functions.hashing import sha256_of_row
from contrail.plans import incremental, quality
from contrail.sources.warehouse import Warehouse
from contrail.streaming import jobs as streams
from contrail.streaming.common import batch_writer, read_batches
from tests.rows import departure, departures_df, t


def plan(table) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    """Sizes as with large tables: Spark broadcasts on its own only what is known to be tiny."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_batches_are_read_without_a_shuffle_of_their_rows(spark, tmp_path, no_broadcast):
    write = batch_writer(f"{tmp_path}/out")
    write(spark.range(100_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256)), 0)
    read = read_batches(spark, f"{tmp_path}/out")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" not in plan(read) and read.count() == 100_000


def test_waiting_rows_are_found_without_a_shuffle(spark, tmp_path, no_broadcast, monkeypatch):
    landed = departures_df(spark, [departure(number="B6 1", source_file="new"),
                                   departure(number="B6 2", source_file="old", loaded_at=t(1))])
    raw = landed.crossJoin(spark.range(2000)).drop("id")
    seen = []
    monkeypatch.setattr(incremental, "write_load", lambda wh, table, rows, *_: seen.append(rows))
    incremental.load_table(Warehouse(spark, f"{tmp_path}/wh"), "flights", raw, t(5))
    assert "SortMergeJoin" not in plan(seen[0])
    assert [tuple(r) for r in seen[0].groupBy("source_file").count().collect()] == [("new", 2000)]


def test_a_load_writes_both_outcomes_without_sorting(spark, tmp_path):
    Warehouse(spark, str(tmp_path))
    # A task sorts its rows as soon as it has as many files open as the setting allows.
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > len(["accepted", "rejected"])


def test_a_single_silver_batch_is_read_as_stored(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    raw = departures_df(spark, [departure(number="B6 1", departure_airport_iata="BOS", loaded_at=t(1),
                                          movement__scheduledTime__utc="2026-02-01 10:00Z")] * 2)
    incremental.load_history(wh, "flights", raw)
    incremental.take_new_loads(wh, "flight_snapshots")
    stored = incremental.stored_silver(wh, "flight_snapshots")
    assert stored.count() == 1 and "Window" not in plan(stored)


def test_repeated_rows_are_counted_by_digest(spark):
    values = [(None, "", 0.0, ["a"]), (None, "", -0.0, ["a"]), ("", None, 0.0, ["a"]), ("1:a", "", 0.0, ["a"]),
              ("1", ":a", 0.0, ["a"]), ("x", "y", float("nan"), ["a", None]), ("x", "y", float("nan"), ["a", None]),
              ("x", "y", None, ["a", ""]), ("x", "y", None, []), ("x", "y", None, None), ("x", "y", None, ["a,"])]
    table = spark.createDataFrame(values, "a string, b string, c double, d array<string>")
    assert table.select(sha256_of_row(table.schema).alias("k")).distinct().count() == table.distinct().count() == 9
    report = quality.duplicate_rows_report({"t": table})
    assert tuple(report.first()) == ("t", 11, 9, 2)
    moved = [line for line in plan(report).splitlines() if "hashpartitioning" in line]
    assert moved and not any("hashpartitioning(a#" in line for line in moved)


def test_alerts_are_raised_once_and_again_only_if_an_earlier_load_changes_them(spark, tmp_path):
    def land(name, hour, revised):
        row = departure(number="B6 1", departure_airport_iata="BOS", loaded_at=t(hour), source_file=name,
                        movement__scheduledTime__utc="2026-02-01 10:00Z", movement__revisedTime__utc=revised)
        departures_df(spark, [row]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
        streams.stream_delay_alerts(spark, f"{tmp_path}/landed", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        raised = read_batches(spark, f"{tmp_path}/out/raised").count()
        return raised, [(r.alert_loaded_at, r.dep_delay_min) for r in streams.read_alerts(spark, f"{tmp_path}/out").collect()]

    assert land("a", 5, "2026-02-01 10:30Z") == (1, [(t(5), 30)])
    assert land("b", 6, "2026-02-01 10:50Z") == (1, [(t(5), 30)])
    assert land("c", 4, "2026-02-01 10:20Z") == (2, [(t(4), 20)])
