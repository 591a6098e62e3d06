"""Streams end equal to the batch models, across batch splits and restarts.

The landed table is split by the test into several files that arrive in two
rounds; the second round is processed after a restart from the checkpoint.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.streaming import jobs as streams
from contrail.streaming.common import read_batches
from tests.duck import normalize, spark_rows


def _land_in_rounds(spark, src_path: str, parts: int = 6):
    """Copy a landed table into ``parts`` files; return (folder, first_half, second_half)."""
    stage = tempfile.mkdtemp(prefix="stage-")
    df = spark.read.parquet(src_path).withColumn("_p", F.abs(F.hash("source_file")) % parts)
    for p in range(parts):
        df.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{stage}/part{p}")
    return stage, [f"{stage}/part{p}" for p in range(parts)]


def _run_in_two_rounds(spark, parts, run):
    """Run the stream over half of the files, then restart it with all files present."""
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="out-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/c"
    half = len(parts) // 2
    import glob
    import shutil
    for i, part in enumerate(parts):
        for f in glob.glob(f"{part}/*.parquet"):
            if i < half:
                shutil.copy(f, f"{landing}/p{i}.parquet")
    run(landing, out, ckpt)
    for i, part in enumerate(parts):
        for f in glob.glob(f"{part}/*.parquet"):
            if i >= half:
                shutil.copy(f, f"{landing}/p{i}.parquet")
    run(landing, out, ckpt)
    return out


@pytest.fixture(scope="module")
def staged(spark, sf001):
    _, dep_parts = _land_in_rounds(spark, f"{sf001}/raw_departures.parquet")
    _, wx_parts = _land_in_rounds(spark, f"{sf001}/raw_weather.parquet")
    return dep_parts, wx_parts


def test_stream_bronze_flights_equals_batch(spark, sf001, staged):
    out = _run_in_two_rounds(spark, staged[0], lambda src, o, c: streams.stream_bronze(
        spark, src, o, c, "flights", max_files_per_trigger=1))
    got = streams.read_stream_bronze(spark, out, "flights")
    want = jobs.load_bronze_flights(spark, sf001)
    cols = ["number", "source_file", "loaded_at", "row_hash", "schema_version"]
    assert normalize(spark_rows(got.select(cols))) == normalize(spark_rows(want.select(cols)))


def test_stream_latest_flight_equals_batch(spark, sf001, staged):
    out = _run_in_two_rounds(spark, staged[0], lambda src, o, c: streams.stream_latest(
        spark, "latest_flight", src, o, c, max_files_per_trigger=1))
    got = streams.read_latest(spark, "latest_flight", out)
    want = jobs.latest_flight(spark, sf001)
    cols = ["flight_key", "loaded_at_ts_utc", "row_hash", "source_file", "dep_delay_min"]
    assert normalize(spark_rows(got.select(cols))) == normalize(spark_rows(want.select(cols)))


def test_stream_weather_equals_batch(spark, sf001, staged):
    out = _run_in_two_rounds(spark, staged[1], lambda src, o, c: streams.stream_latest(
        spark, "weather_observations", src, o, c, max_files_per_trigger=1))
    got = streams.read_latest(spark, "weather_observations", out)
    want = jobs.weather_observations(spark, sf001)
    cols = ["airport_iata", "obs_ts_utc", "loaded_at_ts_utc", "row_hash", "source_file"]
    assert normalize(spark_rows(got.select(cols))) == normalize(spark_rows(want.select(cols)))
    out2 = _run_in_two_rounds(spark, staged[1], lambda src, o, c: streams.stream_latest(
        spark, "latest_weather", src, o, c, max_files_per_trigger=2))
    got2 = streams.read_latest(spark, "latest_weather", out2)
    want2 = jobs.latest_weather(spark, sf001)
    assert normalize(spark_rows(got2.select(cols))) == normalize(spark_rows(want2.select(cols)))


def test_stream_delay_alerts_describe_first_delayed_snapshot(spark, sf001, staged):
    out = _run_in_two_rounds(spark, staged[0], lambda src, o, c: streams.stream_delay_alerts(
        spark, src, o, c, max_files_per_trigger=1))
    got = streams.read_alerts(spark, out)
    snaps = jobs.flight_snapshots(spark, sf001).filter(
        F.col("flight_key").isNotNull() & (F.col("dep_delay_min") >= 15))
    want = snaps.groupBy("flight_key").agg(
        F.min_by(F.struct("loaded_at_ts_utc", "dep_delay_min"), "loaded_at_ts_utc").alias("f"))
    want = want.select("flight_key", F.col("f.loaded_at_ts_utc").alias("alert_loaded_at"),
                       F.col("f.dep_delay_min").alias("dep_delay_min"))
    cols = ["flight_key", "alert_loaded_at", "dep_delay_min"]
    assert normalize(spark_rows(got.select(cols))) == normalize(spark_rows(want.select(cols)))


def test_stream_load_monitor_counts(spark, sf001, staged):
    landing = tempfile.mkdtemp(prefix="mon-")
    out, ckpt = landing + "/out", landing + "/ckpt"
    streams.stream_load_monitor(spark, f"{sf001}/raw_departures.parquet",
                                f"{sf001}/raw_weather.parquet", out, ckpt)
    got = streams.read_load_monitor(spark, out)
    dep = (spark.read.parquet(f"{sf001}/raw_departures.parquet").filter("loaded_at is not null")
           .groupBy(F.date_trunc("hour", "loaded_at").cast("timestamp_ntz").alias("window_start"))
           .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files"))
           .withColumn("table_name", F.lit("raw_departures")))
    cols = ["table_name", "window_start", "rows", "files"]
    assert normalize(spark_rows(got.filter(F.col("table_name") == "raw_departures").select(cols))) == \
        normalize(spark_rows(dep.select(cols)))


def test_stream_quarantine_matches_reject_report(spark, sf001):
    work = tempfile.mkdtemp(prefix="quarantine-")
    streams.stream_bronze(spark, f"{sf001}/raw_weather.parquet", work + "/out", work + "/ckpt",
                          "weather")
    rejected = read_batches(spark, work + "/out").filter(F.col("outcome") == "rejected").count()
    report = jobs.reject_report(spark, sf001).filter(F.col("source_table") == "raw_weather")
    assert rejected == report.agg(F.sum("rejected_rows")).first()[0]
