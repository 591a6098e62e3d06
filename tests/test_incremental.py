"""Laws of the incremental jobs: loads happen once, merges equal full rebuilds."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.plans import bronze, incremental, silver
from contrail.sources import raw
from contrail.sources.warehouse import Warehouse
from tests.duck import normalize, spark_rows
from tests.rows import departure, departures_df, t, weather, weather_df

NOW = dt.datetime(2026, 4, 5, 0, 0)


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def test_load_incremental_loads_each_waiting_file_once(spark, sf001):
    deps, wx = raw.raw_departures(spark, sf001), raw.raw_weather(spark, sf001)
    wh = _wh(spark)
    first = incremental.load_incremental(wh, deps, wx, NOW)
    summary = first.collect()
    assert summary
    for r in summary:
        assert r["rows_read"] == r["rows_accepted"] + r["rows_rejected"]
        assert r["loaded_at"] == NOW
    waiting = (deps.groupBy("source_file").agg(F.count_if(F.col("loaded_at").isNotNull()).alias("n"))
               .filter("n = 0").count())
    assert first.filter(F.col("source_table") == "raw_departures").count() == waiting
    second = incremental.load_incremental(wh, deps, wx, NOW + dt.timedelta(hours=1))
    assert second.count() == 0
    rows = sum(r["rows_accepted"] for r in summary if r["source_table"] == "raw_departures")
    assert wh.bronze("flights").count() == rows


def test_stopped_load_is_invisible_and_rerun_loads_once(spark, sf001):
    deps, wx = raw.raw_departures(spark, sf001), raw.raw_weather(spark, sf001)
    wh = _wh(spark)
    wh.ensure_layers()
    # A run that wrote its rows but stopped before its ledger commit.
    files = incremental.waiting_files(deps, "raw_departures", wh.ledger())
    typed = bronze.type_flights(deps.join(files, "source_file", "left_semi"),
                                loaded_at=F.lit(NOW).cast("timestamp_ntz"))
    typed.withColumn("outcome", F.lit("accepted")).write.partitionBy("outcome") \
         .parquet(wh.load_path("flights", "stopped-run"))
    assert wh.bronze("flights") is None or wh.bronze("flights").count() == 0
    summary = incremental.load_table(wh, "flights", deps, NOW).collect()
    assert wh.bronze("flights").count() == sum(r["rows_accepted"] for r in summary)


def test_incremental_snapshots_equal_full_rebuild(spark, sf001):
    flights = bronze.bronze_flights(raw.raw_departures(spark, sf001))
    mark = dt.datetime(2026, 3, 15)
    wh = _wh(spark)
    got = incremental.incremental_flight_snapshots(wh, flights, mark)
    full = silver.flight_snapshots(flights)
    cols = ["flight_key", "loaded_at_ts_utc", "row_hash", "source_file"]
    assert normalize(spark_rows(got.select(cols))) == normalize(spark_rows(full.select(cols)))
    again = incremental.incremental_flight_snapshots(wh, flights)
    assert again.count() == full.count()


def test_upsert_latest_equals_rebuild_for_any_cut(spark, sf001):
    flights = bronze.bronze_flights(raw.raw_departures(spark, sf001))
    full = silver.latest_flight(silver.flight_snapshots(flights))
    cols = ["flight_key", "loaded_at_ts_utc", "source_file", "dep_delay_min"]
    want = normalize(spark_rows(full.select(cols)))
    for cut in (dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 25)):
        wh = _wh(spark)
        merged = incremental.upsert_latest_flight(wh, flights, cut)
        assert normalize(spark_rows(merged.select(cols))) == want
        again = incremental.upsert_latest_flight(wh, flights, cut)
        assert normalize(spark_rows(again.select(cols))) == want


def test_refresh_rerun_loads_nothing_twice(spark, sf0001):
    from contrail.plans.refresh import STAGES, refresh_layers
    deps, wx = raw.raw_departures(spark, sf0001), raw.raw_weather(spark, sf0001)
    wh = _wh(spark)
    first = [r["status"] for r in refresh_layers(spark, wh, deps, wx, NOW).orderBy("stage_no").collect()]
    assert len(first) == len(STAGES) and first[:3] == ["ok", "ok", "ok"]
    if "failed" in first:
        assert all(s == "skipped" for s in first[first.index("failed") + 1:])
    loaded = wh.bronze("flights").count()
    second = [r["status"] for r in refresh_layers(spark, wh, deps, wx, NOW).orderBy("stage_no").collect()]
    assert second == first
    assert wh.bronze("flights").count() == loaded
    ledger = wh.ledger().groupBy("source_table", "source_file").count()
    assert ledger.filter("count > 1").count() == 0


def test_refresh_builds_silver_incrementally(spark, sf0001):
    from contrail.plans.refresh import refresh_layers
    deps, wx = raw.raw_departures(spark, sf0001), raw.raw_weather(spark, sf0001)
    waiting = (deps.groupBy("source_file").agg(F.count_if(F.col("loaded_at").isNotNull()).alias("n"))
               .filter("n = 0").select("source_file"))
    held = waiting.filter(F.abs(F.hash("source_file")) % 2 == 0)
    assert held.count() > 0
    wh = _wh(spark)
    refresh_layers(spark, wh, deps.join(held, "source_file", "left_anti"), wx, NOW).collect()
    refresh_layers(spark, wh, deps, wx, NOW + dt.timedelta(hours=6)).collect()
    flights, weather = wh.bronze("flights"), wh.bronze("weather")
    assert flights.filter(F.col("loaded_at") == NOW + dt.timedelta(hours=6)).count() > 0
    full_snaps = silver.flight_snapshots(flights)
    full_obs = silver.weather_observations(weather)
    snap_cols = ["flight_key", "loaded_at_ts_utc", "row_hash", "source_file"]
    obs_cols = ["airport_iata", "obs_ts_utc", "loaded_at_ts_utc", "row_hash", "source_file"]
    pairs = [
        (incremental.stored_silver(wh, "flight_snapshots"), full_snaps, snap_cols),
        (wh.read_model("silver", "latest_flight"), silver.latest_flight(full_snaps), snap_cols),
        (incremental.stored_silver(wh, "weather_observations"), full_obs, obs_cols),
        (wh.read_model("silver", "latest_weather"), silver.latest_weather(full_obs), obs_cols),
    ]
    for got, want, cols in pairs:
        assert normalize(spark_rows(got.select(cols))) == normalize(spark_rows(want.select(cols)))


@pytest.mark.parametrize("stop_before", ["flight_snapshots", "latest_flight"])
def test_models_catch_up_after_a_stop_whatever_the_load_time(spark, monkeypatch, stop_before):
    def row(number, hour, file, loaded):
        return departure(number=number, departure_airport_iata="BOS", source_file=file, loaded_at=loaded,
                         movement__scheduledTime__utc=f"2026-02-01 {hour:02}:00Z")

    wh = _wh(spark)
    landed = [row("B6 1", 9, "a", t(5)), row("B6 2", 10, "a", t(5))]
    incremental.load_history(wh, "flights", departures_df(spark, landed))
    for model in ("flight_snapshots", "latest_flight"):
        incremental.take_new_loads(wh, model)

    # The next load carries an earlier time, and one with an equal time follows.
    landed += [row("B6 1", 9, "b", None), row("B6 3", 11, "b", None)]
    incremental.load_table(wh, "flights", departures_df(spark, landed), t(4))
    publish = wh.publish

    def stopped(layer, model, *args, **kwargs):
        if model == stop_before:
            raise RuntimeError("stopped")
        return publish(layer, model, *args, **kwargs)

    monkeypatch.setattr(wh, "publish", stopped)
    with pytest.raises(RuntimeError):
        for model in ("flight_snapshots", "latest_flight"):
            incremental.take_new_loads(wh, model)
    monkeypatch.undo()
    landed += [row("B6 2", 10, "c", None)]
    incremental.load_table(wh, "flights", departures_df(spark, landed), t(5))

    columns = ["flight_key", "loaded_at_ts_utc", "source_file"]
    full = silver.flight_snapshots(wh.bronze("flights"))
    for _ in range(2):
        for model, want in (("flight_snapshots", full),
                            ("latest_flight", silver.latest_flight_from_bronze(wh.bronze("flights")))):
            incremental.take_new_loads(wh, model)
            got = incremental.stored_silver(wh, model).select(columns)
            assert normalize(spark_rows(got)) == normalize(spark_rows(want.select(columns)))
    assert full.count() == 4


def test_failed_ledger_read_stops_the_load(spark, monkeypatch):
    wh = _wh(spark)
    landed = departures_df(spark, [departure(source_file="a")])
    assert incremental.load_table(wh, "flights", landed, t(1)).count() == 1

    def unreadable():
        raise OSError("listing failed")

    monkeypatch.setattr(wh, "ledger", unreadable)
    with pytest.raises(OSError):
        incremental.load_table(wh, "flights", landed, t(2))
    monkeypatch.undo()
    assert incremental.load_table(wh, "flights", landed, t(3)).count() == 0
    assert wh.bronze("flights").count() == 1


def test_quarantine_keeps_rows_as_they_landed(spark):
    wh = _wh(spark)
    incremental.load_history(wh, "flights", departures_df(spark, [
        departure(schema_version="v1", loaded_at=t(1)), departure(schema_version="9" * 40, loaded_at=t(1)),
        departure(loaded_at=t(1))]))
    incremental.load_history(wh, "weather", weather_df(spark, [weather(temp_c=123456.5, loaded_at=t(1))]))
    flights = wh.quarantine("flights").select("_reject_reason", "_landed.schema_version").collect()
    assert sorted(map(tuple, flights)) == [("schema_version", "9" * 40), ("schema_version", "v1")]
    assert wh.quarantine("weather").select("_landed.temp_c").first()[0] == 123456.5
    assert wh.bronze("flights").count() == 1 and wh.bronze("weather").count() == 0


def test_empty_tables_load_and_build_nothing(spark):
    wh = _wh(spark)
    incremental.load_history(wh, "flights", departures_df(spark, []))
    assert incremental.load_table(wh, "flights", departures_df(spark, []), NOW).count() == 0
    incremental.take_new_loads(wh, "latest_flight")
    assert incremental.stored_silver(wh, "latest_flight").count() == 0
