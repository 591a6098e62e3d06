"""Hand-derived expected rows for the silver and gold models (all on Sunday 2026-02-01)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from contrail.plans import bronze, gold, quality, silver
from tests.rows import departure, departures_df, t, weather, weather_df

D = decimal.Decimal


@pytest.fixture(scope="module")
def flights(spark):
    rows = [
        # id, number, origin, status, scheduled, revised, loaded_at, hash order
        departure(number=" b6 101", departure_airport_iata=" bos", status="Expected",
                  movement__scheduledTime__utc="2026-02-01 15:00Z", loaded_at=t(6),
                  callSign="f1"),
        departure(number="B6 101", departure_airport_iata="BOS", status="Expected",
                  movement__scheduledTime__utc="2026-02-01 15:00Z",
                  movement__revisedTime__utc="2026-02-01 15:05Z", loaded_at=t(12), callSign="f2"),
        departure(number="B6 101", departure_airport_iata="BOS", status="Delayed",
                  movement__scheduledTime__utc="2026-02-01 15:00Z",
                  movement__revisedTime__utc="2026-02-01 15:10Z", loaded_at=t(12), callSign="f3"),
        departure(number="B6 101", departure_airport_iata="BOS", status="Departed",
                  movement__scheduledTime__utc="2026-02-01 15:00Z",
                  movement__revisedTime__utc="2026-02-01 15:15Z", loaded_at=t(21), callSign="f4"),
        departure(number="DL 7", departure_airport_iata="BOS", status="Canceled",
                  movement__scheduledTime__utc="2026-02-01 10:00Z", loaded_at=t(6), callSign="f5"),
        departure(number="DL 7", departure_airport_iata="BOS", status="Delayed",
                  movement__scheduledTime__utc="2026-02-01 10:00Z",
                  movement__revisedTime__utc="2026-02-01 11:00Z", loaded_at=t(16, 0, 1),
                  callSign="f6"),
        departure(number="UA 9", departure_airport_iata="BOS", status="Boarding",
                  movement__scheduledTime__utc="2026-02-01 08:00Z",
                  movement__revisedTime__utc="2026-02-01 07:55Z", loaded_at=t(6), callSign="f7"),
        departure(number="AA 3", departure_airport_iata="DEN", status=None,
                  movement__scheduledTime__utc="2026-02-01T18:00:59Z",
                  movement__revisedTime__utc="2026-02-01 18:15Z", loaded_at=t(12), callSign="f8"),
        departure(number="WN 5", departure_airport_iata="BOS", status="Expected",
                  movement__scheduledTime__utc="TBD", loaded_at=t(6), callSign="f9"),
    ]
    return bronze.bronze_flights(departures_df(spark, rows))


@pytest.fixture(scope="module")
def observations(spark):
    rows = [
        weather(airport_code="bos ", obs_ts_utc="2026-02-01T06:00:00Z", loaded_at=t(6, 5),
                temp_c=-3.0, humidity=80.0),
        weather(airport_code="BOS", obs_ts_utc="2026-02-01T12:00:00Z", loaded_at=t(12, 5),
                temp_c=1.0, humidity=70.0),
        weather(airport_code="BOS", obs_ts_utc="2026-02-01T12:00:00Z", loaded_at=t(18, 5),
                temp_c=1.5, humidity=None),
        weather(airport_code="BOS", obs_ts_utc="2026-02-01T18:00:00Z", loaded_at=t(18, 5),
                temp_c=2.0, humidity=60.0),
        weather(airport_code="DEN", obs_ts_utc="2026-02-01T18:00:00Z", loaded_at=t(18, 5),
                temp_c=-8.0, humidity=30.0),
        weather(airport_code=None, obs_ts_utc="2026-02-01T06:00:00Z", loaded_at=t(6, 5),
                temp_c=0.0, humidity=50.0),
        weather(airport_code="BOS", obs_ts_utc=None, loaded_at=t(6, 5), temp_c=0.0, humidity=50.0),
    ]
    return silver.weather_observations(bronze.bronze_weather(weather_df(spark, rows)))


def _by_call_sign(spark, snaps, flights):
    keyed = flights.select("row_hash", F.col("callSign").alias("id"))
    return {r["id"] for r in snaps.join(keyed, "row_hash").collect()}


def test_snapshots_keep_one_row_per_flight_and_load(spark, flights):
    snaps = silver.flight_snapshots(flights)
    ids = _by_call_sign(spark, snaps, flights)
    # f2 and f3 share a load; the greater row hash wins. f9 has no usable scheduled time.
    assert "f9" not in ids
    assert len({"f2", "f3"} & ids) == 1
    assert {"f1", "f4", "f5", "f6", "f7", "f8"} <= ids
    assert snaps.count() == 7


def test_cleaning_and_delay(spark, flights):
    snaps = {r["flight_key"]: r for r in silver.flight_snapshots(flights)
             .filter(F.col("loaded_at_ts_utc") == t(6)).collect()}
    f1 = snaps["BOS|B6101|202602011500"]
    assert f1["dep_delay_min"] == 0 and f1["status_normalized"] == "scheduled"
    assert snaps["BOS|DL7|202602011000"]["status_normalized"] == "cancelled"
    f7 = snaps["BOS|UA9|202602010800"]
    assert f7["dep_delay_min"] == -5 and f7["status_normalized"] == "other"
    den = silver.flight_snapshots(flights).filter(F.col("departure_airport_iata") == "DEN").first()
    # 18:00:59 -> 18:15 crosses 15 minute boundaries.
    assert den["dep_delay_min"] == 15 and den["status_normalized"] == "other"


def test_latest_flight(spark, flights):
    latest = silver.latest_flight(silver.flight_snapshots(flights))
    assert _by_call_sign(spark, latest, flights) == {"f4", "f6", "f7", "f8"}


def test_weather_observations_and_latest(observations):
    rows = {(r["airport_iata"], r["obs_ts_utc"]): r for r in observations.collect()}
    assert set(rows) == {("BOS", t(6)), ("BOS", t(12)), ("BOS", t(18)), ("DEN", t(18))}
    late = rows[("BOS", t(12))]
    assert late["loaded_at_ts_utc"] == t(18, 5) and late["humidity"] is None
    latest = {r["airport_iata"]: r["obs_ts_utc"] for r in silver.latest_weather(observations).collect()}
    assert latest == {"BOS": t(18), "DEN": t(18)}


def test_training_rows(spark, flights, observations):
    rows = {r["flight_key"]: r for r in
            gold.training_rows(silver.flight_snapshots(flights), observations).collect()}
    assert set(rows) == {"BOS|B6101|202602011500", "BOS|DL7|202602011000", "DEN|AA3|202602011800"}
    b6 = rows["BOS|B6101|202602011500"]
    assert (b6["status_at_cutoff"], b6["cutoff_ts_utc"], b6["snapshot_loaded_at_ts_utc"],
            b6["delay_so_far_min"], b6["sched_dep_hour_utc"], b6["sched_dep_dow_utc"]) == \
        ("delayed", t(12), t(12), 10, 15, 0)
    assert b6["wx_obs_ts_utc"] == t(12) and b6["temp_c"] == D("1.50")
    assert b6["humidity_pct"] is None and b6["is_delayed_15"] == 1
    dl = rows["BOS|DL7|202602011000"]
    assert (dl["status_at_cutoff"], dl["cutoff_ts_utc"], dl["delay_so_far_min"]) == ("cancelled", t(7), 0)
    assert dl["wx_obs_ts_utc"] == t(6) and dl["temp_c"] == D("-3.00") and dl["humidity_pct"] == 80
    assert dl["is_delayed_15"] == 0
    den = rows["DEN|AA3|202602011800"]
    assert den["cutoff_ts_utc"] == dt.datetime(2026, 2, 1, 15, 0, 59)
    assert den["delay_so_far_min"] == 15 and den["wx_obs_ts_utc"] is None
    assert den["is_delayed_15"] == 1


def test_known_by_cutoff_ignores_late_loads(spark, flights, observations):
    rows = {r["flight_key"]: r for r in gold.training_rows(
        silver.flight_snapshots(flights), observations, known_by_cutoff=True).collect()}
    # The 12:00 BOS observation was loaded at 18:05, after the 12:00 cutoff.
    assert rows["BOS|B6101|202602011500"]["wx_obs_ts_utc"] == t(6)


def test_freshness_boundaries(flights, observations):
    snaps = silver.flight_snapshots(flights)
    assert quality.check_freshness(snaps, observations, dt.datetime(2026, 2, 1, 22, 15, 0)) \
        .filter(F.col("model") == "flight_snapshots").count() == 0
    assert quality.check_freshness(snaps, observations, dt.datetime(2026, 2, 1, 22, 15, 1)) \
        .filter(F.col("model") == "flight_snapshots").count() == 1
    assert quality.check_freshness(snaps, observations, dt.datetime(2026, 2, 1, 19, 20, 0)) \
        .filter(F.col("model") == "weather_observations").count() == 0
    assert quality.check_freshness(snaps, observations, dt.datetime(2026, 2, 1, 19, 20, 1)) \
        .filter(F.col("model") == "weather_observations").count() == 1
