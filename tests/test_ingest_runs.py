"""Ingest runs over small payload tables, made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from contrail.plans.ingest_runs import land_runs, trace_batches
from contrail.sources.raw import DEPARTURE_PAYLOADS_SCHEMA, WEATHER_PAYLOADS_SCHEMA

NIGHT, MORNING = dt.datetime(2026, 3, 1, 0, 0), dt.datetime(2026, 3, 1, 6, 0)


def departures(fetch_id, at, *destinations, payload=None):
    records = [{"number": f"ZZ {k}", "movement": {"airport": {"iata": code}}} for k, code in enumerate(destinations)]
    return {"fetch_id": fetch_id, "airport_code": "BOS", "window_start_utc": at - dt.timedelta(minutes=1),
            "fetched_at": at, "payload": json.dumps({"departures": records}) if payload is None else payload}


def weather(fetch_id, at, code, payload='{"main": {"temp": 3.5}}'):
    return {"fetch_id": fetch_id, "airport_code": code, "lat": 1.0, "lon": 2.0, "fetched_at": at, "payload": payload}


def table(spark, rows, schema):
    return spark.createDataFrame([tuple(row[name] for name in schema.names) for row in rows], schema)


def test_runs_chain_their_datasets_and_repeat_without_a_trace(spark, tmp_path):
    directory = spark.createDataFrame(
        [("BOS", 42.4, -71.0), ("JFK", 40.6, -73.8), ("NOW", None, 1.0), ("NAN", float("nan"), 1.0), ("LAX", 33.9, -118.4)],
        "airport_code string, lat double, lon double")
    flights = [departures(1, NIGHT, "JFK", "NOW", "NAN"), departures(2, NIGHT + dt.timedelta(hours=5, minutes=59), "JFK"),
               departures(3, NIGHT, payload="{broken"), departures(4, NIGHT), departures(5, MORNING, payload="[]")]
    readings = [weather(1, NIGHT, "BOS"), weather(2, NIGHT, "JFK"), weather(3, NIGHT, "JFK"), weather(4, NIGHT, "LAX"),
                weather(5, NIGHT, "jfk"), weather(6, NIGHT, "NOW"), weather(7, NIGHT, "BOS", "broken"),
                weather(8, MORNING, "BOS"), weather(9, MORNING + dt.timedelta(hours=6), "BOS")]

    def run():
        return land_runs(spark, f"{tmp_path}/raw", table(spark, flights, DEPARTURE_PAYLOADS_SCHEMA), directory,
                         table(spark, readings, WEATHER_PAYLOADS_SCHEMA))

    landed = run()
    first = {name: sorted(map(str, rows.collect())) for name, rows in landed.items()}
    report = {(r.run_ts.hour, r.dataset): (r.rows, r.status) for r in landed["runs"].collect()}
    assert report == {
        (0, "departures"): (4, "ok"), (0, "airports_in_use"): (4, "ok"), (0, "weather"): (3, "ok"),
        **{(hour, name): (0, "failed") for hour in (6, 12) for name in ("departures", "airports_in_use", "weather")}}
    assert {(r.dt, r.hr, r.min) for r in landed["departures"].collect()} == {("2026-03-01", "00", "00"), ("2026-03-01", "05", "59")}
    assert landed["weather"].select("lineage").first()[0] == {
        "ingest_ts_utc": "2026-03-01T00:00:00Z", "source": "weather", "parent_key": "airports_in_use/run=20260301T00"}
    bad = spark.read.parquet(f"{tmp_path}/raw/quarantine/departures/update=*").select("fetch_id", "reason")
    assert sorted(map(tuple, bad.collect())) == [(3, "invalid_json")]
    assert {name: sorted(map(str, rows.collect())) for name, rows in run().items()} == first

    traced = {(r.dataset, r.payload_table, r.fetch_id): r.links for r in trace_batches(landed).collect()}
    assert traced == {
        **{(name, "departure_payloads", k): links for k in (1, 2)
           for name, links in (("departures", 1), ("airports_in_use", 2), ("weather", 3))},
        **{("weather", "weather_payloads", k): 1 for k in (1, 2, 3)}}
