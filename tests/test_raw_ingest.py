"""An ingest run end to end with an in-process provider.

The provider below is made up for the test: it rate-limits each airport's
first departures request once, answers with one invented departure, and
returns invented weather readings.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from contrail.plans.raw_ingest import run_ingest
from contrail.sources import landing
from contrail.sources.fetch import ask

NOW = dt.datetime(2026, 3, 1, 6, 0)


class MadeUpProvider:
    def __init__(self):
        self.seen = set()

    def __call__(self, url, params):
        if "lat" in params:
            return 200, json.dumps({"id": 7, "visibility": 9000, "main": {"temp": 3.5},
                                    "weather": [{"main": "Rain", "description": "light rain"}]})
        code = url.rsplit("/", 1)[-1]
        if code not in self.seen:
            self.seen.add(code)
            return 429, ""
        rec = {"number": "ZZ 1", "status": "Expected",
               "movement": {"airport": {"iata": "JFK"}, "scheduledTime": {"utc": "2026-03-01 09:00Z"}}}
        return 200, json.dumps({"departures": [rec]})


def test_backoff_sleeps_then_gives_up():
    sleeps = []
    calls = iter([(429, ""), (429, ""), (200, "ok")])
    assert ask(lambda: next(calls), 5, sleeps.append) == (200, "ok", 3) and sleeps == [1, 2]
    sleeps.clear()
    limited = ask(lambda: (429, "slow down"), 3, sleeps.append)
    assert limited == (429, "slow down", 3) and limited.error and sleeps == [1, 2]
    refused = ask(lambda: (404, "no such airport"), 3, sleeps.append)
    assert refused == (404, "no such airport", 1) and refused.error


def test_run_ingest_lands_both_feeds(spark):
    airports = spark.createDataFrame([("BOS",)], "airport_code string")
    directory = spark.createDataFrame([("BOS", 42.4, -71.0), ("JFK", 40.6, -73.8)],
                                      "airport_code string, lat double, lon double")
    out = tempfile.mkdtemp(prefix="ingest-")
    paths = run_ingest(spark, airports, directory, MadeUpProvider(), NOW, out,
                       sleep=lambda s: None)
    deps = landing.read_landed(spark, paths["raw_departures"]).collect()
    assert len(deps) == 1 and deps[0]["number"] == "ZZ 1" and deps[0]["dt"] == "2026-03-01"
    assert deps[0]["lineage"]["source"] == "departures"
    wx = landing.read_landed(spark, paths["raw_weather"]).collect()
    assert sorted(r["airport_code"] for r in wx) == ["BOS", "JFK"]
    assert all(r["temp_c"] == 3.5 and r["weather_main"] == "Rain" for r in wx)
