"""One ingest run: request, store, flatten and land departures and weather.

Responses are written right after each fetch and everything downstream reads
the stored payloads, so a lazy re-evaluation never repeats a provider request.
Flights come first; the airports they mention (with directory coordinates)
drive the weather requests.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.time import ntz_literal
from contrail.plans import ingest
from contrail.sources import fetch, landing
from contrail.sources.raw import DEPARTURE_PAYLOADS_SCHEMA, WEATHER_PAYLOADS_SCHEMA
from contrail.sources.stored import store


def _store_payloads(responses: DataFrame, path: str, extra: list) -> DataFrame:
    ok = responses.filter(F.col("error").isNull())
    payloads = ok.select(F.monotonically_increasing_id().alias("fetch_id"),
                         F.col("request_key").alias("airport_code"), *extra,
                         F.col("body").alias("payload"))
    payloads.write.parquet(path)
    return payloads.sparkSession.read.parquet(path)


def run_ingest(spark: SparkSession, polled_airports: DataFrame, directory: DataFrame,
               transport, now: dt.datetime, out_root: str,
               sleep: Callable[[float], None] = time.sleep) -> dict[str, str]:
    """Fetch and land one batch; returns the folders written.

    ``polled_airports`` holds ``airport_code`` values to request departures for.
    Failed departures requests are kept in a failures folder; the run fails
    when no departures record results or when a weather request fails.
    """
    run = f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    paths = {name: f"{out_root.rstrip('/')}/{name}/run={run}" for name in
             ("departure_payloads", "departure_failures", "weather_payloads")}
    paths["raw_departures"] = f"{out_root.rstrip('/')}/raw/departures"
    paths["raw_weather"] = f"{out_root.rstrip('/')}/raw/weather"
    quarantine = f"{out_root.rstrip('/')}/quarantine"
    stamp = ntz_literal(now)

    requests = polled_airports.select("airport_code", stamp.alias("window_start_utc"))
    # Stored once, because every evaluation would send all requests again.
    responses = store(fetch.fetch_departures(requests, transport, sleep=sleep), "departure_responses")
    responses.filter(F.col("error").isNotNull()).write.parquet(paths["departure_failures"])
    dep_payloads = _store_payloads(responses, paths["departure_payloads"],
                                   [stamp.alias("window_start_utc"), stamp.alias("fetched_at")])
    dep_payloads = dep_payloads.select(*[f.name for f in DEPARTURE_PAYLOADS_SCHEMA.fields])
    records = landing.land_departures(dep_payloads, paths["raw_departures"],
                                      f"{quarantine}/departures/run={run}", now,
                                      parent_key=paths["departure_payloads"])

    in_use = ingest.airports_in_use(records, directory)
    usable = in_use.filter(F.col("lat").isNotNull() & ~F.isnan("lat")
                           & F.col("lon").isNotNull() & ~F.isnan("lon"))
    wx_responses = fetch.fetch_weather(usable, transport)
    coords = usable.select(F.col("airport_code").alias("request_key"), "lat", "lon")
    wx_payloads = _store_payloads(wx_responses.join(coords, "request_key"),
                                  paths["weather_payloads"],
                                  ["lat", "lon", stamp.alias("fetched_at")])
    wx_payloads = wx_payloads.select(*[f.name for f in WEATHER_PAYLOADS_SCHEMA.fields])
    landing.land_weather(wx_payloads, paths["raw_weather"], f"{quarantine}/weather/run={run}", now,
                         parent_key=paths["raw_departures"])
    return paths
