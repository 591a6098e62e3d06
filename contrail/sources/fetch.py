"""Keyed provider requests as a Spark job.

The request table (one row per airport) is spread over tasks and each task
calls the provider through a caller-supplied transport, so requests run in
parallel across executors instead of one by one on a single machine. Only
this job runs Python on the executors; everything downstream parses the
stored bodies with built-in functions.

A transport is a picklable callable ``transport(url, params) -> (status, body)``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPARTURES_URL = "https://provider.invalid/flights/airports/iata/{code}"
WEATHER_URL = "https://provider.invalid/data/weather"
DEPARTURES_WINDOW_MINUTES = 180
MAX_ATTEMPTS = 5
RATE_LIMITED = 429

RESPONSE_SCHEMA = ("request_key string, status int, attempts int, body string, error string")


class FetchError(RuntimeError):
    """A request that failed for good."""


class Answer(NamedTuple):
    """The last response to a request, and how many times it was sent."""

    status: int
    body: str
    attempts: int

    @property
    def error(self) -> str | None:
        return f"HTTP {self.status} after {self.attempts} attempts" if self.status >= 400 else None


def ask(send: Callable[[], tuple[int, str]], max_attempts: int, sleep: Callable[[float], None]) -> Answer:
    """Send a request, and again while the provider asks to slow down, pausing twice as long each time."""
    answer = Answer(*send(), 1)
    while answer.status == RATE_LIMITED and answer.attempts < max_attempts:
        sleep(2 ** (answer.attempts - 1))
        answer = Answer(*send(), answer.attempts + 1)
    return answer


def _departures_requests(batches: Iterator[pd.DataFrame], transport, max_attempts: int,
                         sleep) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for code, start in zip(pdf["airport_code"], pdf["window_start_utc"]):
            params = {"offsetMinutes": 0, "durationMinutes": DEPARTURES_WINDOW_MINUTES,
                      "withLeg": "false", "direction": "Departure", "withCancelled": "true",
                      "withCodeshared": "true", "withCargo": "true", "withPrivate": "false"}
            url = DEPARTURES_URL.format(code=code)
            answer = ask(partial(transport, url, params), max_attempts, sleep)
            out.append((code, answer.status, answer.attempts, answer.body, answer.error))
        yield pd.DataFrame(out, columns=["request_key", "status", "attempts", "body", "error"])


def fetch_departures(airports: DataFrame, transport, window_start_col: str = "window_start_utc",
                     partitions: int | None = None, max_attempts: int = MAX_ATTEMPTS,
                     sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One departures request per airport row, retried with back-off; keeps each body.

    Failed requests come back with ``error`` set, so the caller decides
    whether a partial batch may proceed.
    """
    req = airports.select("airport_code", F.col(window_start_col).alias("window_start_utc"))
    if partitions:
        req = req.repartition(partitions, "airport_code")
    return req.mapInPandas(lambda it: _departures_requests(it, transport, max_attempts, sleep),
                           RESPONSE_SCHEMA)


def _weather_requests(batches: Iterator[pd.DataFrame], transport) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for code, lat, lon in zip(pdf["airport_code"], pdf["lat"], pdf["lon"]):
            status, body = transport(WEATHER_URL, {"lat": lat, "lon": lon, "units": "metric"})
            if status >= 400:
                raise FetchError(f"HTTP {status} for weather at {code}")
            out.append((code, status, 1, body, None))
        yield pd.DataFrame(out, columns=["request_key", "status", "attempts", "body", "error"])


def fetch_weather(airports: DataFrame, transport, partitions: int | None = None) -> DataFrame:
    """One current-weather request per airport, no retry; any error fails the batch."""
    req = airports.select("airport_code", "lat", "lon")
    if partitions:
        req = req.repartition(partitions, "airport_code")
    return req.mapInPandas(lambda it: _weather_requests(it, transport), RESPONSE_SCHEMA)
