"""Builders for small raw tables used by the tests."""

from __future__ import annotations

import datetime as dt

from contrail.sources.raw import RAW_DEPARTURES_SCHEMA, RAW_WEATHER_SCHEMA


def departure(**kw) -> tuple:
    base = {f.name: None for f in RAW_DEPARTURES_SCHEMA.fields}
    base.update({"source": "departures_api", "schema_version": "1.0",
                 "window_start_utc": dt.datetime(2026, 2, 1, 0, 0),
                 "window_end_utc": dt.datetime(2026, 2, 2, 0, 0),
                 "sched_dep_date": "2026-02-01", "source_file": "raw/departures/f.parquet",
                 "movement__airport__iata": "JFK", "airline__iata": "B6"})
    base.update(kw)
    return tuple(base[f.name] for f in RAW_DEPARTURES_SCHEMA.fields)


def weather(**kw) -> tuple:
    base = {f.name: None for f in RAW_WEATHER_SCHEMA.fields}
    base.update({"lat": 42.36, "lon": -71.01, "city_id": 1, "source_file": "raw/weather/w.parquet",
                 "pressure": 1010.0, "weather_main": "Clouds", "weather_desc": "few clouds"})
    base.update(kw)
    return tuple(base[f.name] for f in RAW_WEATHER_SCHEMA.fields)


def departures_df(spark, rows):
    return spark.createDataFrame(rows, RAW_DEPARTURES_SCHEMA)


def weather_df(spark, rows):
    return spark.createDataFrame(rows, RAW_WEATHER_SCHEMA)


def t(hh: int, mm: int = 0, ss: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2026, 2, day, hh, mm, ss)
