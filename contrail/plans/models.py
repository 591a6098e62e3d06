"""The layered models over one folder of landed tables, built lazily.

``Layers(spark, root)`` exposes raw, bronze, silver and gold DataFrames. Each
property is a logical plan; nothing runs until an action. Reusing the object
lets several reports share one plan prefix.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import bronze, gold, quality, silver
from contrail.session import apply_session_conf
from contrail.sources import landing, raw


class Layers:
    """Raw, bronze, silver and gold DataFrames for the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        apply_session_conf(spark)
        self.spark = spark
        self.root = root

    def _complete(self, name: str, read: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        """A landed table; its jobs stop here when the files lack a required column."""
        files = raw.scan_parquet(self.spark, raw.table_path(self.root, name))
        landing.require_columns(files, quality.REQUIRED_COLUMNS[name])
        return read(self.spark, self.root)

    @cached_property
    def raw_departures(self) -> DataFrame:
        return self._complete("raw_departures", raw.raw_departures)

    @cached_property
    def raw_weather(self) -> DataFrame:
        return self._complete("raw_weather", raw.raw_weather)

    @cached_property
    def airport_directory(self) -> DataFrame:
        return self._complete("airport_directory", raw.airport_directory)

    @cached_property
    def departure_payloads(self) -> DataFrame:
        return raw.departure_payloads(self.spark, self.root)

    @cached_property
    def weather_payloads(self) -> DataFrame:
        return raw.weather_payloads(self.spark, self.root)

    @cached_property
    def bronze_flights(self) -> DataFrame:
        return bronze.bronze_flights(self.raw_departures)

    @cached_property
    def bronze_weather(self) -> DataFrame:
        return bronze.bronze_weather(self.raw_weather)

    @cached_property
    def flight_snapshots(self) -> DataFrame:
        return silver.flight_snapshots(self.bronze_flights)

    @cached_property
    def latest_flight(self) -> DataFrame:
        return silver.latest_flight_from_bronze(self.bronze_flights)

    @cached_property
    def weather_observations(self) -> DataFrame:
        return silver.weather_observations(self.bronze_weather)

    @cached_property
    def latest_weather(self) -> DataFrame:
        return silver.latest_weather(self.weather_observations)

    @cached_property
    def training_rows(self) -> DataFrame:
        return gold.training_rows(self.flight_snapshots, self.weather_observations)
