"""All models published as named tables: bronze, silver and gold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import bronze, gold, silver
from contrail.sources.catalog import create_schema, publish_table

LOAD_TIMES = {"bronze": "loaded_at", "silver": "loaded_at_ts_utc", "gold": "snapshot_loaded_at_ts_utc"}
#: Bronze columns that the published tables need: those of ``bronze.flights`` and one more for the snapshots.
FLIGHT_COLUMNS = [*bronze.LOAD_BRONZE_FLIGHTS_COLUMNS, "airline__icao"]


def publish_layers(spark: SparkSession, path: str, bronze_flights: DataFrame, bronze_weather: DataFrame) -> DataFrame:
    """Publish seven tables and report each: layer, table_name, row_count and last_loaded_at.

    Silver and gold are built from the published tables below them, flight snapshots from
    ``bronze_flights`` with FLIGHT_COLUMNS. Flight models are bucketed by flight, so the
    training rows are aggregated per flight without moving the snapshots.
    """
    for layer in LOAD_TIMES:
        create_schema(spark, layer, f"{path}/{layer}")

    published: dict[str, DataFrame] = {}

    def publish(name: str, table: DataFrame, bucket_by: str | None = None) -> DataFrame:
        published[name] = publish_table(table, name, path, bucket_by)
        return published[name]

    publish("bronze.flights", bronze_flights.select(*bronze.LOAD_BRONZE_FLIGHTS_COLUMNS))
    weather = publish("bronze.weather", bronze_weather)
    snapshots = publish("silver.flight_snapshots", silver.flight_snapshots(bronze_flights), "flight_key")
    publish("silver.latest_flight", silver.latest_flight(snapshots), "flight_key")
    observations = publish("silver.weather_observations", silver.weather_observations(weather))
    publish("silver.latest_weather", silver.latest_weather(observations))
    publish("gold.training_rows", gold.training_rows(snapshots, observations), "flight_key")

    def report(name: str, table: DataFrame) -> DataFrame:
        layer, table_name = name.split(".")
        return table.agg(F.count("*").alias("row_count"), F.max(LOAD_TIMES[layer]).alias("last_loaded_at")).select(
            F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name"), "row_count", "last_loaded_at")

    return reduce(DataFrame.unionByName, [report(name, table) for name, table in published.items()])
