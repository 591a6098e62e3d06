"""Schemas and readers for the landed (raw) tables.

Every reader takes the folder that holds the tables and returns a DataFrame
read with a fixed schema, so a file whose inferred types drift cannot change
the plan. Nothing is read until an action runs; Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_DEPARTURES_SCHEMA = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("callSign", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("codeshareStatus", T.StringType()),
    T.StructField("isCargo", T.BooleanType()),
    T.StructField("departure_airport_iata", T.StringType()),
    T.StructField("window_start_utc", T.TimestampNTZType()),
    T.StructField("window_end_utc", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("sched_dep_date", T.StringType()),
    T.StructField("movement__airport__icao", T.StringType()),
    T.StructField("movement__airport__iata", T.StringType()),
    T.StructField("movement__airport__name", T.StringType()),
    T.StructField("movement__airport__timeZone", T.StringType()),
    T.StructField("movement__scheduledTime__utc", T.StringType()),
    T.StructField("movement__scheduledTime__local", T.StringType()),
    T.StructField("movement__revisedTime__utc", T.StringType()),
    T.StructField("movement__revisedTime__local", T.StringType()),
    T.StructField("movement__runwayTime__utc", T.StringType()),
    T.StructField("movement__runwayTime__local", T.StringType()),
    T.StructField("movement__terminal", T.StringType()),
    T.StructField("movement__quality", T.ArrayType(T.StringType())),
    T.StructField("aircraft__reg", T.StringType()),
    T.StructField("aircraft__modeS", T.StringType()),
    T.StructField("aircraft__model", T.StringType()),
    T.StructField("airline__name", T.StringType()),
    T.StructField("airline__iata", T.StringType()),
    T.StructField("airline__icao", T.StringType()),
    T.StructField("movement__runway", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RAW_WEATHER_SCHEMA = T.StructType([
    T.StructField("airport_code", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("obs_ts_utc", T.StringType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("feels_like_c", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_deg", T.DoubleType()),
    T.StructField("visibility", T.DoubleType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_desc", T.StringType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

AIRPORT_DIRECTORY_SCHEMA = T.StructType([
    T.StructField("airport_code", T.StringType()),
    T.StructField("icao_code", T.StringType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("tz_name", T.StringType()),
])

DEPARTURE_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("airport_code", T.StringType()),
    T.StructField("window_start_utc", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

WEATHER_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("airport_code", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "raw_departures": RAW_DEPARTURES_SCHEMA,
    "raw_weather": RAW_WEATHER_SCHEMA,
    "airport_directory": AIRPORT_DIRECTORY_SCHEMA,
    "departure_payloads": DEPARTURE_PAYLOADS_SCHEMA,
    "weather_payloads": WEATHER_PAYLOADS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet from any Hadoop-compatible URI, optionally with a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    return scan_parquet(spark, table_path(root, name), SCHEMAS.get(name))


def raw_departures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_departures")


def raw_weather(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_weather")


def airport_directory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airport_directory")


def departure_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departure_payloads")


def weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_payloads")
