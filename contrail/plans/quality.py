"""The model test suite, freshness gate and landed-data profiles."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.hashing import sha256_of_row
from contrail.functions.time import whole_minutes_between
from contrail.operators import checks
from contrail.plans.silver import (
    FLIGHT_SNAPSHOTS_SQL, LATEST_FLIGHT_SQL, LATEST_WEATHER_SQL, WEATHER_OBSERVATIONS_SQL,
)
from contrail.sources.raw import RAW_DEPARTURES_SCHEMA

FRESHNESS_MINUTES = 75

# The declarative tests of the silver and gold models.
NOT_NULL_TESTS = [
    ("flight_snapshots", ["flight_key", "loaded_at_ts_utc"]),
    ("latest_flight", ["flight_key", "departure_airport_iata", "sched_dep_ts_utc",
                       "loaded_at_ts_utc"]),
    ("weather_observations", ["airport_iata", "obs_ts_utc"]),
    ("latest_weather", ["airport_iata", "obs_ts_utc"]),
    ("training_rows", ["flight_key", "is_delayed_15"]),
]
UNIQUE_TESTS = [("latest_flight", "flight_key"), ("latest_weather", "airport_iata")]
UNIQUE_COMBINATION_TESTS = [
    ("flight_snapshots", ["flight_key", "loaded_at_ts_utc"]),
    ("latest_weather", ["airport_iata", "obs_ts_utc"]),
    ("training_rows", ["flight_key", "cutoff_ts_utc"]),
]
SILVER_MODELS = ["flight_snapshots", "latest_flight", "weather_observations", "latest_weather"]
GOLD_MODELS = ["training_rows"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    """Failing not-null tests with their NULL counts."""
    return _union([checks.not_null_failures(models[m], m, cols)
                   for m, cols in NOT_NULL_TESTS if m in models])


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    """Duplicated values of the single-column unique tests."""
    return _union([checks.duplicate_values(models[m], m, c)
                   for m, c in UNIQUE_TESTS if m in models])


def check_unique_combination(models: dict[str, DataFrame]) -> DataFrame:
    """Duplicated combinations of the multi-column unique tests."""
    return _union([checks.duplicate_combinations(models[m], m, cols)
                   for m, cols in UNIQUE_COMBINATION_TESTS if m in models])


def model_tests(models: dict[str, DataFrame], only: list[str] | None = None) -> DataFrame:
    """Every declarative test as (test_name, failures, passed); each model is scanned once."""
    def tested(tests: list[tuple], model: str) -> list:
        return [columns for m, columns in tests if m == model]

    frames = [checks.count_failures(models[m], m, columns, tested(UNIQUE_TESTS, m), tested(UNIQUE_COMBINATION_TESTS, m))
              for m, columns in NOT_NULL_TESTS if m in models and (only is None or m in only)]
    return _union(frames).withColumn("passed", F.col("failures") == 0)


def recent_row_count(snapshots: DataFrame, observations: DataFrame, now: dt.datetime,
                     window_minutes: int = FRESHNESS_MINUTES) -> DataFrame:
    """Rows loaded into each silver source within the window, and its latest load."""
    parts = [checks.rows_since(df, "loaded_at_ts_utc", now, window_minutes)
             .select(F.lit(name).alias("model"), "rows_recent", "last_loaded_at")
             for name, df in (("flight_snapshots", snapshots), ("weather_observations", observations))]
    return parts[0].unionByName(parts[1])


def check_freshness(snapshots: DataFrame, observations: DataFrame, now: dt.datetime,
                    window_minutes: int = FRESHNESS_MINUTES) -> DataFrame:
    """The silver sources with no loaded rows in the window; an empty result passes."""
    return (recent_row_count(snapshots, observations, now, window_minutes)
            .filter(F.col("rows_recent") == 0)
            .select("model", F.col("rows_recent").alias("rows_last_75m")))


# Columns each landed input must carry before the jobs that read it run.
REQUIRED_COLUMNS = {
    "raw_departures": ["departure_airport_iata", "movement__airport__iata"],
    "airport_directory": ["airport_code", "lat", "lon"],
    "raw_weather": ["airport_code", "lat", "lon", "obs_ts_utc", "city_id", "source_file",
                    "loaded_at"],
}


def require_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Missing required columns per table, listing up to 30 available ones."""
    return checks.missing_columns(spark, {n: df.columns for n, df in tables.items()},
                                  REQUIRED_COLUMNS)


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Total, distinct and repeated full rows per landed table.

    One aggregation per table over a digest of all columns (NULL equals NULL, NaN
    equals NaN), so no whole row is moved; the per-row counts are then summed, so the
    repeat count needs no second pass over the data.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(sha256_of_row(df.schema).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                      .select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                              (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return _union(frames)


def null_profile(raw_departures: DataFrame) -> DataFrame:
    """Per fetch date and column: rows, NULLs and blank values (empty lists count as blank)."""
    schema = raw_departures.schema
    aggs = [F.count(F.lit(1)).alias("_rows")]
    pairs = []
    for i, field in enumerate(schema.fields):
        c = F.col(field.name)
        type_name = field.dataType.typeName()
        if type_name == "string":
            blank = F.count_if(F.trim(c) == "")
        elif type_name == "array":
            blank = F.count_if(F.size(c) == 0)
        else:
            blank = F.lit(0)
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), blank.cast("long").alias(f"_b{i}")]
        pairs.append(F.struct(F.lit(field.name).alias("column_name"),
                              F.col(f"_n{i}").cast("long").alias("null_rows"),
                              F.col(f"_b{i}").cast("long").alias("blank_rows")))
    per_day = raw_departures.groupBy("sched_dep_date").agg(*aggs)
    return (per_day.select("sched_dep_date", F.col("_rows").alias("rows"),
                           F.explode(F.array(*pairs)).alias("_p"))
                   .select("sched_dep_date", "_p.column_name", "rows", "_p.null_rows",
                           "_p.blank_rows"))


def load_latency_report(raw_departures: DataFrame,
                        bound_minutes: int = FRESHNESS_MINUTES) -> DataFrame:
    """Minutes each landed departures file waited between fetch and load."""
    per_file = (raw_departures.filter(F.col("loaded_at").isNotNull())
                .groupBy("source_file", "loaded_at")
                .agg(F.min("window_start_utc").alias("fetch_ts"),
                     F.count(F.lit(1)).alias("rows")))
    latency = whole_minutes_between("fetch_ts", "loaded_at")
    return per_file.select("source_file", "loaded_at", "fetch_ts", "rows",
                           latency.alias("latency_min"),
                           (latency > bound_minutes).alias("is_late"))


# Reference SQL (DuckDB) for the silver models, used by the tests.

_MODEL_SQL = {
    "flight_snapshots": FLIGHT_SNAPSHOTS_SQL,
    "latest_flight": LATEST_FLIGHT_SQL,
    "weather_observations": WEATHER_OBSERVATIONS_SQL,
    "latest_weather": LATEST_WEATHER_SQL,
}
_TIME_COLUMNS = {"loaded_at_ts_utc", "obs_ts_utc", "cutoff_ts_utc", "sched_dep_ts_utc"}


def _key_text_sql(cols: list[str]) -> str:
    parts = []
    for c in cols:
        text = f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if c in _TIME_COLUMNS else f"CAST({c} AS VARCHAR)"
        parts.append(f"coalesce({text}, 'NULL')")
    return " || '|' || ".join(parts)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count_if({c} IS NULL) AS null_rows "
    f"FROM ({_MODEL_SQL[m]}) t HAVING count_if({c} IS NULL) > 0"
    for m, cols in NOT_NULL_TESTS if m in _MODEL_SQL for c in cols)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"COUNT(*) AS occurrences FROM ({_MODEL_SQL[m]}) t WHERE {c} IS NOT NULL "
    f"GROUP BY {c} HAVING COUNT(*) > 1"
    for m, c in UNIQUE_TESTS if m in _MODEL_SQL)

CHECK_UNIQUE_COMBINATION_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, {_key_text_sql(cols)} AS key_text, COUNT(*) AS occurrences "
    f"FROM ({_MODEL_SQL[m]}) t GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1"
    for m, cols in UNIQUE_COMBINATION_TESTS if m in _MODEL_SQL)

_TEST_ROWS = (
    [f"SELECT 'not_null:{m}:{c}' AS test_name, count_if({c} IS NULL) AS failures "
     f"FROM ({_MODEL_SQL[m]}) t" for m, cols in NOT_NULL_TESTS if m in _MODEL_SQL for c in cols]
    + [f"SELECT 'unique:{m}:{c}', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM "
       f"(SELECT COUNT(*) AS n FROM ({_MODEL_SQL[m]}) t WHERE {c} IS NOT NULL GROUP BY {c}) g"
       for m, c in UNIQUE_TESTS if m in _MODEL_SQL]
    + [f"SELECT 'unique_combination:{m}:{'+'.join(cols)}', "
       f"coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM "
       f"(SELECT COUNT(*) AS n FROM ({_MODEL_SQL[m]}) t GROUP BY {', '.join(cols)}) g"
       for m, cols in UNIQUE_COMBINATION_TESTS if m in _MODEL_SQL])
MODEL_TESTS_SQL = ("SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed "
                   "FROM (" + " UNION ALL ".join(_TEST_ROWS) + ") r")

_NOW_SQL = ("(SELECT max(loaded_at) FROM (SELECT loaded_at FROM raw_departures UNION ALL "
            "SELECT loaded_at FROM raw_weather) b)")

RECENT_ROW_COUNT_SQL = f"""
SELECT 'flight_snapshots' AS model,
       count_if(loaded_at_ts_utc >= {_NOW_SQL} - INTERVAL 75 MINUTE) AS rows_recent,
       max(loaded_at_ts_utc) AS last_loaded_at
FROM ({FLIGHT_SNAPSHOTS_SQL}) s
UNION ALL
SELECT 'weather_observations',
       count_if(loaded_at_ts_utc >= {_NOW_SQL} - INTERVAL 75 MINUTE), max(loaded_at_ts_utc)
FROM ({WEATHER_OBSERVATIONS_SQL}) o
"""

CHECK_FRESHNESS_SQL = f"""
SELECT model, rows_recent AS rows_last_75m FROM ({RECENT_ROW_COUNT_SQL}) r WHERE rows_recent = 0
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'raw_departures' AS table_name, (SELECT COUNT(*) FROM raw_departures) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_departures) d) AS distinct_rows,
       (SELECT COUNT(*) FROM raw_departures)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_departures) d) AS repeated_rows
UNION ALL
SELECT 'raw_weather', (SELECT COUNT(*) FROM raw_weather),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_weather) d),
       (SELECT COUNT(*) FROM raw_weather) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_weather) d)
"""


def _blank_sql(field) -> str:
    kind = field.dataType.typeName()
    if kind == "string":
        return f"count_if(coalesce(trim({field.name}) = '', false))"
    if kind == "array":
        return f"count_if(coalesce(len({field.name}) = 0, false))"
    return "0"


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT sched_dep_date, '{f.name}' AS column_name, COUNT(*) AS rows, "
    f"count_if({f.name} IS NULL) AS null_rows, {_blank_sql(f)} AS blank_rows "
    f"FROM raw_departures GROUP BY sched_dep_date"
    for f in RAW_DEPARTURES_SCHEMA.fields)

LOAD_LATENCY_REPORT_SQL = """
SELECT source_file, loaded_at, min(window_start_utc) AS fetch_ts, COUNT(*) AS rows,
       CAST(trunc((epoch_us(loaded_at) - epoch_us(min(window_start_utc))) / 60000000.0) AS BIGINT)
         AS latency_min,
       trunc((epoch_us(loaded_at) - epoch_us(min(window_start_utc))) / 60000000.0) > 75 AS is_late
FROM raw_departures WHERE loaded_at IS NOT NULL GROUP BY 1, 2
"""
