"""Silver: cleaned, deduplicated flight snapshots and weather observations.

Each model is one projection of bronze and one top-1 per key. The top-1 runs as
a ``row_number() = 1`` window with a partial limit before the shuffle, so the
exchange carries at most one row per key from every map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import (
    clean_flight_number, normalize_code, normalize_status, title_case_words,
)
from contrail.functions.time import minutes_between
from contrail.operators.latest import latest_by
from contrail.plans.bronze import BRONZE_FLIGHTS_SQL, BRONZE_WEATHER_SQL

SNAPSHOT_COLUMNS = [
    "flight_key", "loaded_at_ts_utc", "departure_airport_iata", "arrival_airport_iata",
    "flight_number_clean", "airline_iata", "airline_icao", "airline_name", "status_raw",
    "status_normalized", "is_cargo", "source", "schema_version", "window_start_ts_utc",
    "window_end_ts_utc", "sched_dep_ts_utc", "revised_dep_ts_utc", "runway_ts_utc",
    "dep_best_ts_utc", "dep_delay_min", "source_file", "row_hash",
]

OBSERVATION_COLUMNS = [
    "airport_iata", "obs_ts_utc", "airport_latitude", "airport_longitude", "loaded_at_ts_utc",
    "temp_c", "feels_like_c", "pressure", "humidity", "wind_speed_mps", "wind_deg",
    "visibility_m", "condition_main", "condition_description", "city_id", "source_file",
    "row_hash",
]

# Tie-break orders (all descending, NULL first).
SNAPSHOT_DEDUP_ORDER = ["row_hash", "source_file"]
LATEST_FLIGHT_ORDER = ["loaded_at_ts_utc", "window_end_ts_utc", "source_file"]
OBSERVATION_DEDUP_ORDER = ["loaded_at_ts_utc", "row_hash", "source_file"]
LATEST_WEATHER_ORDER = ["obs_ts_utc", "loaded_at_ts_utc", "row_hash", "source_file"]


def clean_flights(bronze: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Bronze flight rows with a scheduled time, cleaned and keyed (not yet deduplicated).

    ``extra_columns`` carries further bronze columns along (for example the
    aircraft registration), after the snapshot columns.
    """
    sched = F.col("movement__scheduledTime__utc")
    best = F.coalesce(F.col("movement__revisedTime__utc"), sched)
    dep = normalize_code("departure_airport_iata")
    number = clean_flight_number("number")
    key = F.concat(dep, F.lit("|"), number, F.lit("|"), F.date_format(sched, "yyyyMMddHHmm"))
    cols = {
        "flight_key": key,
        "loaded_at_ts_utc": F.col("loaded_at"),
        "departure_airport_iata": dep,
        "arrival_airport_iata": normalize_code("movement__airport__iata"),
        "flight_number_clean": number,
        "airline_iata": normalize_code("airline__iata"),
        "airline_icao": normalize_code("airline__icao"),
        "airline_name": F.trim(F.col("airline__name")),
        "status_raw": title_case_words("status"),
        "status_normalized": normalize_status("status"),
        "is_cargo": F.col("isCargo").try_cast("boolean"),
        "source": F.trim(F.col("source")),
        "schema_version": F.col("schema_version"),
        "window_start_ts_utc": F.col("window_start_utc"),
        "window_end_ts_utc": F.col("window_end_utc"),
        "sched_dep_ts_utc": sched,
        "revised_dep_ts_utc": F.col("movement__revisedTime__utc"),
        "runway_ts_utc": F.col("movement__runwayTime__utc"),
        "dep_best_ts_utc": best,
        "dep_delay_min": minutes_between(sched, best),
        "source_file": F.col("source_file"),
        "row_hash": F.col("row_hash"),
    }
    extra = [F.col(c) for c in (extra_columns or [])]
    return (bronze.filter(sched.isNotNull())
                  .select(*[v.alias(k) for k, v in cols.items()], *extra))


def flight_snapshots(bronze: DataFrame) -> DataFrame:
    """One row per (flight_key, load time): the greatest row hash, then source file."""
    return latest_by(clean_flights(bronze), ["flight_key", "loaded_at_ts_utc"],
                     SNAPSHOT_DEDUP_ORDER).select(*SNAPSHOT_COLUMNS)


def latest_flight(snapshots: DataFrame) -> DataFrame:
    """The most recently loaded snapshot of each flight (NULL keys form one group)."""
    return latest_by(snapshots, ["flight_key"], LATEST_FLIGHT_ORDER).select(*snapshots.columns)


def latest_flight_from_bronze(bronze: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """``latest_flight(flight_snapshots(bronze))`` in one shuffle instead of two.

    Snapshots are unique per (flight_key, load time), so the newest snapshot of a
    flight is the bronze row with the latest load time and, within that load,
    the greatest row hash and source file.
    """
    cleaned = clean_flights(bronze, extra_columns)
    order = ["loaded_at_ts_utc"] + SNAPSHOT_DEDUP_ORDER
    return latest_by(cleaned, ["flight_key"], order).select(*SNAPSHOT_COLUMNS,
                                                          *(extra_columns or []))


def clean_weather(bronze: DataFrame) -> DataFrame:
    """Bronze weather with a code and a parsed time, renamed with units (not deduplicated)."""
    return (bronze.filter(F.col("airport_code").isNotNull() & F.col("obs_ts_utc").isNotNull())
                  .select(
                      normalize_code("airport_code").alias("airport_iata"),
                      F.col("obs_ts_utc"),
                      F.col("lat").alias("airport_latitude"),
                      F.col("lon").alias("airport_longitude"),
                      F.col("loaded_at").alias("loaded_at_ts_utc"),
                      "temp_c", "feels_like_c", "pressure", "humidity",
                      F.col("wind_speed").alias("wind_speed_mps"),
                      "wind_deg",
                      F.col("visibility").alias("visibility_m"),
                      F.col("weather_main").alias("condition_main"),
                      F.col("weather_desc").alias("condition_description"),
                      "city_id", "source_file", "row_hash"))


def weather_observations(bronze: DataFrame) -> DataFrame:
    """One row per (airport, observation time): the most recently loaded copy."""
    return latest_by(clean_weather(bronze), ["airport_iata", "obs_ts_utc"],
                     OBSERVATION_DEDUP_ORDER).select(*OBSERVATION_COLUMNS)


def weather_by_load(bronze: DataFrame) -> DataFrame:
    """One row per (airport, observation time, load time), from which any past build can choose."""
    return latest_by(clean_weather(bronze), ["airport_iata", "obs_ts_utc", "loaded_at_ts_utc"],
                     ["row_hash", "source_file"]).select(*OBSERVATION_COLUMNS)


def latest_weather(observations: DataFrame) -> DataFrame:
    """The newest observation of each airport."""
    return latest_by(observations, ["airport_iata"], LATEST_WEATHER_ORDER).select(*observations.columns)


# Reference SQL (DuckDB), used by the tests. Each constant is a complete query.

_TITLE_CASE = ("CASE WHEN status IS NULL THEN NULL ELSE array_to_string(list_transform("
               "string_split(trim(status), ''), lambda ch, i: CASE WHEN i = 1 OR NOT "
               "regexp_matches(string_split(trim(status), '')[i - 1], '^\\p{L}$') "
               "THEN upper(ch) ELSE lower(ch) END), '') END")
_STATUS = ("CASE lower(trim(status)) WHEN 'expected' THEN 'scheduled' WHEN 'scheduled' THEN "
           "'scheduled' WHEN 'delayed' THEN 'delayed' WHEN 'departed' THEN 'departed' "
           "WHEN 'cancelled' THEN 'cancelled' WHEN 'canceled' THEN 'cancelled' "
           "WHEN 'arrived' THEN 'arrived' ELSE 'other' END")
_NUMBER = "replace(upper(trim(number)), ' ', '')"
_BEST = "coalesce(movement__revisedTime__utc, movement__scheduledTime__utc)"

CLEAN_FLIGHTS_SQL = f"""
SELECT upper(trim(departure_airport_iata)) || '|' || {_NUMBER} || '|'
         || strftime(movement__scheduledTime__utc, '%Y%m%d%H%M') AS flight_key,
       loaded_at AS loaded_at_ts_utc,
       upper(trim(departure_airport_iata)) AS departure_airport_iata,
       upper(trim(movement__airport__iata)) AS arrival_airport_iata,
       {_NUMBER} AS flight_number_clean,
       upper(trim(airline__iata)) AS airline_iata,
       upper(trim(airline__icao)) AS airline_icao,
       trim(airline__name) AS airline_name,
       {_TITLE_CASE} AS status_raw,
       {_STATUS} AS status_normalized,
       isCargo AS is_cargo, trim(source) AS source, schema_version,
       window_start_utc AS window_start_ts_utc, window_end_utc AS window_end_ts_utc,
       movement__scheduledTime__utc AS sched_dep_ts_utc,
       movement__revisedTime__utc AS revised_dep_ts_utc,
       movement__runwayTime__utc AS runway_ts_utc,
       {_BEST} AS dep_best_ts_utc,
       CAST((epoch(date_trunc('minute', {_BEST}))
             - epoch(date_trunc('minute', movement__scheduledTime__utc))) / 60 AS BIGINT)
         AS dep_delay_min,
       source_file, row_hash, aircraft__reg
FROM ({BRONZE_FLIGHTS_SQL}) b
WHERE movement__scheduledTime__utc IS NOT NULL
"""

_SNAPSHOT_LIST = ", ".join(SNAPSHOT_COLUMNS)

FLIGHT_SNAPSHOTS_SQL = f"""
SELECT {_SNAPSHOT_LIST} FROM ({CLEAN_FLIGHTS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY flight_key, loaded_at_ts_utc
                           ORDER BY row_hash DESC NULLS FIRST, source_file DESC NULLS FIRST) = 1
"""

LATEST_FLIGHT_SQL = f"""
SELECT * FROM ({FLIGHT_SNAPSHOTS_SQL}) s
QUALIFY row_number() OVER (PARTITION BY flight_key
                           ORDER BY loaded_at_ts_utc DESC NULLS FIRST,
                                    window_end_ts_utc DESC NULLS FIRST,
                                    source_file DESC NULLS FIRST) = 1
"""

CLEAN_WEATHER_SQL = f"""
SELECT upper(trim(airport_code)) AS airport_iata, obs_ts_utc,
       lat AS airport_latitude, lon AS airport_longitude, loaded_at AS loaded_at_ts_utc,
       temp_c, feels_like_c, pressure, humidity, wind_speed AS wind_speed_mps, wind_deg,
       visibility AS visibility_m, weather_main AS condition_main,
       weather_desc AS condition_description, city_id, source_file, row_hash
FROM ({BRONZE_WEATHER_SQL}) b
WHERE airport_code IS NOT NULL AND obs_ts_utc IS NOT NULL
"""

WEATHER_OBSERVATIONS_SQL = f"""
SELECT * FROM ({CLEAN_WEATHER_SQL}) c
QUALIFY row_number() OVER (PARTITION BY airport_iata, obs_ts_utc
                           ORDER BY loaded_at_ts_utc DESC NULLS FIRST, row_hash DESC NULLS FIRST,
                                    source_file DESC NULLS FIRST) = 1
"""

LATEST_WEATHER_SQL = f"""
SELECT * FROM ({WEATHER_OBSERVATIONS_SQL}) o
QUALIFY row_number() OVER (PARTITION BY airport_iata
                           ORDER BY obs_ts_utc DESC NULLS FIRST,
                                    loaded_at_ts_utc DESC NULLS FIRST,
                                    row_hash DESC NULLS FIRST, source_file DESC NULLS FIRST) = 1
"""
