"""Bronze: landed rows typed once, hashed, and split into accepted and rejected.

The load is a single scan-and-project stage with no shuffle. A row is rejected
as a whole when a hard cast fails (text where a number is required, a reading
that overflows its decimal, a missing required id); a lenient field (a time
text that does not parse) becomes NULL without rejecting the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.hashing import sha256_of_parts
from contrail.functions.numbers import fit_decimal
from contrail.functions.time import parse_iso_date, parse_local_time, parse_utc_time

HASH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Decimal types of the bronze weather readings: (precision, scale).
WEATHER_DECIMALS = {
    "temp_c": (6, 2),
    "feels_like_c": (6, 2),
    "pressure": (4, 0),
    "humidity": (3, 0),
    "wind_speed": (4, 2),
    "wind_deg": (3, 0),
    "visibility": (5, 0),
}

FLIGHT_UTC_FIELDS = ["movement__scheduledTime__utc", "movement__revisedTime__utc",
                     "movement__runwayTime__utc"]
FLIGHT_LOCAL_FIELDS = ["movement__scheduledTime__local", "movement__revisedTime__local",
                       "movement__runwayTime__local"]

# Column order of the bronze flights table.
BRONZE_FLIGHT_COLUMNS = [
    "number", "callSign", "status", "codeshareStatus", "isCargo", "departure_airport_iata",
    "window_start_utc", "window_end_utc", "source", "schema_version", "sched_dep_date",
    "movement__airport__icao", "movement__airport__iata", "movement__airport__name",
    "movement__airport__timeZone",
    "movement__scheduledTime__utc", "movement__scheduledTime__local",
    "movement__scheduledTime__local_offset_min",
    "movement__revisedTime__utc", "movement__revisedTime__local",
    "movement__revisedTime__local_offset_min",
    "movement__runwayTime__utc", "movement__runwayTime__local",
    "movement__runwayTime__local_offset_min",
    "movement__terminal", "movement__quality", "aircraft__reg", "aircraft__modeS",
    "aircraft__model", "airline__name", "airline__iata", "airline__icao", "movement__runway",
    "source_file", "loaded_at", "row_hash",
]

BRONZE_WEATHER_COLUMNS = [
    "airport_code", "lat", "lon", "obs_ts_utc", "temp_c", "feels_like_c", "pressure",
    "humidity", "wind_speed", "wind_deg", "visibility", "weather_main", "weather_desc",
    "city_id", "source_file", "loaded_at", "row_hash",
]


def schema_version_number(c: Column) -> Column:
    """Version text rounded to a whole number ('1.0' -> 1); NULL when not numeric or too large."""
    return c.try_cast("decimal(38,0)").try_cast("long")


def flight_reject_reason(raw: DataFrame) -> Column:
    """Why a landed departure row cannot be loaded, or NULL when it can."""
    sv = F.col("schema_version")
    return F.when(sv.isNotNull() & schema_version_number(sv).isNull(), F.lit("schema_version"))


def weather_reject_reason(raw: DataFrame) -> Column:
    """Why a landed weather row cannot be loaded, or NULL when it can."""
    overflow = F.lit(False)
    for name, (p, s) in WEATHER_DECIMALS.items():
        overflow = overflow | (F.col(name).isNotNull() & fit_decimal(name, p, s).isNull())
    return (F.when(F.col("city_id").isNull(), F.lit("city_id"))
             .when(overflow, F.lit("overflow")))


def flight_row_hash(sched_ts: Column) -> Column:
    """Content hash of a departure row: identity fields as landed plus parsed times."""
    return sha256_of_parts(
        F.col("number"), F.col("callSign"), F.col("departure_airport_iata"),
        F.col("movement__airport__iata"),
        F.date_format(sched_ts, HASH_TIME_FORMAT),
        F.date_format("window_start_utc", HASH_TIME_FORMAT),
        F.date_format("window_end_utc", HASH_TIME_FORMAT),
    )


def weather_row_hash(obs_ts: Column) -> Column:
    """Content hash of a weather row: code as landed, parsed time, coordinates."""
    return sha256_of_parts(
        F.col("airport_code"), F.date_format(obs_ts, HASH_TIME_FORMAT),
        F.col("lat").try_cast("decimal(9,6)").cast("string"),
        F.col("lon").try_cast("decimal(9,6)").cast("string"),
    )


def judged(raw: DataFrame, reason: Column) -> DataFrame:
    """Landed rows with ``_reject_reason`` and, where there is one, the row as it landed."""
    return raw.withColumns({"_reject_reason": reason,
                            "_landed": F.when(reason.isNotNull(), F.struct(*raw.columns))})


def type_flights(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Typed bronze flight columns plus ``_reject_reason`` and ``_landed``, row by row.

    ``loaded_at`` overrides the landed load time (an incremental load stamps its own).
    """
    cols = {}
    for name in FLIGHT_UTC_FIELDS:
        cols[name] = parse_utc_time(F.col(name))
    for name in FLIGHT_LOCAL_FIELDS:
        instant, offset = parse_local_time(F.col(name))
        cols[name] = instant
        cols[f"{name}_offset_min"] = offset
    cols["schema_version"] = schema_version_number(F.col("schema_version"))
    cols["sched_dep_date"] = parse_iso_date(F.col("sched_dep_date"))
    if loaded_at is not None:
        cols["loaded_at"] = loaded_at
    cols["row_hash"] = flight_row_hash(parse_utc_time(F.col("movement__scheduledTime__utc")))
    typed = judged(raw, flight_reject_reason(raw)).withColumns(cols)
    return typed.select(*BRONZE_FLIGHT_COLUMNS, "_reject_reason", "_landed")


def type_weather(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Typed bronze weather columns plus ``_reject_reason`` and ``_landed``, row by row."""
    obs = parse_utc_time(F.col("obs_ts_utc"))
    cols = {name: fit_decimal(name, p, s) for name, (p, s) in WEATHER_DECIMALS.items()}
    cols["obs_ts_utc"] = obs
    if loaded_at is not None:
        cols["loaded_at"] = loaded_at
    cols["row_hash"] = weather_row_hash(obs)
    typed = judged(raw, weather_reject_reason(raw)).withColumns(cols)
    return typed.select(*BRONZE_WEATHER_COLUMNS, "_reject_reason", "_landed")


def bronze_flights(raw: DataFrame) -> DataFrame:
    """Accepted bronze flight rows: loaded rows that pass every hard cast. Repeats stay."""
    typed = type_flights(raw.filter(F.col("loaded_at").isNotNull()))
    return typed.filter(F.col("_reject_reason").isNull()).drop("_reject_reason", "_landed")


def bronze_weather(raw: DataFrame) -> DataFrame:
    """Accepted bronze weather rows. Repeats stay."""
    typed = type_weather(raw.filter(F.col("loaded_at").isNotNull()))
    return typed.filter(F.col("_reject_reason").isNull()).drop("_reject_reason", "_landed")


def rejected_flights(raw: DataFrame) -> DataFrame:
    """Quarantined departure rows: the landed row, its file and the reason."""
    loaded = raw.filter(F.col("loaded_at").isNotNull())
    return (loaded.withColumn("reject_reason", flight_reject_reason(loaded))
                  .filter(F.col("reject_reason").isNotNull()))


def rejected_weather(raw: DataFrame) -> DataFrame:
    """Quarantined weather rows: the landed row, its file and the reason."""
    loaded = raw.filter(F.col("loaded_at").isNotNull())
    return (loaded.withColumn("reject_reason", weather_reject_reason(loaded))
                  .filter(F.col("reject_reason").isNotNull()))


LOAD_BRONZE_FLIGHTS_COLUMNS = [
    "number", "callSign", "status", "codeshareStatus", "isCargo", "departure_airport_iata",
    "window_start_utc", "window_end_utc", "source", "schema_version", "sched_dep_date",
    "movement__airport__iata", "movement__scheduledTime__utc", "movement__scheduledTime__local",
    "movement__scheduledTime__local_offset_min", "movement__revisedTime__utc",
    "movement__runwayTime__utc", "movement__quality", "airline__iata", "airline__name",
    "source_file", "loaded_at", "row_hash",
]

LOAD_BRONZE_WEATHER_COLUMNS = BRONZE_WEATHER_COLUMNS


def reject_report(raw_departures: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Rejected rows per (source table, landed file, reason), repeats counted."""
    f = (rejected_flights(raw_departures)
         .select(F.lit("raw_departures").alias("source_table"), "source_file",
                 F.col("reject_reason").alias("reason")))
    w = (rejected_weather(raw_weather)
         .select(F.lit("raw_weather").alias("source_table"), "source_file",
                 F.col("reject_reason").alias("reason")))
    return (f.unionByName(w).groupBy("source_table", "source_file", "reason")
             .agg(F.count(F.lit(1)).alias("rejected_rows")))


def load_summary(bronze: DataFrame, table_name: str) -> DataFrame:
    """One row: the table name, its row count and latest load time (NULL when empty)."""
    return bronze.agg(F.count(F.lit(1)).alias("row_count"),
                      F.max("loaded_at").alias("max_loaded_at")) \
                 .select(F.lit(table_name).alias("table_name"), "row_count", "max_loaded_at")


def verify_loads(bronze_flights_df: DataFrame, bronze_weather_df: DataFrame) -> DataFrame:
    """Row count and latest load time of both bronze tables, one row each."""
    return (load_summary(bronze_flights_df, "FLIGHTS")
            .unionByName(load_summary(bronze_weather_df, "WEATHER")))


# Reference SQL (DuckDB) over the landed tables, used by the tests to check the
# Spark plans independently. Each constant is a complete query.

_UTC_RE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?Z?$"
_LOCAL_RE = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2})(:\d{2})?([+-])(\d{2}):(\d{2})$"


def duckdb_parse_utc(col: str) -> str:
    """DuckDB expression parsing UTC text like ``parse_utc_time``."""
    g = [f"regexp_extract({col}, '{_UTC_RE}', {i})" for i in (1, 2, 3)]
    return (f"CASE WHEN regexp_matches({col}, '{_UTC_RE}') THEN TRY_CAST({g[0]} || ' ' || {g[1]}"
            f" || CASE WHEN {g[2]} = '' THEN ':00' ELSE {g[2]} END AS TIMESTAMP) END")


def _duckdb_local(col: str) -> tuple[str, str]:
    g = [f"regexp_extract({col}, '{_LOCAL_RE}', {i})" for i in range(1, 7)]
    ok = f"regexp_matches({col}, '{_LOCAL_RE}')"
    instant = (f"CASE WHEN {ok} THEN TRY_CAST({g[0]} || ' ' || {g[1]} || CASE WHEN {g[2]} = '' "
               f"THEN ':00' ELSE {g[2]} END || {g[3]} || {g[4]} || ':' || {g[5]} AS TIMESTAMPTZ) "
               f"AT TIME ZONE 'UTC' END")
    offset = (f"CASE WHEN {ok} THEN CAST((CASE WHEN {g[3]} = '-' THEN -1 ELSE 1 END) * "
              f"(CAST({g[4]} AS INTEGER) * 60 + CAST({g[5]} AS INTEGER)) AS INTEGER) END")
    return instant, offset


def _duckdb_hash(parts: list[str]) -> str:
    joined = ", ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts)
    return f"unhex(sha256(concat_ws('|', {joined})))"


def _duckdb_time_text(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%g')"


_SCHED = duckdb_parse_utc("movement__scheduledTime__utc")
_SCHED_LOCAL, _SCHED_OFFSET = _duckdb_local("movement__scheduledTime__local")
_SV_NUMBER = "CAST(TRY_CAST(schema_version AS DECIMAL(38,0)) AS BIGINT)"

BRONZE_FLIGHTS_SQL = f"""
SELECT number, callSign, status, codeshareStatus, isCargo, departure_airport_iata,
       window_start_utc, window_end_utc, source, {_SV_NUMBER} AS schema_version,
       CASE WHEN regexp_matches(sched_dep_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
            THEN TRY_CAST(sched_dep_date AS DATE) END AS sched_dep_date,
       movement__airport__iata,
       {_SCHED} AS movement__scheduledTime__utc,
       {_SCHED_LOCAL} AS movement__scheduledTime__local,
       {_SCHED_OFFSET} AS movement__scheduledTime__local_offset_min,
       {duckdb_parse_utc("movement__revisedTime__utc")} AS movement__revisedTime__utc,
       {duckdb_parse_utc("movement__runwayTime__utc")} AS movement__runwayTime__utc,
       movement__quality, airline__iata, airline__name, airline__icao, aircraft__reg,
       source_file, loaded_at,
       {_duckdb_hash(["number", "callSign", "departure_airport_iata", "movement__airport__iata",
                      _duckdb_time_text(_SCHED), _duckdb_time_text("window_start_utc"),
                      _duckdb_time_text("window_end_utc")])} AS row_hash
FROM raw_departures
WHERE loaded_at IS NOT NULL
  AND (schema_version IS NULL OR {_SV_NUMBER} IS NOT NULL)
"""

LOAD_BRONZE_FLIGHTS_SQL = (
    "SELECT " + ", ".join(LOAD_BRONZE_FLIGHTS_COLUMNS) + f" FROM ({BRONZE_FLIGHTS_SQL}) b")

_OBS = duckdb_parse_utc("obs_ts_utc")
_READING_FITS = " AND ".join(
    f"({name} IS NULL OR TRY_CAST({name} AS DECIMAL({p},{s})) IS NOT NULL)"
    for name, (p, s) in WEATHER_DECIMALS.items())

BRONZE_WEATHER_SQL = f"""
SELECT airport_code, lat, lon, {_OBS} AS obs_ts_utc,
       {", ".join(f"TRY_CAST({n} AS DECIMAL({p},{s})) AS {n}" for n, (p, s) in WEATHER_DECIMALS.items())},
       weather_main, weather_desc, city_id, source_file, loaded_at,
       {_duckdb_hash(["airport_code", _duckdb_time_text(_OBS),
                      "CAST(TRY_CAST(lat AS DECIMAL(9,6)) AS VARCHAR)",
                      "CAST(TRY_CAST(lon AS DECIMAL(9,6)) AS VARCHAR)"])} AS row_hash
FROM raw_weather
WHERE loaded_at IS NOT NULL AND city_id IS NOT NULL AND {_READING_FITS}
"""

LOAD_BRONZE_WEATHER_SQL = BRONZE_WEATHER_SQL

REJECT_REPORT_SQL = f"""
SELECT source_table, source_file, reason, COUNT(*) AS rejected_rows FROM (
  SELECT 'raw_departures' AS source_table, source_file, 'schema_version' AS reason
  FROM raw_departures
  WHERE loaded_at IS NOT NULL AND schema_version IS NOT NULL AND {_SV_NUMBER} IS NULL
  UNION ALL
  SELECT 'raw_weather', source_file,
         CASE WHEN city_id IS NULL THEN 'city_id' ELSE 'overflow' END
  FROM raw_weather
  WHERE loaded_at IS NOT NULL AND (city_id IS NULL OR NOT ({_READING_FITS}))
) r GROUP BY ALL
"""

VERIFY_LOADS_SQL = f"""
SELECT 'FLIGHTS' AS table_name, COUNT(*) AS row_count, MAX(loaded_at) AS max_loaded_at
FROM ({BRONZE_FLIGHTS_SQL}) f
UNION ALL
SELECT 'WEATHER', COUNT(*), MAX(loaded_at) FROM ({BRONZE_WEATHER_SQL}) w
"""
