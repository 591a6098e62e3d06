"""Ingest: provider payloads to flattened raw rows, archives and landing.

Payloads are checked as typed JSON values and read with ``from_json`` against fixed
schemas; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.time import parse_utc_time, truncate_ntz
from contrail.operators.asof import asof_join
from contrail.operators.flatten import leaf_columns
from contrail.sources.stored import store

_S = T.StringType()

DEPARTURE_RECORD_SCHEMA = T.StructType([
    T.StructField("number", _S),
    T.StructField("callSign", _S),
    T.StructField("status", _S),
    T.StructField("codeshareStatus", _S),
    T.StructField("isCargo", T.BooleanType()),
    T.StructField("movement", T.StructType([
        T.StructField("airport", T.StructType([
            T.StructField("icao", _S), T.StructField("iata", _S),
            T.StructField("name", _S), T.StructField("timeZone", _S)])),
        T.StructField("scheduledTime", T.StructType([T.StructField("utc", _S), T.StructField("local", _S)])),
        T.StructField("revisedTime", T.StructType([T.StructField("utc", _S), T.StructField("local", _S)])),
        T.StructField("runwayTime", T.StructType([T.StructField("utc", _S), T.StructField("local", _S)])),
        T.StructField("terminal", _S),
        T.StructField("runway", _S),
        T.StructField("quality", T.ArrayType(_S)),
    ])),
    T.StructField("aircraft", T.StructType([
        T.StructField("reg", _S), T.StructField("modeS", _S), T.StructField("model", _S)])),
    T.StructField("airline", T.StructType([
        T.StructField("name", _S), T.StructField("iata", _S), T.StructField("icao", _S)])),
])

# The 24 record fields of a landed departure row, in landed order.
DEPARTURE_RECORD_FIELDS = [
    "number", "callSign", "status", "codeshareStatus", "isCargo",
    "movement__airport__icao", "movement__airport__iata", "movement__airport__name",
    "movement__airport__timeZone", "movement__scheduledTime__utc",
    "movement__scheduledTime__local", "movement__revisedTime__utc", "movement__revisedTime__local",
    "movement__runwayTime__utc", "movement__runwayTime__local", "movement__terminal",
    "movement__runway", "movement__quality", "aircraft__reg", "aircraft__modeS",
    "aircraft__model", "airline__name", "airline__iata", "airline__icao",
]

STAMP_COLUMNS = ["fetch_id", "element_pos", "departure_airport_iata", "window_start_utc",
                 "window_end_utc", "source", "schema_version", "sched_dep_date"]

DEPARTURES_SOURCE = "departures_api"
SCHEMA_VERSION = "1.0"
DEPARTURE_WINDOW_MINUTES = 180

WEATHER_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("visibility", T.DoubleType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()), T.StructField("feels_like", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()), T.StructField("humidity", T.DoubleType())])),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.DoubleType()), T.StructField("deg", T.DoubleType())])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("main", _S), T.StructField("description", _S)]))),
])


def json_value(text: Column) -> Column:
    """The text as a typed JSON value; NULL when it isn't exactly one valid value.

    The parser stops after the first value, so the text must also parse as a list's only
    element and as an object's only field, which text that goes on after its value cannot.
    An object that names a key twice counts as invalid.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(in_list.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))


def json_fields(value: Column) -> Column:
    """The fields of a JSON object as a map; NULL for every other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_elements(value: Column) -> Column:
    """The elements of a JSON list; NULL for every other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def classify_departure_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``bad_reason`` (NULL when usable) and ``_records`` (the parsed list).

    Reasons: 'invalid_json', 'departures_not_list' (present but not a list,
    JSON null included), 'non_object_element'. A missing key or an empty list
    is usable and yields no rows.
    """
    fields = json_fields(F.col("_json"))
    elements = json_elements(F.try_element_at(fields, F.lit("departures")))
    reason = (F.when(F.col("_json").isNull(), F.lit("invalid_json"))
               .when(F.map_contains_key(fields, "departures") & elements.isNull(),
                     F.lit("departures_not_list"))
               .when(F.exists(elements, lambda e: json_fields(e).isNull()), F.lit("non_object_element")))
    text = F.from_json("payload", "departures STRING")["departures"]
    records = F.when(elements.isNotNull(), F.from_json(text, T.ArrayType(DEPARTURE_RECORD_SCHEMA)))
    return (payloads.withColumn("_json", json_value(F.col("payload")))
            .withColumns({"bad_reason": reason, "_records": records}).drop("_json"))


def departure_records(payloads: DataFrame, *carried: str) -> DataFrame:
    """One flattened, stamped row per list element of the usable payloads.

    ``carried`` names payload columns that each of its records repeats.
    """
    classified = classify_departure_payloads(payloads).filter(F.col("bad_reason").isNull())
    exploded = classified.select(
        "fetch_id", "airport_code", "window_start_utc", *carried,
        F.posexplode("_records").alias("element_pos", "rec"))
    stamps = [
        F.col("fetch_id"),
        F.col("element_pos").cast("int").alias("element_pos"),
        F.col("airport_code").alias("departure_airport_iata"),
        F.col("window_start_utc"),
        F.timestamp_add("MINUTE", F.lit(DEPARTURE_WINDOW_MINUTES), F.col("window_start_utc"))
        .alias("window_end_utc"),
        F.lit(DEPARTURES_SOURCE).alias("source"),
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.date_format("window_start_utc", "yyyy-MM-dd").alias("sched_dep_date"),
    ]
    flat = exploded.select(*stamps, *carried, *leaf_columns(DEPARTURE_RECORD_SCHEMA, "rec"))
    return flat.select(*STAMP_COLUMNS, *DEPARTURE_RECORD_FIELDS, *carried)


def bad_departure_payloads(payloads: DataFrame) -> DataFrame:
    """Quarantine: fetch id and reason of every unusable payload."""
    return (classify_departure_payloads(payloads).filter(F.col("bad_reason").isNotNull())
            .select("fetch_id", "airport_code", "fetched_at", F.col("bad_reason").alias("reason"),
                    "payload"))


def weather_rows(payloads: DataFrame, *carried: str) -> DataFrame:
    """One landed weather row per usable payload: the 14 weather fields and ``carried`` columns."""
    lat, lon, code = F.col("lat"), F.col("lon"), F.col("airport_code")
    usable = payloads.filter(lat.isNotNull() & ~F.isnan(lat) & lon.isNotNull() & ~F.isnan(lon)
                             & (code.isNull() | (F.trim(code) != "")))
    valid = usable.withColumn("_json", json_value(F.col("payload"))).filter("_json is not null")
    p = F.when(json_fields(F.col("_json")).isNotNull(), F.from_json("payload", WEATHER_PAYLOAD_SCHEMA))
    first = F.try_element_at(F.col("_p.weather"), F.lit(1))
    return valid.withColumn("_p", p).select(
        "fetch_id", "airport_code", "lat", "lon",
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("obs_ts_utc"),
        F.col("_p.main.temp").alias("temp_c"),
        F.col("_p.main.feels_like").alias("feels_like_c"),
        F.col("_p.main.pressure").alias("pressure"),
        F.col("_p.main.humidity").alias("humidity"),
        F.col("_p.wind.speed").alias("wind_speed"),
        F.col("_p.wind.deg").alias("wind_deg"),
        F.col("_p.visibility").alias("visibility"),
        first["main"].alias("weather_main"),
        first["description"].alias("weather_desc"),
        F.col("_p.id").alias("city_id"), *carried)


def bad_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Quarantine: weather payloads that are not valid JSON."""
    return (payloads.filter(json_value(F.col("payload")).isNull())
            .select("fetch_id", "airport_code", "fetched_at",
                    F.lit("invalid_json").alias("reason"), "payload"))


def airports_in_use(raw_departures: DataFrame, directory: DataFrame, *by: str) -> DataFrame:
    """Directory airports mentioned by landed departures, as origin or destination.

    ``by`` names columns, such as a run, for each value of which airports are listed. Codes
    are matched exactly as landed. The candidate codes are reduced to a
    distinct set (map-side combined) before the lookup, so the join sees one
    row per code.
    """
    codes = (raw_departures
             .select(*by, F.explode(F.array("departure_airport_iata", "movement__airport__iata"))
                     .alias("airport_code"))
             .filter(F.col("airport_code").isNotNull() & (F.trim("airport_code") != ""))
             .distinct())
    return codes.join(directory.select("airport_code", "lat", "lon"), "airport_code", "inner")


ARCHIVE_COLUMNS = ["fetch_id", "object_key", "dt", "hr", "min", "body", "content_type",
                   "meta_source", "meta_ingest_ts_utc"]


def archive_objects(payloads: DataFrame, source: str = "departures") -> DataFrame:
    """Each payload as an opaque object with a time-partitioned key and metadata."""
    t = truncate_ntz("fetched_at", "second")
    dt_text = F.date_format(t, "yyyy-MM-dd")
    hr_text = F.date_format(t, "HH")
    min_text = F.date_format(t, "mm")
    key = F.concat(F.lit(f"bronze/{source}/dt="), dt_text, F.lit("/hr="), hr_text,
                   F.lit("/min="), min_text, F.lit(f"/{source}_"),
                   F.date_format(t, "yyyyMMdd'T'HHmmss"), F.lit("Z_"),
                   F.col("fetch_id").cast("string"), F.lit(".json"))
    return payloads.select(
        "fetch_id", key.alias("object_key"), dt_text.alias("dt"), hr_text.alias("hr"),
        min_text.alias("min"), F.encode("payload", "UTF-8").alias("body"),
        F.lit("application/json").alias("content_type"), F.lit(source).alias("meta_source"),
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("meta_ingest_ts_utc"))


def payload_field_drift(payloads: DataFrame) -> DataFrame:
    """Leaf fields the departures records actually carry, against the landed schema.

    Every object element of a valid departures list counts, also in payloads
    whose list holds other elements as well.

    Records are walked level by level: objects are opened one level down, every other
    value (texts, lists and nulls included) is a leaf. Each level is stored once, and the
    walk ends when no objects remain.
    """
    departures = F.try_element_at(json_fields(json_value(F.col("payload"))), F.lit("departures"))
    elems = payloads.select("fetch_id", F.posexplode(json_elements(departures)).alias("element_pos", "_value"))
    level = (elems.filter(json_fields(F.col("_value")).isNotNull())
             .select("fetch_id", "element_pos", F.lit("").alias("_path"), "_value"))
    leaves = []
    while not level.isEmpty():
        entries = level.select(
            "fetch_id", "element_pos", "_path",
            F.explode(json_fields(F.col("_value"))).alias("_k", "_v"))
        named = store(entries.select(
            "fetch_id", "element_pos",
            F.when(F.col("_path") == "", F.col("_k"))
             .otherwise(F.concat(F.col("_path"), F.lit("__"), F.col("_k"))).alias("_path"),
            F.col("_v").alias("_value")), "field_drift")
        is_obj = json_fields(F.col("_value")).isNotNull()
        leaves.append(named.filter(~is_obj).select("fetch_id", "element_pos",
                                                   F.col("_path").alias("field")))
        level = named.filter(is_obj)
    found = payloads.select("fetch_id", F.lit(0).alias("element_pos"), F.lit("").alias("field")).limit(0)
    for extra in leaves:
        found = found.unionByName(extra)
    per_record = found.distinct()
    return (per_record.groupBy("field")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("fetch_id").alias("payloads"))
            .withColumn("known", F.col("field").isin(DEPARTURE_RECORD_FIELDS)))


def stage_listing(raw_departures: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Landed files with rows still waiting to be loaded, with partition values."""
    both = (raw_departures.select(F.lit("raw_departures").alias("source_table"), "source_file",
                                  "loaded_at")
            .unionByName(raw_weather.select(F.lit("raw_weather").alias("source_table"),
                                            "source_file", "loaded_at")))
    waiting = (both.groupBy("source_table", "source_file")
               .agg(F.count_if(F.col("loaded_at").isNull()).cast("long").alias("waiting_rows"))
               .filter(F.col("waiting_rows") > 0))
    f = F.col("source_file")

    def part(pattern: str) -> Column:
        text = F.regexp_extract(f, pattern, 1)
        return F.when(text != "", text)

    return waiting.select(
        "source_table", "source_file", "waiting_rows",
        part(r"dt=(\d{4}-\d{2}-\d{2})").try_cast("date").alias("dt"),
        part(r"hr=(\d+)").try_cast("int").alias("hr"),
        part(r"min=(\d+)").try_cast("int").alias("min"))


def lineage_map(defaults: dict[str, Column | str], caller: dict[str, str] | None = None) -> Column:
    """Lineage metadata as a string map; caller keys win over the defaults."""
    caller = caller or {}
    kept = {k: v for k, v in defaults.items() if k not in caller}
    entries = []
    for k, v in list(kept.items()) + list(caller.items()):
        entries += [F.lit(str(k)), v.cast("string") if isinstance(v, Column) else F.lit(str(v))]
    return F.create_map(*entries)


def raw_lineage(raw_departures: DataFrame, raw_weather: DataFrame,
                caller: dict[str, str] | None = None) -> DataFrame:
    """Lineage metadata per landed batch (file): ingest time, source and parent key.

    The ingest time is the batch's earliest fetch time, read in any of the accepted time
    formats. Weather is fetched for the airports of the newest departures landed by then, so
    that departures file is a weather batch's parent. Departures come from the provider and
    have none; entries without a value are left out.
    """
    def batches(rows: DataFrame, source: str, fetched: Column) -> DataFrame:
        return rows.groupBy("source_file").agg(F.min(fetched).alias("fetched_at"), F.count("*").alias("rows")).select(
            F.lit(f"raw_{source}").alias("source_table"), "source_file", "rows", "fetched_at", F.lit(source).alias("source"))

    departures = store(batches(raw_departures, "departures", F.col("window_start_utc")), "raw_lineage")
    # One file for each time is enough to find the newest, and decides ties by name.
    newest = departures.groupBy("fetched_at").agg(F.max("source_file").alias("parent_key")).withColumnRenamed(
        "fetched_at", "landed_at").withColumn("child", F.lit("weather"))
    weather = asof_join(batches(raw_weather, "weather", parse_utc_time("obs_ts_utc")), newest,
                        left_on=["source"], right_on=["child"], left_time="fetched_at", right_time="landed_at",
                        right_cols=["parent_key"])
    meta = lineage_map({
        "ingest_ts_utc": F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "source": F.col("source"),
        "parent_key": F.col("parent_key"),
    }, caller)
    return departures.withColumn("parent_key", F.lit(None).cast("string")).unionByName(weather).select(
        "source_table", "source_file", "rows", F.map_filter(meta, lambda _, value: value.isNotNull()).alias("lineage"))


# Reference SQL (DuckDB), used by the tests.

AIRPORTS_IN_USE_SQL = """
SELECT DISTINCT c.code AS airport_code, d.lat, d.lon
FROM (SELECT departure_airport_iata AS code FROM raw_departures
      UNION ALL SELECT movement__airport__iata FROM raw_departures) c
JOIN airport_directory d ON d.airport_code = c.code
WHERE c.code IS NOT NULL AND trim(c.code) <> ''
"""

STAGE_LISTING_SQL = """
SELECT source_table, source_file, waiting_rows,
       TRY_CAST(nullif(regexp_extract(source_file, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1), '') AS DATE) AS dt,
       TRY_CAST(nullif(regexp_extract(source_file, 'hr=(\\d+)', 1), '') AS INTEGER) AS hr,
       TRY_CAST(nullif(regexp_extract(source_file, 'min=(\\d+)', 1), '') AS INTEGER) AS min
FROM (
  SELECT source_table, source_file, count_if(loaded_at IS NULL) AS waiting_rows FROM (
    SELECT 'raw_departures' AS source_table, source_file, loaded_at FROM raw_departures
    UNION ALL SELECT 'raw_weather', source_file, loaded_at FROM raw_weather) a
  GROUP BY 1, 2) w
WHERE waiting_rows > 0
"""

ARCHIVE_PAYLOADS_SQL = """
WITH p AS (SELECT *, date_trunc('second', fetched_at) AS t FROM departure_payloads)
SELECT fetch_id,
       'bronze/departures/dt=' || strftime(t, '%Y-%m-%d') || '/hr=' || strftime(t, '%H')
         || '/min=' || strftime(t, '%M') || '/departures_' || strftime(t, '%Y%m%dT%H%M%S')
         || 'Z_' || CAST(fetch_id AS VARCHAR) || '.json' AS object_key,
       strftime(t, '%Y-%m-%d') AS dt, strftime(t, '%H') AS hr, strftime(t, '%M') AS min,
       encode(payload) AS body, 'application/json' AS content_type, 'departures' AS meta_source,
       strftime(t, '%Y-%m-%dT%H:%M:%SZ') AS meta_ingest_ts_utc
FROM p
"""

WEATHER_INGEST_SQL = """
SELECT fetch_id, airport_code, lat, lon, strftime(fetched_at, '%Y-%m-%dT%H:%M:%SZ') AS obs_ts_utc,
       TRY_CAST(json_extract(payload, '$.main.temp') AS DOUBLE) AS temp_c,
       TRY_CAST(json_extract(payload, '$.main.feels_like') AS DOUBLE) AS feels_like_c,
       TRY_CAST(json_extract(payload, '$.main.pressure') AS DOUBLE) AS pressure,
       TRY_CAST(json_extract(payload, '$.main.humidity') AS DOUBLE) AS humidity,
       TRY_CAST(json_extract(payload, '$.wind.speed') AS DOUBLE) AS wind_speed,
       TRY_CAST(json_extract(payload, '$.wind.deg') AS DOUBLE) AS wind_deg,
       TRY_CAST(json_extract(payload, '$.visibility') AS DOUBLE) AS visibility,
       json_extract_string(payload, '$.weather[0].main') AS weather_main,
       json_extract_string(payload, '$.weather[0].description') AS weather_desc,
       TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS city_id
FROM weather_payloads
WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
  AND (airport_code IS NULL OR trim(airport_code) <> '')
  AND json_valid(payload) AND json_type(payload) = 'OBJECT'
"""

_REC_PATHS = {name: "$." + name.replace("__", ".") for name in DEPARTURE_RECORD_FIELDS}


def _record_field_sql(name: str) -> str:
    path = _REC_PATHS[name]
    if name == "isCargo":
        return f"TRY_CAST(json_extract(e, '{path}') AS BOOLEAN) AS {name}"
    if name == "movement__quality":
        return f"CAST(json_extract(e, '{path}') AS VARCHAR[]) AS {name}"
    return f"json_extract_string(e, '{path}') AS {name}"


DEPARTURES_INGEST_SQL = f"""
WITH ok AS (
  SELECT * FROM departure_payloads
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.departures') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(
          TRY_CAST(json_extract(payload, '$.departures') AS JSON[]),
          lambda x: coalesce(json_type(x) = 'OBJECT', false))), true)),
el AS (
  SELECT fetch_id, airport_code, window_start_utc,
         unnest(range(coalesce(len(TRY_CAST(json_extract(payload, '$.departures') AS JSON[])), 0)))
           AS element_pos,
         payload FROM ok)
SELECT fetch_id, CAST(element_pos AS INTEGER) AS element_pos,
       airport_code AS departure_airport_iata, window_start_utc,
       window_start_utc + INTERVAL 180 MINUTE AS window_end_utc,
       'departures_api' AS source, '1.0' AS schema_version,
       strftime(window_start_utc, '%Y-%m-%d') AS sched_dep_date,
       {", ".join(_record_field_sql(n) for n in DEPARTURE_RECORD_FIELDS)}
FROM (SELECT *, json_extract(payload, '$.departures[' || element_pos || ']') AS e FROM el) x
"""
