"""Streaming jobs over landed departures and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.time import truncate_ntz
from contrail.plans import bronze, silver
from contrail.sources.parts import PartTable
from contrail.sources.raw import RAW_DEPARTURES_SCHEMA, RAW_WEATHER_SCHEMA
from contrail.sources.stored import store
from contrail.streaming.common import (
    batch_writer, current_rows, read_batches, read_landed_stream, run_available,
)

DELAY_THRESHOLD_MIN = 15


def _typed_split(batch: DataFrame, table: str) -> DataFrame:
    loaded = batch.filter(F.col("loaded_at").isNotNull())
    typed = bronze.type_flights(loaded) if table == "flights" else bronze.type_weather(loaded)
    return typed.withColumn("outcome", F.when(F.col("_reject_reason").isNull(), "accepted")
                                        .otherwise("rejected"))


def stream_bronze(spark: SparkSession, source: str, out: str, checkpoint: str, table: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Load landed rows into bronze as they land; rejected rows go to the quarantine outcome."""
    schema = RAW_DEPARTURES_SCHEMA if table == "flights" else RAW_WEATHER_SCHEMA
    stream = read_landed_stream(spark, source, schema, max_files_per_trigger)
    run_available(stream, checkpoint,
                  batch_writer(out, lambda b: _typed_split(b, table), partition_by=["outcome"]))


def read_stream_bronze(spark: SparkSession, out: str, table: str, outcome: str = "accepted") -> DataFrame:
    """Bronze rows (``accepted``), or ``rejected`` ones with the reason and the row as landed."""
    cols = bronze.BRONZE_FLIGHT_COLUMNS if table == "flights" else bronze.BRONZE_WEATHER_COLUMNS
    if outcome == "rejected":
        cols = ["source_file", "loaded_at", "_reject_reason", "_landed"]
    return read_batches(spark, out).filter(F.col("outcome") == outcome).select(*cols)


def _accepted_flights(stream: DataFrame) -> DataFrame:
    typed = bronze.type_flights(stream.filter(F.col("loaded_at").isNotNull()))
    return typed.filter(F.col("_reject_reason").isNull()).drop("_reject_reason", "_landed")


def _accepted_weather(stream: DataFrame) -> DataFrame:
    typed = bronze.type_weather(stream.filter(F.col("loaded_at").isNotNull()))
    return typed.filter(F.col("_reject_reason").isNull()).drop("_reject_reason", "_landed")


#: Latest-state tables: how rows are cleaned, their key, their order within the key (first wins)
#: and the part of the table that a key falls into.
LATEST = {
    "latest_flight": (
        RAW_DEPARTURES_SCHEMA, lambda rows: silver.clean_flights(_accepted_flights(rows)), ["flight_key"],
        ["loaded_at_ts_utc", *silver.SNAPSHOT_DEDUP_ORDER],
        "CASE WHEN flight_key IS NOT NULL THEN date_format(sched_dep_ts_utc, 'yyyy-MM-dd') END"),
    "weather_observations": (
        RAW_WEATHER_SCHEMA, lambda rows: silver.clean_weather(_accepted_weather(rows)),
        ["airport_iata", "obs_ts_utc"], silver.OBSERVATION_DEDUP_ORDER,
        "date_format(obs_ts_utc, 'yyyy-MM-dd')"),
    "latest_weather": (
        RAW_WEATHER_SCHEMA, lambda rows: silver.clean_weather(_accepted_weather(rows)), ["airport_iata"],
        silver.LATEST_WEATHER_ORDER, "CAST(pmod(xxhash64(airport_iata), 16) AS STRING)"),
}


def stream_latest(spark: SparkSession, model: str, source: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Merge landed rows into a table of the newest row per key as they arrive.

    The table itself is the state, so memory doesn't grow with the number of keys. Each batch
    rewrites only the parts (days, mostly) that its keys fall into. Late rows count, nothing
    is evicted, and a batch that is replayed after a stop changes nothing.
    """
    schema, clean, keys, order, part = LATEST[model]
    table = PartTable(spark, out)
    run_available(read_landed_stream(spark, source, schema, max_files_per_trigger), checkpoint,
                  lambda batch, _: table.merge(clean(batch), part, keys, order))


def read_latest(spark: SparkSession, model: str, out: str) -> DataFrame:
    """The current table of a latest-state stream."""
    schema, clean, *_ = LATEST[model]
    return PartTable(spark, out).read(clean(spark.createDataFrame([], schema)).schema)


def read_current(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest emitted row per key of a stream that writes changes."""
    return current_rows(read_batches(spark, out), keys)


def stream_load_monitor(spark: SparkSession, departures_source: str, weather_source: str,
                        out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Loaded rows and distinct files per raw table and hourly load-time window."""
    dep = read_landed_stream(spark, departures_source, RAW_DEPARTURES_SCHEMA, max_files_per_trigger) \
        .select(F.lit("raw_departures").alias("table_name"), "source_file", "loaded_at")
    wx = read_landed_stream(spark, weather_source, RAW_WEATHER_SCHEMA, max_files_per_trigger) \
        .select(F.lit("raw_weather").alias("table_name"), "source_file", "loaded_at")
    both = dep.unionByName(wx).filter(F.col("loaded_at").isNotNull())
    # State holds one counter per (table, hour, file); files per hour are counted
    # when the table is read, so no state row ever holds a set of files.
    counts = (both.groupBy("table_name", truncate_ntz("loaded_at", "hour").alias("window_start"),
                           "source_file")
                  .agg(F.count(F.lit(1)).alias("rows")))
    run_available(counts, checkpoint, batch_writer(out), output_mode="update")


def read_load_monitor(spark: SparkSession, out: str) -> DataFrame:
    """Rows and distinct files per (table, hour) from the monitor's change log."""
    per_file = read_current(spark, out, ["table_name", "window_start", "source_file"])
    return (per_file.groupBy("table_name", "window_start")
            .agg(F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("files")))


_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("flight_key", T.StringType()),
    T.StructField("loaded_at_ts_utc", T.TimestampNTZType()),
    T.StructField("row_hash", T.BinaryType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("dep_delay_min", T.LongType()),
    T.StructField("status_normalized", T.StringType()),
    T.StructField("sched_dep_ts_utc", T.TimestampNTZType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("flight_key", T.StringType()),
    T.StructField("alert_loaded_at", T.TimestampNTZType()),
    T.StructField("dep_delay_min", T.LongType()),
    T.StructField("status_normalized", T.StringType()),
    T.StructField("sched_dep_ts_utc", T.TimestampNTZType()),
])
_SCHEDULED_DAY = "date_format(sched_dep_ts_utc, 'yyyy-MM-dd')"


def first_delays(snapshots: DataFrame) -> DataFrame:
    """The earliest snapshot of each flight that shows a delay, as an alert."""
    alert = F.struct(F.col("loaded_at_ts_utc").alias("alert_loaded_at"), *ALERT_SCHEMA.names[2:])
    delayed = snapshots.filter(F.col("dep_delay_min") >= DELAY_THRESHOLD_MIN)
    return delayed.groupBy("flight_key").agg(F.min_by(alert, "loaded_at_ts_utc").alias("alert")) \
                  .select("flight_key", "alert.*")


def stream_delay_alerts(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """One alert per flight the first time its snapshots show a delay of 15+ minutes.

    ``raised`` logs each alert once; a flight has another one there only when a late snapshot with
    an earlier load time, or a better one of the same load, changes which is the first delayed one.
    ``alerts`` holds the current alert of each flight. Both follow from the chosen snapshot of each
    flight and load, kept by day of departure, so a batch computes again only the days it touches.
    """
    snapshots, alerts = PartTable(spark, f"{out}/snapshots"), PartTable(spark, f"{out}/alerts")
    log = batch_writer(f"{out}/raised")

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = silver.clean_flights(_accepted_flights(batch)).filter(F.col("flight_key").isNotNull())
        touched = snapshots.merge(rows.select(*_SNAPSHOT_SCHEMA.names), _SCHEDULED_DAY,
                                  ["flight_key", "loaded_at_ts_utc"], silver.SNAPSHOT_DEDUP_ORDER)
        current = store(first_delays(snapshots.read(_SNAPSHOT_SCHEMA, touched)), "delay_alerts")
        log(current.exceptAll(alerts.read(ALERT_SCHEMA, touched)), batch_id)
        # Last, so that a batch stopped before this raises the same alerts when it is replayed.
        alerts.replace(current.withColumn("part", F.expr(_SCHEDULED_DAY)), emptied=touched)

    run_available(read_landed_stream(spark, source, RAW_DEPARTURES_SCHEMA, max_files_per_trigger), checkpoint, update)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The current alert per flight."""
    return PartTable(spark, f"{out}/alerts").read(ALERT_SCHEMA)
