"""Incremental loads and merges: work proportional to what is new.

``load_incremental`` loads each waiting landed file exactly once. Typing,
hashing and the accept/reject split run in one pass that writes both outcomes
of the run; the ledger row written afterwards commits the run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import ntz_literal
from contrail.operators.latest import latest_by
from contrail.plans import bronze, silver
from contrail.sources.stored import store
from contrail.sources.warehouse import BRONZE_TABLES, Warehouse

HISTORY_PREFIX = "initial-"

SUMMARY_COLUMNS = ["source_table", "source_file", "rows_read", "rows_accepted", "rows_rejected",
                   "loaded_at"]


def waiting_files(raw: DataFrame, source_table: str, ledger: DataFrame) -> DataFrame:
    """Files all of whose rows are still unloaded and that no committed run loaded."""
    files = (raw.groupBy("source_file")
                .agg(F.count_if(F.col("loaded_at").isNotNull()).alias("_loaded"))
                .filter(F.col("_loaded") == 0).select("source_file"))
    done = ledger.filter(F.col("source_table") == source_table).select("source_file")
    return files.join(done, "source_file", "left_anti")


def write_load(wh: Warehouse, table: str, rows: DataFrame, run_id: str,
               loaded_at: Column | None = None) -> DataFrame:
    """Type landed rows and store accepted and rejected ones as one run, then commit it.

    Returns one summary row per file. A run without rows commits nothing.
    """
    typed = bronze.type_flights(rows, loaded_at) if table == "flights" else bronze.type_weather(rows, loaded_at)
    path = wh.load_path(table, run_id)
    (typed.withColumn("outcome", F.when(F.col("_reject_reason").isNull(), "accepted").otherwise("rejected"))
          .write.partitionBy("outcome").parquet(path))
    count = lambda outcome: F.count_if(F.col("outcome") == outcome).cast("long")
    summary = (wh.spark.read.schema(wh.load_schema(table)).parquet(path).groupBy("source_file")
               .agg(F.count("*").alias("rows_read"), count("accepted").alias("rows_accepted"),
                    count("rejected").alias("rows_rejected"), F.max("loaded_at").alias("loaded_at"))
               .select(F.lit(BRONZE_TABLES[table]).alias("source_table"), "source_file", "rows_read",
                       "rows_accepted", "rows_rejected", "loaded_at"))
    if summary.isEmpty():
        return summary
    wh.commit_run(run_id, summary)
    return wh.ledger().filter(F.col("run_id") == run_id).select(*SUMMARY_COLUMNS)


def load_table(wh: Warehouse, table: str, raw: DataFrame, now: dt.datetime) -> DataFrame:
    """Load the waiting files of one landed table; return one summary row per loaded file."""
    # Stored, so that Spark knows the size of the list and moves no rows if it is small enough to broadcast.
    files = store(waiting_files(raw, BRONZE_TABLES[table], wh.ledger()), "waiting_files")
    waiting = raw.filter(F.col("loaded_at").isNull()).join(files, "source_file", "left_semi")
    return write_load(wh, table, waiting, Warehouse.new_run_id(now),
                      ntz_literal(now))


def load_history(wh: Warehouse, table: str, raw: DataFrame) -> None:
    """Load the rows that the landed table marks as loaded, once, with their own load times."""
    wh.ensure_layers()
    done = wh.ledger().filter(F.col("run_id").startswith(HISTORY_PREFIX)
                              & (F.col("source_table") == BRONZE_TABLES[table]))
    if done.isEmpty():
        write_load(wh, table, raw.filter(F.col("loaded_at").isNotNull()),
                   f"{HISTORY_PREFIX}{uuid.uuid4().hex[:12]}")


def load_incremental(wh: Warehouse, raw_departures: DataFrame, raw_weather: DataFrame,
                     now: dt.datetime) -> DataFrame:
    """Load every waiting file of both landed tables once, stamped with ``now``."""
    wh.ensure_layers()
    f = load_table(wh, "flights", raw_departures, now)
    w = load_table(wh, "weather", raw_weather, now)
    return f.unionByName(w)


SNAPSHOT_MERGE_COLUMNS = ["flight_key", "loaded_at_ts_utc", "status_normalized", "dep_delay_min",
                          "source_file"]


def append_batch(wh: Warehouse, model: str, bronze_rows: DataFrame, build) -> DataFrame | None:
    """Append the model rows built from bronze rows loaded after the model's high-water mark.

    The new rows are bounded by the largest load time seen now, which becomes
    the new mark in the batch's commit row. Returns the committed batch, or
    None when nothing new was loaded.
    """
    _, hwm = wh.current_version("silver", model)
    new_rows = bronze_rows
    if hwm is not None:
        new_rows = new_rows.filter(F.col("loaded_at") > ntz_literal(hwm))
    new_hwm = new_rows.agg(F.max("loaded_at")).first()[0]
    if new_hwm is None:
        return None
    batch = build(new_rows.filter(F.col("loaded_at") <= ntz_literal(new_hwm)))
    wh.publish("silver", model, batch, high_water_mark=new_hwm)
    return wh.spark.read.parquet(wh.version_folders("silver", model)[-1])


def incremental_flight_snapshots(wh: Warehouse, bronze_flights: DataFrame,
                                 initial_high_water_mark: dt.datetime | None = None) -> DataFrame:
    """Extend the stored snapshots with loads after the stored high-water mark.

    New snapshots have load times above the mark, so they never collide with
    stored ones: each run appends one committed batch folder instead of
    rewriting the table. The mark is stored in the commit log row.
    """
    model = "flight_snapshots_incremental"
    if wh.current_version("silver", model)[0] == 0 and initial_high_water_mark is not None:
        seed = bronze_flights.filter(F.col("loaded_at") <= ntz_literal(initial_high_water_mark))
        wh.publish("silver", model, silver.flight_snapshots(seed),
                   high_water_mark=initial_high_water_mark)
    append_batch(wh, model, bronze_flights, silver.flight_snapshots)
    return stored_snapshots(wh, model)


def stored_snapshots(wh: Warehouse, model: str = "flight_snapshots_incremental") -> DataFrame:
    """All committed snapshot batches.

    Batches hold disjoint load times (each starts above the previous mark) and
    an uncommitted batch is never read, so the union needs no deduplication.
    """
    paths = wh.version_folders("silver", model)
    return wh.spark.read.parquet(*paths).select(*silver.SNAPSHOT_COLUMNS) if paths else None


# Silver models that refreshes keep up to date: bronze table, builder from bronze rows, key,
# order within the key, and whether new rows are appended as a batch or merged into the table.
SILVER = {
    "flight_snapshots": ("flights", silver.flight_snapshots, ["flight_key", "loaded_at_ts_utc"],
                         silver.SNAPSHOT_DEDUP_ORDER, "append"),
    "latest_flight": ("flights", silver.latest_flight_from_bronze, ["flight_key"],
                      ["loaded_at_ts_utc", *silver.SNAPSHOT_DEDUP_ORDER], "merge"),
    "weather_observations": ("weather", silver.weather_observations, ["airport_iata", "obs_ts_utc"],
                             silver.OBSERVATION_DEDUP_ORDER, "append"),
    "latest_weather": ("weather", lambda rows: silver.latest_weather(silver.weather_observations(rows)),
                       ["airport_iata"], silver.LATEST_WEATHER_ORDER, "merge"),
}


def take_new_loads(wh: Warehouse, model: str) -> None:
    """Bring a silver model up to date with the loads that it has not taken in yet.

    Each version's commit row names the loads in it. So a model that a stop left behind
    catches up in the next run, whatever load times its rows carry, and no load counts twice.
    """
    table, build, keys, order, how = SILVER[model]
    runs = wh.new_runs(table, "silver", model)
    if not runs:
        return
    rows = build(wh.bronze(table, runs))
    stored = wh.read_model("silver", model) if how == "merge" else None
    if stored is not None:
        rows = latest_by(stored.unionByName(rows), keys, order).select(*rows.columns)
    wh.publish("silver", model, rows, runs=runs)


def stored_silver(wh: Warehouse, model: str) -> DataFrame:
    """A silver model as stored; several batches are reduced by key, since loads can share keys."""
    table, build, keys, order, how = SILVER[model]
    folders = wh.version_folders("silver", model)
    if not folders:
        return build(wh.bronze(table, []))
    if how == "merge" or len(folders) == 1:
        return wh.spark.read.parquet(folders[-1])
    batches = wh.spark.read.parquet(*folders)
    return latest_by(batches, keys, order).select(*batches.columns)


LATEST_MERGE_COLUMNS = ["flight_key", "loaded_at_ts_utc", "status_normalized", "sched_dep_ts_utc",
                        "dep_delay_min", "source_file"]


def upsert_latest_flight(wh: Warehouse, bronze_flights: DataFrame, t: dt.datetime) -> DataFrame:
    """Merge snapshots loaded after ``t`` into a stored latest-flight table built up to ``t``.

    The merge is a union of the stored rows with each flight's best new
    snapshot, reduced by the latest-flight ranking: rows are updated when a
    new snapshot ranks above them, new flights are inserted, nothing is
    deleted. Applying the same new rows twice changes nothing.
    """
    stamp = ntz_literal(t)
    if wh.current_version("silver", "latest_flight")[0] == 0:
        existing = silver.latest_flight(
            silver.flight_snapshots(bronze_flights.filter(F.col("loaded_at") <= stamp)))
        wh.publish("silver", "latest_flight", existing, high_water_mark=t)
    stored = wh.read_model("silver", "latest_flight")
    new_snaps = silver.flight_snapshots(bronze_flights.filter(F.col("loaded_at") > stamp))
    candidates = silver.latest_flight(new_snaps)
    merged = latest_by(stored.unionByName(candidates), ["flight_key"],
                       silver.LATEST_FLIGHT_ORDER).select(*stored.columns)
    wh.publish("silver", "latest_flight", merged)
    return wh.read_model("silver", "latest_flight")
