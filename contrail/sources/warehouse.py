"""Layered table storage on plain Parquet with commit logs.

Without a transactional table format, every table here is written as
immutable run or version folders plus a small commit log. A folder becomes
visible only once its commit row is written, as one single-file append, after
the data. A job stopped at any point leaves at most an uncommitted folder,
which readers ignore and a rerun replaces, so nothing is lost or counted twice.

Layout under ``root``:
    loads/<table>/run_id=<id>/outcome=accepted|rejected/   bronze and quarantine
    _ledger/run_id=<id>/                                    loaded files per run
    _commits/run_id=<id>/                                   one-row commit marker per run
    <layer>/<model>/version=<n>/ and <layer>/<model>/_log/  published models
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans.bronze import (
    BRONZE_FLIGHT_COLUMNS, BRONZE_WEATHER_COLUMNS, type_flights, type_weather)
from contrail.session import apply_session_conf
from contrail.sources.raw import RAW_DEPARTURES_SCHEMA, RAW_WEATHER_SCHEMA

LEDGER_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_accepted", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LEDGER_READ_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("run_id", T.StringType())])

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("high_water_mark", T.TimestampNTZType()),
    T.StructField("runs", T.ArrayType(T.StringType())),
])

LAYERS = ["bronze", "silver", "gold"]
BRONZE_TABLES = {"flights": "raw_departures", "weather": "raw_weather"}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


class Warehouse:
    """Bronze loads, the loaded-files ledger and versioned silver and gold models."""

    def __init__(self, spark: SparkSession, root: str):
        apply_session_conf(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    # Layout ---------------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def ensure_layers(self) -> None:
        """Create the layer folders and the ledger if absent."""
        for layer in LAYERS + ["loads", "_ledger", "_commits"]:
            _mkdirs(self.spark, self.path(layer))

    # Ledger ---------------------------------------------------------------------
    def committed_runs(self) -> DataFrame:
        """Run ids whose commit marker exists."""
        path = self.path("_commits")
        empty = self.spark.createDataFrame([], "run_id string")
        if not path_exists(self.spark, path):
            return empty
        return self.spark.read.schema("run_id string, committed_at timestamp_ntz") \
            .parquet(path).select("run_id")

    def ledger(self) -> DataFrame:
        """Loaded-file rows of committed runs (one per file and run)."""
        path = self.path("_ledger")
        empty = self.spark.createDataFrame([], LEDGER_READ_SCHEMA)
        if not path_exists(self.spark, path):
            return empty
        rows = self.spark.read.schema(LEDGER_READ_SCHEMA).parquet(path)
        return rows.join(self.committed_runs(), "run_id", "left_semi").select(
            *[f.name for f in LEDGER_READ_SCHEMA.fields])

    def commit_run(self, run_id: str, files: DataFrame) -> None:
        """Record a run's loaded files in parallel, then commit the run with a one-row marker.

        The marker is a single small file, so the commit is atomic however many
        files the run loaded; ledger rows of a run without a marker are ignored.
        """
        files.select(*[f.name for f in LEDGER_SCHEMA.fields]) \
             .write.parquet(self.path("_ledger", f"run_id={run_id}"))
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        self.spark.createDataFrame([(run_id, now)], "run_id string, committed_at timestamp_ntz") \
            .coalesce(1).write.parquet(self.path("_commits", f"run_id={run_id}"))

    @staticmethod
    def new_run_id(now: dt.datetime) -> str:
        return f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    # Bronze ---------------------------------------------------------------------
    def load_path(self, table: str, run_id: str) -> str:
        return self.path("loads", table, f"run_id={run_id}")

    def load_schema(self, table: str) -> T.StructType:
        """What a load of the table writes, so that loads without rows can be read too."""
        if table == "flights":
            typed = type_flights(self.spark.createDataFrame([], RAW_DEPARTURES_SCHEMA))
        else:
            typed = type_weather(self.spark.createDataFrame([], RAW_WEATHER_SCHEMA))
        return typed.schema.add("outcome", "string")

    def _loads(self, table: str, outcome: str, runs: list[str] | None) -> DataFrame | None:
        path = self.path("loads", table)
        if not path_exists(self.spark, path):
            return None
        rows = self.spark.read.schema(self.load_schema(table).add("run_id", "string")).parquet(path)
        rows = rows.filter(F.col("outcome") == outcome)
        if runs is not None:
            rows = rows.filter(F.col("run_id").isin(runs))
        return rows.join(self.committed_runs(), "run_id", "left_semi")

    def bronze(self, table: str, runs: list[str] | None = None) -> DataFrame | None:
        """Accepted rows of all committed loads, or of the given ones (only their folders are read)."""
        rows = self._loads(table, "accepted", runs)
        columns = BRONZE_FLIGHT_COLUMNS if table == "flights" else BRONZE_WEATHER_COLUMNS
        return None if rows is None else rows.select(*columns)

    def quarantine(self, table: str) -> DataFrame | None:
        """Rejected rows as they landed, with the reason."""
        rows = self._loads(table, "rejected", None)
        return None if rows is None else rows.select("source_file", "loaded_at", "_reject_reason", "_landed")

    # Versioned models -----------------------------------------------------------
    def _log(self, layer: str, model: str) -> DataFrame | None:
        path = self.path(layer, model, "_log")
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def current_version(self, layer: str, model: str) -> tuple[int, dt.datetime | None]:
        """Latest committed version and its high-water mark, or (0, None)."""
        log = self._log(layer, model)
        if log is None:
            return 0, None
        row = log.orderBy(F.col("version").desc()).select("version", "high_water_mark").first()
        return (row["version"], row["high_water_mark"]) if row else (0, None)

    def new_runs(self, table: str, layer: str, model: str) -> list[str]:
        """Committed loads of a table that no committed version of the model has taken in."""
        runs = self.ledger().filter(F.col("source_table") == BRONZE_TABLES[table]).select("run_id").distinct()
        log = self._log(layer, model)
        if log is not None:
            runs = runs.join(log.select(F.explode("runs").alias("run_id")), "run_id", "left_anti")
        return [r["run_id"] for r in runs.collect()]

    def version_folders(self, layer: str, model: str) -> list[str]:
        """Folders of all committed versions, oldest first (one small log read)."""
        log = self._log(layer, model)
        if log is None:
            return []
        rows = log.orderBy("version").select("folder").collect()
        return [self.path(layer, model, r["folder"]) for r in rows]

    def publish(self, layer: str, model: str, df: DataFrame,
                high_water_mark: dt.datetime | None = None, runs: list[str] | None = None) -> int:
        """Write a new version of a model to a new folder, then commit it in the model's log.

        A publish stopped before its log row leaves an uncommitted folder that
        readers never see; nothing existing is overwritten. ``runs`` names the loads that
        the version took in.
        """
        version, _ = self.current_version(layer, model)
        version += 1
        folder = f"version={version}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(self.path(layer, model, folder))
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        self.spark.createDataFrame([(version, folder, now, high_water_mark, runs)], LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.path(layer, model, "_log"))
        return version

    def read_model(self, layer: str, model: str) -> DataFrame | None:
        folders = self.version_folders(layer, model)
        if not folders:
            return None
        return self.spark.read.parquet(folders[-1])
