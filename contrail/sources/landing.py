"""Landing flattened provider rows as partitioned raw Parquet with lineage.

A landed batch is written under ``dt=YYYY-MM-DD/hr=HH/min=MM`` of its fetch
time (zero-padded text, declared as strings so they read back unchanged), with
a lineage map column. Bad payloads go to a quarantine folder next to it. An
empty batch fails the run before anything is written.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans import ingest


PARTITIONS = ("dt", "hr", "min")


class EmptyBatchError(RuntimeError):
    """Raised when a batch yields no rows at all."""


def require_non_empty(df: DataFrame, what: str) -> None:
    """Fail the run on an empty batch (one cheap ``isEmpty`` probe)."""
    if df.isEmpty():
        raise EmptyBatchError(f"no {what} in this batch")


def require_columns(df: DataFrame, needed: list[str], shown: int = 30) -> None:
    """Fail before a job runs when its input lacks columns, naming them."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; available: {', '.join(df.columns[:shown])}")


def partition_columns(time_col: str) -> dict[str, Column]:
    t = F.col(time_col)
    return {"dt": F.date_format(t, "yyyy-MM-dd"), "hr": F.date_format(t, "HH"),
            "min": F.date_format(t, "mm")}


def land(df: DataFrame, out_path: str, time_col: str, lineage: Column) -> None:
    """Append rows partitioned by dt, hr and min of ``time_col``, with a lineage map."""
    append_by_minute(df.withColumns(partition_columns(time_col)).withColumn("lineage", lineage), out_path)


def append_by_minute(df: DataFrame, path: str) -> None:
    """Append to folders by dt, hr and min; rows of a minute meet first, unless they are too many for one task."""
    (df.hint("rebalance", *map(F.col, PARTITIONS))
       .write.mode("append").partitionBy(*PARTITIONS).parquet(path))


def read_landed(spark, path: str) -> DataFrame:
    """Read landed rows back; partition values stay zero-padded text."""
    inferred = spark.read.parquet(path).schema
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in PARTITIONS else f
                           for f in inferred.fields])
    return spark.read.option("basePath", path).schema(schema).parquet(path)


def land_departures(payloads: DataFrame, out_path: str, quarantine_path: str,
                    ingest_ts: dt.datetime, parent_key: str | None = None,
                    caller_lineage: dict[str, str] | None = None) -> DataFrame:
    """Flatten departures payloads, quarantine bad ones, and land the records."""
    records = ingest.departure_records(payloads, "fetched_at")
    require_non_empty(records, "departure records")
    bad = ingest.bad_departure_payloads(payloads)
    bad.write.mode("append").parquet(quarantine_path)
    defaults = {"ingest_ts_utc": ingest_ts.strftime("%Y-%m-%dT%H:%M:%SZ"),
                "source": "departures"}
    if parent_key:
        defaults["parent_key"] = parent_key
    land(records, out_path, "fetched_at", ingest.lineage_map(defaults, caller_lineage))
    return records.drop("fetched_at")


def land_weather(payloads: DataFrame, out_path: str, quarantine_path: str,
                 ingest_ts: dt.datetime, parent_key: str | None = None,
                 caller_lineage: dict[str, str] | None = None) -> DataFrame:
    """Flatten weather payloads, quarantine invalid ones, and land the rows."""
    rows = ingest.weather_rows(payloads)
    require_non_empty(rows, "weather rows")
    ingest.bad_weather_payloads(payloads).write.mode("append").parquet(quarantine_path)
    defaults = {"ingest_ts_utc": ingest_ts.strftime("%Y-%m-%dT%H:%M:%SZ"), "source": "weather"}
    if parent_key:
        defaults["parent_key"] = parent_key
    fetched = F.to_timestamp_ntz("obs_ts_utc", F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    land(rows.withColumn("_fetched_at", fetched), out_path, "_fetched_at",
         ingest.lineage_map(defaults, caller_lineage))
    return rows


def scan_stage(spark, prefix: str, schema: T.StructType) -> DataFrame:
    """Every Parquet file under ``prefix``, fields picked by name, plus audit columns.

    Absent fields read as NULL and extra ones are ignored. ``source_file`` is the
    file's key relative to ``prefix``, taken from the file metadata column.
    """
    base = prefix.rstrip("/") + "/"
    df = (spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(prefix)
          .withColumn("_path", F.col("_metadata.file_path")))
    rel = F.regexp_replace(F.col("_path"), r"^.*?" + _escape_regex(base.split("://")[-1]), "")
    return df.withColumn("source_file", rel).drop("_path")


def _escape_regex(text: str) -> str:
    return re.escape(text)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches whose columns differ; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def write_archive(objects: DataFrame, path: str) -> None:
    """Store archived payload objects as a table partitioned by dt, hr and min."""
    append_by_minute(objects, path)


def list_parquet_files(spark, prefix: str) -> list[str]:
    """Parquet files under ``prefix`` (recursive listing of file metadata only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(prefix)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(path, True)
    out = []
    while it.hasNext():
        name = it.next().getPath().toString()
        leaf = name.rsplit("/", 1)[-1]
        if name.endswith(".parquet") and not leaf.startswith(("_", ".")):
            out.append(name)
    return sorted(out)


def scan_drifting(spark, prefix: str, schema: T.StructType) -> DataFrame:
    """Landed files whose physical column types differ, read as one typed table.

    Files are grouped by their own footer schema; each group is read with that
    schema, cast by name to ``schema`` (absent fields as NULL), and the groups
    are unioned. Only footers are read on the driver, one per file.
    """
    groups: dict[str, list[str]] = {}
    for f in list_parquet_files(spark, prefix):
        groups.setdefault(spark.read.parquet(f).schema.json(), []).append(f)
    frames = []
    for paths in groups.values():
        df = spark.read.parquet(*paths)
        cols = [(F.col(field.name).cast(field.dataType) if field.name in df.columns
                 else F.lit(None).cast(field.dataType)).alias(field.name) for field in schema.fields]
        frames.append(df.select(*cols, F.col("_metadata.file_path").alias("_file")))
    if not frames:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("_file", T.StringType())]))
    return union_batches(*frames)
