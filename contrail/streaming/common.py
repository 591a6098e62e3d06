"""Stream sources, batch-keyed sinks and the change-log reader."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_landed_stream(spark: SparkSession, path: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over landed Parquet: a folder, a glob, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


def batch_writer(out_path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch attempt to its own new folder.

    A batch replayed after a failure carries the same rows and lands in a newer
    ``attempt=`` folder of the same ``batch_id=``; readers keep only the newest
    attempt of each batch, so a replay replaces its own output without anything
    being deleted or overwritten.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        df = transform(batch) if transform else batch
        attempt = f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{out_path}/batch_id={batch_id}/attempt={attempt}")
    return write


def run_available(query_builder, checkpoint: str, foreach_batch, output_mode: str = "append",
                  timeout_s: float | None = None) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    q = (query_builder.writeStream.outputMode(output_mode).foreachBatch(foreach_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()


def read_batches(spark: SparkSession, out_path: str) -> DataFrame:
    """Everything the batch-keyed sink wrote, with its ``batch_id``; newest attempt per batch."""
    rows = spark.read.parquet(out_path)
    newest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # One short row per batch. A shuffle by batch would send all rows of a large one to one task.
    return rows.join(F.broadcast(newest), ["batch_id", "attempt"], "left_semi").drop("attempt")


def current_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest emitted row per key of an update-mode change log."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")

