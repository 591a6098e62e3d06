"""Uniform shuffle of a table into shards of exact size.

Rows start in logical partitions. A communication matrix says how many rows each
partition sends to each shard; its entries are drawn from the hypergeometric law, so
the result is distributed like one shuffle of the whole table. Rows are permuted inside
their partition, exchanged by the matrix, and permuted again inside their shard.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import apply_session_conf
from contrail.sources.stored import store


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls are good, for any number of balls.

    Inverts the distribution over the values within 40 standard deviations of the mean,
    outside which no double-precision probability is left.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    share, total = good / (good + bad), good + bad
    spread = math.sqrt(drawn * share * (1 - share) * (total - drawn) / max(1, total - 1))
    low = max(low, int(drawn * share - 40 * spread - 40))
    high = min(high, int(drawn * share + 40 * spread + 40))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Counts with the given row and column sums, as a uniform shuffle would give them."""
    rng, open_slots, matrix = np.random.default_rng(seed), list(shards), []
    for size in rows:
        sent, left, slots = [], size, sum(open_slots)
        for here in open_slots:
            slots -= here
            sent.append(draw_hypergeometric(rng, here, slots, left))
            left -= sent[-1]
        open_slots = [a - b for a, b in zip(open_slots, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """(row, shard, slot): every row of ``table`` with its place in a shard.

    ``row`` is a struct of all input columns, so their names never clash with the new
    ones. Shard sizes differ by one at most; slots run gapless from 0. The same table and
    seed give the same shards, up to the order of rows that are equal in every column.
    Nulls are ordinary values and an empty table gives no rows. Only the row count of
    each partition reaches the driver.
    """
    spark = table.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def draw(step: int):
        return F.xxhash64(F.lit(seed), F.lit(step), "row")

    rows = table.select(F.struct("*").alias("row"))
    rows = rows.select("row", F.pmod(draw(0), F.lit(partitions)).alias("part"), draw(1).alias("key"))
    sizes = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    total, parts = sum(sizes.values()), sorted(sizes)
    wanted = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([sizes[p] for p in parts], wanted, seed)
    ends = spark.createDataFrame(
        [(p, [int(x) for x in np.cumsum(sent)]) for p, sent in zip(parts, matrix)],
        "part long, ends array<long>")

    place = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    sent = (rows.withColumn("place", place).join(F.broadcast(ends), "part")
                .select("row", F.size(F.filter("ends", lambda e: e < F.col("place"))).alias("shard")))

    cells = partitions // shards + 1
    sent = sent.select("row", "shard", F.pmod(draw(2), F.lit(cells)).alias("cell"), draw(3).alias("key"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sent.groupBy("shard", "cell").count()
                  .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key")) - 1
    return (sent.withColumn("place", place).join(F.broadcast(starts), ["shard", "cell"])
                .select("row", "shard", (F.col("start") + F.col("place")).alias("slot")))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document in one of 40 shards with near-equal row counts."""
    apply_session_conf(spark)
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shuffle_into_shards(store(rows, "sharding"), 40)
    return placed.select("row.*", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
