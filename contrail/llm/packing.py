"""Packing of tokenised documents into training sequences of a fixed length.

Best-fit decreasing over all pieces: longest first, each into the open sequence with the
least room that still holds it. Pieces of one length are alike, so the plan is made from
the number of pieces of each length: a segment tree over remaining capacities finds the
tightest open sequences in logarithmic time, for a whole run of equal pieces at once. The
plan is bounded by the sequence length, whatever the number of documents. Spark then ranks
the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.bpe import ROWS_AT_ONCE, encode_text, rank_file, words_of
from contrail.session import apply_session_conf
from contrail.sources.stored import store

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2


class OpenCapacities:
    """Segment tree over remaining capacities; a node knows whether a sequence is open below."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node := node // 2:
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of an open sequence that holds ``length`` more."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places of all pieces, as (length, first_rank, sequence_id, per_sequence, offset).

    The piece of that length with rank r from ``first_rank`` on, up to the next entry, is
    number ``(r - first_rank) % per_sequence`` from ``offset`` on in sequence
    ``sequence_id + (r - first_rank) // per_sequence``.
    """
    tree, rooms, plan, sequences = OpenCapacities(capacity), defaultdict(list), [], 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            rooms[room].append((first, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, sequences
                available = -(-(total - rank) // (capacity // length))
                sequences += available
            else:
                first, available = rooms[room].pop()
                tree.set(room, bool(rooms[room]))
            per = room // length
            plan.append((length, rank, first, per, capacity - room))
            used = min(total - rank, available * per)
            full, rest = divmod(used, per)
            leave(room - per * length, first, full)
            leave(room - rest * length, first + full, min(1, rest))
            leave(room, first + full + min(1, rest), available - full - min(1, rest))
            rank += used
    return plan


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(row, sequence_id, offset) for every piece; ``pieces`` has a column ``length``.

    Lengths run from 1 to ``capacity``. ``row`` is a struct of the input columns. The
    table is read twice and must give the same rows each time, as a stored one does.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("int").alias("length"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    sizes = rows.groupBy("length", "bucket").count()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = defaultdict(list)
    for length, *place in plan_best_fit(counts, capacity):
        plan[length].append(tuple(place))
    places = spark.createDataFrame(
        list(plan.items()),
        "length int, places array<struct<first_rank: long, first: long, per: long, offset: long>>")

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row")) - 1
    ranked = (rows.withColumn("inside", inside).join(starts, ["length", "bucket"])
                  .select("row", "length", (F.col("start") + F.col("inside")).alias("rank")))
    placed = ranked.join(F.broadcast(places), "length").select(
        "row", "length", "rank",
        F.element_at(F.filter("places", lambda p: p.first_rank <= F.col("rank")), -1).alias("at"))
    nth = F.col("rank") - F.col("at.first_rank")
    return placed.select(
        "row", (F.col("at.first") + F.floor(nth / F.col("at.per"))).cast("long").alias("sequence_id"),
        (F.col("at.offset") + nth % F.col("at.per") * F.col("length")).cast("long").alias("offset"))


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_TEXT) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): tokenised documents, cut where too long.

    Each document ends with ``end_id``. Only documents of more than ``capacity`` tokens are
    cut, so that all pieces but the first are full. A null text is an empty one. Rows that
    share a doc_id are separate documents.
    """
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(ranks)
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                rows, out = batch.slice(begin, ROWS_AT_ONCE), []
                for k, text in enumerate(rows["text"].to_pylist()):
                    ids = encode_text(words, text or "") + end
                    n = len(ids) // 4
                    edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    out += [(k, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                            for piece, (a, b) in enumerate(zip(edges, edges[1:]))]
                of, piece, start, length, crc = map(pa.array, zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(of), piece.cast("int32"), start, length, crc],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long")


def pack_table(documents: DataFrame) -> DataFrame:
    """Pieces of all documents with their place in a sequence of 1,024 tokens."""
    pieces = store(token_pieces(documents, rank_file("byte_bpe_50k.tiktoken")), "packing")
    return pack_best_fit(pieces).select("row.*", "sequence_id", "offset")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into as few sequences of 1,024 tokens as best fit finds."""
    apply_session_conf(spark)
    return pack_table(spark.read.parquet(f"{sf_dir}/documents.parquet"))
