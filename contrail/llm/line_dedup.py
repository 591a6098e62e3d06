"""Removal of lines that many documents repeat.

Batches of documents are added from the largest ids to the smallest. Each batch is
reduced to one row per line key (how many documents hold it, and the last of them) and
kept as a sorted run. Runs are levelled: when a level is full, its runs are merged into
one run of the next level. Keys that earlier runs have settled are anti-joined away
before a batch is stored, so a line that stands in every document is written a few times,
not once a batch.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import apply_session_conf
from contrail.sources.stored import store

SPACE = " \t\n\x0b\x0c\r"
KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def line_sightings(documents: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, text_key, place, key_a, key_b) of every line whose key is long enough.

    The two hashes of a key stand for its text; ``text_key`` tells documents with the
    same id apart.
    """
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                             F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    keys = lines.filter(F.char_length("line") >= min_chars) \
                .withColumn("line", line_key(F.col("line"))) \
                .filter(F.char_length("line") >= min_chars)
    return keys.select("doc_id", "text_key", "place", F.xxhash64("line").alias("key_a"),
                       F.xxhash64(F.lit(1), "line").alias("key_b"))


class LineRuns:
    """Levelled sorted runs of (key_a, key_b, documents, last_id)."""

    def __init__(self, min_documents: int, runs_per_level: int = 3):
        self.min_documents, self.runs_per_level = min_documents, runs_per_level
        self.levels: list[list[DataFrame]] = []

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, runs)
        return rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"),
                                      F.max("last_id").alias("last_id"))

    def repeated(self) -> DataFrame | None:
        """Keys found in enough documents so far, with the last document of each."""
        runs = [run for level in self.levels for run in level]
        return self.merged(runs).filter(F.col("documents") >= self.min_documents) if runs else None

    def add(self, sightings: DataFrame) -> None:
        """Add a batch of documents, all of whose ids are below those added before."""
        batch = (sightings.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one"))
                          .groupBy(*KEY).agg(F.count("one").alias("documents"),
                                             F.max("doc_id").alias("last_id")))
        settled = self.repeated()
        if settled is not None:
            batch = batch.join(settled, KEY, "left_anti")
        self._keep(batch, 0)

    def _keep(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(store(run.sortWithinPartitions(*KEY), "line_runs"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._keep(self.merged(full), level + 1)


def id_ranges(documents: DataFrame, batches: int) -> list[Column]:
    """Conditions that split the documents by id, largest first; null ids come last."""
    low, high = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return [F.lit(True)]
    cuts = sorted({low + (high - low + 1) * k // batches for k in range(1, batches)}, reverse=True)
    doc_id, above = F.col("doc_id"), [high + 1, *cuts]
    parts = [(doc_id >= cut) & (doc_id < top) for top, cut in zip(above, cuts)]
    return [*parts, (doc_id < above[-1]) | doc_id.isNull()]


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3,
                        batches: int = 4) -> DataFrame:
    """(row, text, n_lines, n_dropped): each document without its repeated lines.

    A line goes if its key has ``min_chars`` characters or more, ``min_documents``
    documents hold it and this is not the one with the largest id. ``row`` is a struct of
    the input columns. A null text counts as one empty line and gives an empty text. Rows
    with the same doc_id count as one document; a null id is smaller than any other.
    """
    rows = documents.select(F.struct("*").alias("row"), "doc_id",
                            F.coalesce("text", F.lit("")).alias("text"))
    runs = LineRuns(min_documents)
    for part in id_ranges(documents, batches):
        runs.add(line_sightings(rows.filter(part), min_chars))
    dropped = (line_sightings(rows, min_chars).join(runs.repeated(), KEY)
               .filter(~F.col("doc_id").eqNullSafe(F.col("last_id")))
               .groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
               .agg(F.collect_set("place").alias("dropped")))
    found = rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("of_id"))
                      & (F.xxhash64("text") == F.col("of_key")), "left")
    lines = found.select("row", F.split("text", "\n", -1).alias("lines"),
                         F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    kept = lines.select("row", "lines", F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped").alias("kept"))
    return kept.select(
        "row", F.array_join(F.transform("kept", lambda k: F.get("lines", k)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


def dedup_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines before and dropped, and a digest of the text that stays."""
    apply_session_conf(spark)
    kept = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
