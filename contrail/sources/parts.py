"""Tables kept in parts, of which an update rewrites only those it touches.

A row's part is a value that its key determines, such as a day. Each update writes the new
content of the parts it touches to a folder of its own, then commits one small file that
names, for every part of the table, the folder that holds it. So a reader sees all of an
update or nothing of it and reads each part once, however many updates there were; a stopped
update leaves the table as it was, and nothing is deleted. Updates must come one at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.latest import latest_by
from contrail.sources.stored import store

COMMIT_SCHEMA = "part string, folder string, mark timestamp_ntz"


class PartTable:
    """A table under ``path`` whose rows carry their part in a text column ``part``."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), list(partition_by)

    def _commits(self) -> list[tuple[int, str]]:
        """Number and path of the commits, in order."""
        log = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_commits/commit=*/part-*")
        found = log.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(log) or []
        paths = [str(status.getPath()) for status in found]
        return sorted((int(path.rsplit("/commit=", 1)[1].split("/")[0]), path) for path in paths)

    def _folders(self) -> tuple[int, list]:
        """Number of commits, and (part, folder, mark) of every part as of the last one."""
        commits = self._commits()
        if not commits:
            return 0, []
        number, path = commits[-1]
        return number, self.spark.read.schema(COMMIT_SCHEMA).parquet(path).collect()

    def is_new(self) -> bool:
        """Whether no update has been committed yet."""
        return not self._commits()

    def mark(self) -> dt.datetime | None:
        """The mark that the last update stored, such as the latest load time taken in."""
        return next((row["mark"] for row in self._folders()[1]), None)

    def read(self, schema: T.StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """The current rows, of all parts or of the given ones; empty before the first update."""
        wanted = None if parts is None else set(parts)
        paths = [f"{self.path}/{row['folder']}/part={row['part']}" for row in self._folders()[1]
                 if row["folder"] and (wanted is None or row["part"] in wanted)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        types = T.StructType([f for f in schema if f.name != "part"]).add("part", "string")
        rows = self.spark.read.schema(types).option("basePath", self.path).option("recursiveFileLookup", "false")
        return rows.parquet(*paths).select(*schema.names)

    def replace(self, rows: DataFrame, emptied: Iterable[str] = (), mark: dt.datetime | None = None) -> None:
        """Put ``rows`` in place of all parts that occur in them and of the ``emptied`` ones."""
        number, known = self._folders()
        folder = f"update={number + 1}-{uuid.uuid4().hex[:12]}"
        target = ["part", *self.partition_by]
        rows.hint("rebalance", *map(F.col, target)).write.partitionBy(*target).parquet(f"{self.path}/{folder}")
        written = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}/part=*")
        listed = written.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(written) or []
        folders = {row["part"]: row["folder"] for row in known} | dict.fromkeys(emptied)
        folders |= {str(status.getPath()).rsplit("/part=", 1)[1]: folder for status in listed}
        # A table without rows still keeps its mark.
        commit = [(part, where, mark) for part, where in folders.items()] or [("none", None, mark)]
        self.spark.createDataFrame(commit, COMMIT_SCHEMA).coalesce(1).write.parquet(
            f"{self.path}/_commits/commit={number + 1}")

    def merge(self, rows: DataFrame, part: str, keys: Sequence[str], order: Sequence[str],
              mark: dt.datetime | None = None) -> list[str]:
        """Keep, for each key, the first by ``order`` of its stored row and the new ones.

        ``part`` is an SQL expression that gives a row's part as plain text; it must depend on the
        key alone. Merging
        the same rows again changes nothing. Returns the parts that the new rows fall into.
        """
        new = store(latest_by(rows, keys, order).withColumn("part", F.coalesce(F.expr(part), F.lit("none"))), "merge")
        touched = [row["part"] for row in new.select("part").distinct().collect()]
        if touched or self.is_new():
            stored = {row["part"] for row in self._folders()[1] if row["folder"]}
            if not stored.isdisjoint(touched):
                new = latest_by(self.read(new.schema, touched).unionByName(new), keys, order)
            self.replace(new, mark=mark)
        return touched
