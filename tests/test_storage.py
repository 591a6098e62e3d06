"""Storage commit rules: replays count once, uncommitted output stays invisible."""

from __future__ import annotations

import tempfile

from contrail.sources.warehouse import Warehouse
from contrail.streaming.common import batch_writer, read_batches


def test_replayed_stream_batch_counts_once(spark):
    out = tempfile.mkdtemp(prefix="sink-") + "/t"
    write = batch_writer(out)
    batch0 = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(batch0, 0)
    write(batch0, 0)
    write(spark.createDataFrame([(3, "c")], "k int, v string"), 1)
    rows = sorted((r["batch_id"], r["k"]) for r in read_batches(spark, out).collect())
    assert rows == [(0, 1), (0, 2), (1, 3)]


def test_uncommitted_version_is_invisible(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.publish("silver", "m", spark.createDataFrame([(1,)], "x int"))
    # A publish that wrote its folder but stopped before its log row.
    spark.createDataFrame([(2,)], "x int").write.parquet(wh.path("silver", "m", "version=2-stopped"))
    assert [r["x"] for r in wh.read_model("silver", "m").collect()] == [1]
    wh.publish("silver", "m", spark.createDataFrame([(3,)], "x int"))
    assert [r["x"] for r in wh.read_model("silver", "m").collect()] == [3]
    assert wh.current_version("silver", "m")[0] == 2
