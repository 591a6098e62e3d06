"""Landing: partitioned output, lineage with caller keys winning, empty batches fail."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile

import pytest
from pyspark.sql import types as T

from contrail.sources import landing
from contrail.sources.raw import DEPARTURE_PAYLOADS_SCHEMA

START = dt.datetime(2026, 3, 1, 6, 5)


def test_land_departures_partitions_and_lineage(spark):
    body = json.dumps({"departures": [{"number": "AB 1"}]})
    payloads = spark.createDataFrame([(1, "BOS", START, START, body), (2, "BOS", START, START, "{x")],
                                     DEPARTURE_PAYLOADS_SCHEMA)
    out = tempfile.mkdtemp(prefix="land-")
    landing.land_departures(payloads, f"{out}/rows", f"{out}/bad", START, parent_key="p/1",
                            caller_lineage={"source": "replay"})
    assert glob.glob(f"{out}/rows/dt=2026-03-01/hr=06/min=05/*.parquet")
    row = landing.read_landed(spark, f"{out}/rows").first()
    assert (row["dt"], row["hr"], row["min"]) == ("2026-03-01", "06", "05")
    assert row["lineage"] == {"ingest_ts_utc": "2026-03-01T06:05:00Z", "parent_key": "p/1",
                              "source": "replay"}
    assert spark.read.parquet(f"{out}/bad").first()["reason"] == "invalid_json"


def test_empty_batch_fails(spark):
    payloads = spark.createDataFrame([(1, "BOS", START, START, "{}")], DEPARTURE_PAYLOADS_SCHEMA)
    out = tempfile.mkdtemp(prefix="land-")
    with pytest.raises(landing.EmptyBatchError):
        landing.land_departures(payloads, f"{out}/rows", f"{out}/bad", START)
    assert not glob.glob(f"{out}/rows/*")


def test_require_columns_names_missing(spark):
    df = spark.createDataFrame([("x",)], "airport_code string")
    with pytest.raises(ValueError, match="lat"):
        landing.require_columns(df, ["airport_code", "lat"])


def test_scan_stage_picks_fields_and_file_keys(spark):
    out = tempfile.mkdtemp(prefix="stage-")
    spark.createDataFrame([(1, "a")], "x long, extra string").write.parquet(f"{out}/dt=2026-03-01/b1")
    spark.createDataFrame([(2,)], "x long").write.parquet(f"{out}/dt=2026-03-02/b2")
    schema = T.StructType([T.StructField("x", T.LongType())])
    rows = landing.scan_stage(spark, out, schema).collect()
    assert sorted(r["x"] for r in rows) == [1, 2]
    assert all(r["source_file"].startswith("dt=2026-03-0") for r in rows)


def test_scan_drifting_reads_int_and_double_files(spark):
    out = tempfile.mkdtemp(prefix="drift-")
    spark.createDataFrame([(1, 10)], "id long, visibility long").write.parquet(f"{out}/a")
    spark.createDataFrame([(2, 9.5)], "id long, visibility double").write.parquet(f"{out}/b")
    spark.createDataFrame([(3,)], "id long").write.parquet(f"{out}/c")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("visibility", T.DoubleType())])
    rows = sorted((r["id"], r["visibility"]) for r in landing.scan_drifting(spark, out, schema).collect())
    assert rows == [(1, 10.0), (2, 9.5), (3, None)]
