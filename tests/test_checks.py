"""Each data test both passes and fails on small made-up models."""

from __future__ import annotations

import datetime as dt

from contrail.operators import checks
from contrail.plans import quality

T0 = dt.datetime(2026, 3, 1)


def test_not_null_unique_and_combination(spark):
    ok = spark.createDataFrame([("a", T0), ("b", T0)], "k string, t timestamp_ntz")
    bad = spark.createDataFrame([("a", T0), ("a", T0), (None, T0), (None, T0)], "k string, t timestamp_ntz")
    assert checks.not_null_failures(ok, "m", ["k", "t"]).count() == 0
    assert [tuple(r) for r in checks.not_null_failures(bad, "m", ["k", "t"]).collect()] == [("m", "k", 2)]
    assert checks.duplicate_values(ok, "m", "k").count() == 0
    assert [tuple(r) for r in checks.duplicate_values(bad, "m", "k").collect()] == [("m", "k", "a", 2)]
    combos = sorted(tuple(r) for r in checks.duplicate_combinations(bad, "m", ["k", "t"]).collect())
    assert combos == [("m", "NULL|2026-03-01 00:00:00", 2), ("m", "a|2026-03-01 00:00:00", 2)]


def test_all_tests_of_a_model_take_one_scan(spark, tmp_path):
    bad = [("a", T0), ("a", T0), (None, T0), (None, T0), ("b", None)]
    spark.createDataFrame(bad, "k string, t timestamp_ntz").write.parquet(f"{tmp_path}/bad")
    table = spark.read.parquet(f"{tmp_path}/bad")
    found = checks.count_failures(table, "m", ["k", "t"], ["k"], [["k", "t"], ["t"]])
    assert {r.test_name: r.failures for r in found.collect()} == {
        "not_null:m:k": 2, "not_null:m:t": 1, "unique:m:k": 2, "unique_combination:m:k+t": 4, "unique_combination:m:t": 4}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    empty = checks.count_failures(table.limit(0), "m", ["k"], ["k"], [["k", "t"]])
    assert [r.failures for r in empty.collect()] == [0, 0, 0]
    assert [tuple(r) for r in checks.count_failures(table, "m", ["t"], [], []).collect()] == [("not_null:m:t", 1)]


def test_require_columns(spark):
    tables = {"raw_departures": spark.createDataFrame([("x",)], "departure_airport_iata string"),
              "raw_weather": spark.createDataFrame([], quality.REQUIRED_COLUMNS and
                                                   "airport_code string, lat double, lon double, "
                                                   "obs_ts_utc string, city_id long, source_file string, "
                                                   "loaded_at timestamp_ntz"),
              "airport_directory": spark.createDataFrame([], "airport_code string, lat double, lon double")}
    got = [tuple(r) for r in quality.require_columns(spark, tables).collect()]
    assert got == [("raw_departures", "movement__airport__iata", "departure_airport_iata")]
