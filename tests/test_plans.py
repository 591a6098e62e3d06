"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

from contrail import jobs
from contrail.plans import ingest
from contrail.plans.models import Layers


def _plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_training_rows_plan(spark, sf0001):
    plan = _plan(Layers(spark, sf0001).training_rows)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # Every landed table is scanned once.
    scans = re.findall(r"FileScan parquet \[(\w+)", plan)
    assert len(scans) == len(set(scans)) == 2
    # The as-of window is partitioned by key, time bucket and salt.
    assert re.search(r"Window \[max_by\(.*windowspecdefinition\(_k0#\d+L?, _b#\d+L?, _salt#\d+", plan)


def test_top1_models_limit_before_the_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (Layers(spark, sf0001).flight_snapshots, Layers(spark, sf0001).latest_flight,
                   Layers(spark, sf0001).weather_observations):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "WindowGroupLimit" in plan and ", Partial" in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.delay_by_airport(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", jobs.delay_by_airport(spark, sf0001)
                       ._jdf.queryExecution().executedPlan().toString())
    assert "FileScan" in plan
    assert schema is None or "aircraft__model" not in schema.group(1)


def test_reports_have_no_python(spark, sf0001):
    layers = Layers(spark, sf0001)
    for df in (jobs.delay_by_airport(spark, sf0001), jobs.weather_hourly_fill(spark, sf0001),
               jobs.rolling_weather_features(spark, sf0001), jobs.status_history(spark, sf0001),
               ingest.departure_records(layers.departure_payloads),
               ingest.weather_rows(layers.weather_payloads)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
