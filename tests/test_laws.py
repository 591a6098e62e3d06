"""Laws that tie related jobs together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import history
from tests.duck import normalize, spark_rows


def test_as_of_after_last_load_equals_latest_flight(spark, sf001):
    snaps = jobs.flight_snapshots(spark, sf001)
    last = snaps.agg(F.max("loaded_at_ts_utc")).first()[0]
    cols = ["flight_key", "loaded_at_ts_utc", "status_normalized", "dep_delay_min"]
    for t in (last, last + dt.timedelta(days=3)):
        got = history.latest_flight_as_of(snaps, t)
        want = jobs.latest_flight(spark, sf001).filter(F.col("flight_key").isNotNull())
        assert normalize(spark_rows(got.select(cols))) == normalize(spark_rows(want.select(cols)))


def test_as_of_ignores_later_loads(spark, sf001):
    snaps = jobs.flight_snapshots(spark, sf001)
    t = dt.datetime(2026, 3, 15, 12, 0)
    early = snaps.filter(F.col("loaded_at_ts_utc") <= t)
    cols = ["flight_key", "loaded_at_ts_utc", "dep_delay_min"]
    assert normalize(spark_rows(history.latest_flight_as_of(snaps, t).select(cols))) == \
        normalize(spark_rows(history.latest_flight_as_of(early, t).select(cols)))


def test_lead_sweep_at_180_equals_training_rows(spark, sf001):
    sweep = jobs.training_rows_lead_sweep(spark, sf001).filter(F.col("lead_min") == 180).drop("lead_min")
    rows = jobs.training_rows(spark, sf001)
    assert normalize(spark_rows(sweep)) == normalize(spark_rows(rows.select(*sweep.columns)))


def test_labels_do_not_depend_on_lead(spark, sf001):
    sweep = jobs.training_rows_lead_sweep(spark, sf001).filter(F.col("flight_key").isNotNull())
    per_flight = sweep.groupBy("flight_key").agg(F.countDistinct("is_delayed_15").alias("n"))
    assert per_flight.filter("n > 1").count() == 0
