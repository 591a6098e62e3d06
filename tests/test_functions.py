"""Column functions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions import (
    clean_flight_number, dow_sunday_zero, fit_decimal, great_circle_km, minutes_between,
    normalize_code, normalize_status, parse_local_time, parse_utc_time, title_case_words,
)


def _one(spark, value, schema, expr):
    return spark.createDataFrame([(value,)], f"x {schema}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_text_cleaning(spark):
    assert _one(spark, "  gate-closed ", "string", title_case_words) == "Gate-Closed"
    assert _one(spark, "ON time", "string", title_case_words) == "On Time"
    assert _one(spark, "a1b", "string", title_case_words) == "A1B"
    assert _one(spark, None, "string", title_case_words) is None
    assert _one(spark, " b6 10 1", "string", clean_flight_number) == "B6101"
    assert _one(spark, " bos ", "string", normalize_code) == "BOS"
    for raw, want in [(" Canceled", "cancelled"), ("EXPECTED", "scheduled"), ("Boarding", "other"),
                      (None, "other"), ("arrived", "arrived")]:
        assert _one(spark, raw, "string", normalize_status) == want


def test_time_parsing(spark):
    cases = {"2026-02-01 14:05Z": dt.datetime(2026, 2, 1, 14, 5),
             "2026-02-01T14:05:09Z": dt.datetime(2026, 2, 1, 14, 5, 9),
             "2026-02-01 14:05": dt.datetime(2026, 2, 1, 14, 5),
             "TBD": None, "": None, "2026-02-30 10:00": None, "2026-02-01 14:05+01:00": None}
    for text, want in cases.items():
        assert _one(spark, text, "string", parse_utc_time) == want, text
    df = spark.createDataFrame([("2026-02-01 10:00-05:00",), ("2026-02-01 10:00Z",)], "x string")
    inst, off = parse_local_time(F.col("x"))
    rows = df.select(inst.alias("i"), off.alias("o")).collect()
    assert rows[0]["o"] == -300 and rows[0]["i"] == dt.datetime(2026, 2, 1, 15, 0)
    assert rows[1]["o"] is None and rows[1]["i"] is None


def test_minute_boundaries_and_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 1, 10, 0, 59), dt.datetime(2026, 2, 1, 10, 15))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(minutes_between("a", "b").alias("m"), dow_sunday_zero("a").alias("d")).first()
    assert r["m"] == 15 and r["d"] == 0


def test_decimal_fit_and_distance(spark):
    assert str(_one(spark, 1.005, "double", lambda c: fit_decimal(c, 4, 2))) == "1.01"
    assert _one(spark, 100.0, "double", lambda c: fit_decimal(c, 4, 2)) is None
    assert _one(spark, float("nan"), "double", lambda c: fit_decimal(c, 4, 2)) is None
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0, float("nan"))], "a double, b double, c double, d double, n double")
    r = df.select(great_circle_km("a", "b", "c", "d").alias("k"),
                  great_circle_km("a", "b", "n", "d").alias("z")).first()
    assert abs(r["k"] - 111.195) < 0.01 and r["z"] is None


def test_jobs_pin_the_session_to_utc(spark, sf0001):
    from contrail import jobs
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = jobs.training_rows(spark, sf0001)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert rows.count() > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_literals_keep_their_text(spark):
    from contrail.functions.time import ntz_literal
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = dt.datetime(2026, 3, 8, 2, 30, 59, 123)
        assert spark.range(1).select(ntz_literal(value).alias("t")).first()["t"] == value
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
