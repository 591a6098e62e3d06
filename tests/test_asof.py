"""The bucketed as-of join equals joining every earlier row and keeping the newest."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from contrail.operators.asof import asof_join

BASE = dt.datetime(2026, 3, 1)


def _make(seed: int):
    rnd = random.Random(seed)
    keys = ["A", "B", "C", None]
    left = []
    for i in range(300):
        k = rnd.choice(keys)
        t = BASE + dt.timedelta(minutes=rnd.randrange(0, 4 * 1440)) if rnd.random() > 0.03 else None
        left.append((i, k, t))
    right = []
    for j in range(200):
        k = rnd.choice(keys)
        t = BASE + dt.timedelta(minutes=rnd.randrange(-600, 4 * 1440)) if rnd.random() > 0.03 else None
        avail = t + dt.timedelta(minutes=rnd.randrange(0, 900)) if t else None
        val = rnd.random() if rnd.random() > 0.2 else None
        right.append((k, t, avail, val, j))
    # Exact ties with left times and bucket boundaries.
    right.append(("A", left[0][2], left[0][2], 0.5, 999) if left[0][1] == "A" else ("A", BASE, BASE, 0.5, 999))
    right.append(("B", BASE + dt.timedelta(days=1), BASE + dt.timedelta(days=1), 0.25, 998))
    left.append((1000, "B", BASE + dt.timedelta(days=1)))
    return left, right


def _brute(left, right, known: bool):
    out = {}
    for i, k, t in left:
        best = None
        if k is not None and t is not None:
            for rk, rt, ra, val, j in right:
                if rk == k and rt is not None and rt <= t and (not known or (ra is not None and ra <= t)):
                    if best is None or rt > best[0]:
                        best = (rt, val, j)
        out[i] = best
    return out


@pytest.mark.parametrize("known", [False, True])
@pytest.mark.parametrize("bucket,salts", [(60, 1), (1440, 1), (100000, 1), (1440, 5)])
def test_asof_equals_join_then_rank(spark, known, bucket, salts):
    left, right = _make(7 + bucket)
    ldf = spark.createDataFrame(left, "id int, k string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "rk string, rt timestamp_ntz, ra timestamp_ntz, val double, j int")
    # Keep right times unique per key, as the observations are.
    rdf = rdf.dropDuplicates(["rk", "rt"])
    right_unique = [tuple(r) for r in rdf.collect()]
    got = asof_join(ldf, rdf, left_on=["k"], right_on=["rk"], left_time="t", right_time="rt",
                    right_cols=["val", "j"], right_available="ra" if known else None,
                    bucket_minutes=bucket, match_time_alias="match_t", left_salts=salts)
    rows = {r["id"]: r for r in got.collect()}
    assert len(rows) == len(left) and got.count() == len(left)
    want = _brute(left, right_unique, known)
    for i, best in want.items():
        r = rows[i]
        if best is None:
            assert r["match_t"] is None and r["j"] is None
        else:
            assert (r["match_t"], r["j"]) == (best[0], best[2])


def test_null_reading_is_not_filled_from_older_rows(spark):
    left = spark.createDataFrame([(1, "A", BASE + dt.timedelta(hours=5))], "id int, k string, t timestamp_ntz")
    right = spark.createDataFrame([("A", BASE, 1.0), ("A", BASE + dt.timedelta(hours=1), None)],
                                  "rk string, rt timestamp_ntz, val double")
    r = asof_join(left, right, left_on=["k"], right_on=["rk"], left_time="t", right_time="rt",
                  right_cols=["val"], match_time_alias="m").first()
    assert r["m"] == BASE + dt.timedelta(hours=1) and r["val"] is None


def test_left_eligibility(spark):
    left = spark.createDataFrame([(1, "A", BASE), (2, "A", BASE)], "id int, k string, t timestamp_ntz")
    right = spark.createDataFrame([("A", BASE, 1.0)], "rk string, rt timestamp_ntz, val double")
    got = {r["id"]: r["val"] for r in asof_join(
        left, right, left_on=["k"], right_on=["rk"], left_time="t", right_time="rt",
        right_cols=["val"], left_eligible=F.col("id") == 1).collect()}
    assert got == {1: 1.0, 2: None}
