"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail import jobs


def test_approx_distinct_flights_within_error(spark, sf001):
    approx = jobs.approx_distinct_flights(spark, sf001)
    exact = (jobs.flight_snapshots(spark, sf001).filter(F.col("flight_key").isNotNull())
             .groupBy("departure_airport_iata", F.to_date("sched_dep_ts_utc").alias("sched_date"))
             .agg(F.countDistinct("flight_key").alias("exact"), F.count(F.lit(1)).alias("rows")))
    rows = approx.join(exact, ["departure_airport_iata", "sched_date"], "full").collect()
    assert rows
    within5 = 0
    for r in rows:
        assert r["snapshot_rows"] == r["rows"]
        err = abs(r["approx_flights"] - r["exact"])
        if r["exact"] < 50:
            assert err <= 2
        assert err <= 0.10 * r["exact"] or err <= 2
        within5 += err <= 0.05 * r["exact"] or err <= 2
    assert within5 >= 0.95 * len(rows)


def test_approx_quantiles_rank_law(spark, sf001):
    got = {r["departure_airport_iata"]: r for r in jobs.approx_delay_quantiles(spark, sf001).collect()}
    flights = (jobs.latest_flight(spark, sf001)
               .filter(F.col("flight_key").isNotNull() & F.col("departure_airport_iata").isNotNull()
                       & (F.col("status_normalized") != "cancelled"))
               .groupBy("departure_airport_iata").agg(F.collect_list("dep_delay_min").alias("d"))
               .collect())
    for row in flights:
        values = sorted(row["d"])
        n = len(values)
        g = got[row["departure_airport_iata"]]
        assert g["n"] == n
        for q, col in ((0.5, "p50_delay_min"), (0.9, "p90_delay_min"), (0.99, "p99_delay_min")):
            v = g[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, col
            lo, hi = q * n - (0.01 * n + 1), q * n + (0.01 * n + 1)
            assert ranks[0] <= hi and ranks[-1] >= lo
