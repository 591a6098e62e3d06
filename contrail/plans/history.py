"""Per-flight history over the snapshots: status changes, coverage, alerts, rotations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.time import ntz_literal, shift_minutes, whole_minutes_between
from contrail.operators.latest import latest_by
from contrail.plans.silver import CLEAN_FLIGHTS_SQL, FLIGHT_SNAPSHOTS_SQL

DELAY_THRESHOLD_MIN = 15
HORIZON_MINUTES = 360
CUTOFF_LEAD_MINUTES = 180


def _keyed(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(F.col("flight_key").isNotNull())


def _with_previous_status(snapshots: DataFrame) -> DataFrame:
    w = Window.partitionBy("flight_key").orderBy("loaded_at_ts_utc")
    return _keyed(snapshots).withColumn("prev_status", F.lag("status_normalized").over(w))


def status_history(snapshots: DataFrame) -> DataFrame:
    """Each flight's status changes in load order; the first snapshot always counts."""
    changed = (_with_previous_status(snapshots)
               .filter(F.col("prev_status").isNull()
                       | (F.col("prev_status") != F.col("status_normalized"))))
    w = Window.partitionBy("flight_key").orderBy("loaded_at_ts_utc")
    return changed.select("flight_key", "loaded_at_ts_utc", "prev_status", "status_normalized",
                          "dep_delay_min", F.row_number().over(w).cast("int").alias("change_no"))


def status_transition_counts(snapshots: DataFrame) -> DataFrame:
    """How often flights move between two different statuses in consecutive snapshots."""
    moves = (_with_previous_status(snapshots)
             .filter(F.col("prev_status").isNotNull()
                     & (F.col("prev_status") != F.col("status_normalized"))))
    return (moves.groupBy(F.col("prev_status").alias("from_status"),
                          F.col("status_normalized").alias("to_status"))
                 .agg(F.count(F.lit(1)).alias("transitions"),
                      F.countDistinct("flight_key").alias("flights")))


def snapshot_coverage(snapshots: DataFrame, lead_minutes: int = CUTOFF_LEAD_MINUTES) -> DataFrame:
    """How often and how early each flight was observed, and whether by the cutoff."""
    per = (_keyed(snapshots).groupBy("flight_key")
           .agg(F.min("sched_dep_ts_utc").alias("sched_dep_ts_utc"),
                F.count(F.lit(1)).alias("snapshots"),
                F.min("loaded_at_ts_utc").alias("first_loaded_at"),
                F.max("loaded_at_ts_utc").alias("last_loaded_at")))
    return per.select(
        "flight_key", "sched_dep_ts_utc", "snapshots", "first_loaded_at", "last_loaded_at",
        whole_minutes_between("first_loaded_at", "sched_dep_ts_utc").alias("first_seen_lead_min"),
        (F.col("first_loaded_at") <= shift_minutes(F.col("sched_dep_ts_utc"), -lead_minutes))
        .alias("seen_by_cutoff"))


def delay_announce_lead(snapshots: DataFrame, threshold_min: int = DELAY_THRESHOLD_MIN,
                        horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """When a delay of at least the threshold was first shown, relative to departure."""
    qualifying = (_keyed(snapshots)
                  .filter((F.col("dep_delay_min") >= threshold_min)
                          & (F.col("loaded_at_ts_utc")
                             <= shift_minutes(F.col("sched_dep_ts_utc"), horizon_minutes))))
    first = F.min_by(F.struct("loaded_at_ts_utc", "dep_delay_min", "sched_dep_ts_utc"),
                     "loaded_at_ts_utc")
    per = (qualifying.groupBy("flight_key")
           .agg(first.alias("_f"), F.max("dep_delay_min").alias("max_delay_min")))
    return per.select(
        "flight_key", F.col("_f.sched_dep_ts_utc").alias("sched_dep_ts_utc"),
        F.col("_f.loaded_at_ts_utc").alias("first_delay_loaded_at"),
        F.col("_f.dep_delay_min").alias("first_delay_min"),
        whole_minutes_between("_f.loaded_at_ts_utc", "_f.sched_dep_ts_utc")
        .alias("announce_lead_min"),
        "max_delay_min")


def latest_flight_as_of(snapshots: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Every keyed flight's newest snapshot loaded at or before ``as_of``."""
    t = as_of if isinstance(as_of, Column) else ntz_literal(as_of)
    known = _keyed(snapshots).filter(F.col("loaded_at_ts_utc") <= t)
    latest = latest_by(known, ["flight_key"], ["loaded_at_ts_utc"])
    return latest.select(t.alias("as_of"), "flight_key", "loaded_at_ts_utc", "status_normalized",
                         "sched_dep_ts_utc", "dep_best_ts_utc", "dep_delay_min")


def aircraft_rotations(latest_with_reg: DataFrame) -> DataFrame:
    """Each aircraft's legs per UTC day: order, next leg, scheduled gap and inbound delay.

    Input: current flight states with the ``aircraft__reg`` of the chosen row.
    """
    legs = (_keyed(latest_with_reg)
            .withColumn("reg", F.upper(F.trim(F.col("aircraft__reg"))))
            .filter(F.col("reg").isNotNull() & (F.col("reg") != "")))
    w = (Window.partitionBy("reg", F.to_date("sched_dep_ts_utc"))
         .orderBy("sched_dep_ts_utc", "flight_key"))
    return legs.select(
        "reg", "flight_key",
        F.row_number().over(w).cast("int").alias("leg_no"),
        F.lead("flight_key").over(w).alias("next_flight_key"),
        whole_minutes_between(F.col("sched_dep_ts_utc"), F.lead("sched_dep_ts_utc").over(w))
        .alias("next_sched_gap_min"),
        F.lag("dep_delay_min").over(w).alias("prev_delay_min"))


def delay_propagation(latest_with_reg: DataFrame,
                      threshold_min: int = DELAY_THRESHOLD_MIN) -> DataFrame:
    """How often an aircraft's delayed inbound leg is followed by a delayed departure.

    Per departure airport and UTC day, over legs that have an earlier leg of the
    same aircraft that day: legs, inbound_delayed (previous leg delayed by the
    threshold or more), propagated (both delayed), propagation_rate
    (propagated / inbound_delayed, NULL when none) and the mean delay of legs
    whose inbound leg was delayed.
    """
    legs = (_keyed(latest_with_reg)
            .withColumn("reg", F.upper(F.trim(F.col("aircraft__reg"))))
            .filter(F.col("reg").isNotNull() & (F.col("reg") != "")))
    w = (Window.partitionBy("reg", F.to_date("sched_dep_ts_utc"))
         .orderBy("sched_dep_ts_utc", "flight_key"))
    with_prev = legs.select("departure_airport_iata", F.to_date("sched_dep_ts_utc").alias("sched_date"),
                            "dep_delay_min", F.lag("dep_delay_min").over(w).alias("prev_delay_min"),
                            F.row_number().over(w).alias("leg_no"))
    inbound = F.col("prev_delay_min") >= threshold_min
    return (with_prev.filter(F.col("leg_no") > 1)
            .groupBy("departure_airport_iata", "sched_date")
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.count_if(inbound).cast("long").alias("inbound_delayed"),
                 F.count_if(inbound & (F.col("dep_delay_min") >= threshold_min)).cast("long")
                  .alias("propagated"),
                 F.avg(F.when(inbound, F.col("dep_delay_min"))).cast("double")
                  .alias("avg_delay_after_delayed_inbound_min"))
            .withColumn("propagation_rate",
                        F.when(F.col("inbound_delayed") > 0,
                               F.col("propagated") / F.col("inbound_delayed")))
            .select("departure_airport_iata", "sched_date", "legs", "inbound_delayed", "propagated",
                    "propagation_rate", "avg_delay_after_delayed_inbound_min"))

# Reference SQL (DuckDB), used by the tests.

_SNAPS = f"(SELECT * FROM ({FLIGHT_SNAPSHOTS_SQL}) s WHERE flight_key IS NOT NULL)"

STATUS_HISTORY_SQL = f"""
WITH p AS (SELECT *, lag(status_normalized) OVER (PARTITION BY flight_key
                                                  ORDER BY loaded_at_ts_utc) AS prev_status
           FROM {_SNAPS} s)
SELECT flight_key, loaded_at_ts_utc, prev_status, status_normalized, dep_delay_min,
       CAST(row_number() OVER (PARTITION BY flight_key ORDER BY loaded_at_ts_utc) AS INTEGER)
         AS change_no
FROM p WHERE prev_status IS NULL OR prev_status <> status_normalized
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH p AS (SELECT *, lag(status_normalized) OVER (PARTITION BY flight_key
                                                  ORDER BY loaded_at_ts_utc) AS prev_status
           FROM {_SNAPS} s)
SELECT prev_status AS from_status, status_normalized AS to_status, COUNT(*) AS transitions,
       COUNT(DISTINCT flight_key) AS flights
FROM p WHERE prev_status IS NOT NULL AND prev_status <> status_normalized GROUP BY 1, 2
"""

SNAPSHOT_COVERAGE_SQL = f"""
SELECT flight_key, min(sched_dep_ts_utc) AS sched_dep_ts_utc, COUNT(*) AS snapshots,
       min(loaded_at_ts_utc) AS first_loaded_at, max(loaded_at_ts_utc) AS last_loaded_at,
       CAST(trunc((epoch_us(min(sched_dep_ts_utc)) - epoch_us(min(loaded_at_ts_utc)))
                  / 60000000.0) AS BIGINT) AS first_seen_lead_min,
       min(loaded_at_ts_utc) <= min(sched_dep_ts_utc) - INTERVAL 180 MINUTE AS seen_by_cutoff
FROM {_SNAPS} s GROUP BY 1
"""

DELAY_ANNOUNCE_LEAD_SQL = f"""
SELECT flight_key, arg_min(sched_dep_ts_utc, loaded_at_ts_utc) AS sched_dep_ts_utc,
       min(loaded_at_ts_utc) AS first_delay_loaded_at,
       arg_min(dep_delay_min, loaded_at_ts_utc) AS first_delay_min,
       CAST(trunc((epoch_us(arg_min(sched_dep_ts_utc, loaded_at_ts_utc))
                   - epoch_us(min(loaded_at_ts_utc))) / 60000000.0) AS BIGINT) AS announce_lead_min,
       max(dep_delay_min) AS max_delay_min
FROM {_SNAPS} s
WHERE dep_delay_min >= 15 AND loaded_at_ts_utc <= sched_dep_ts_utc + INTERVAL 360 MINUTE
GROUP BY 1
"""

AIRCRAFT_ROTATIONS_SQL = f"""
WITH lf AS (
  SELECT * FROM ({CLEAN_FLIGHTS_SQL}) c
  QUALIFY row_number() OVER (PARTITION BY flight_key ORDER BY loaded_at_ts_utc DESC NULLS FIRST,
                             row_hash DESC NULLS FIRST, source_file DESC NULLS FIRST) = 1),
legs AS (SELECT *, upper(trim(aircraft__reg)) AS reg FROM lf
         WHERE flight_key IS NOT NULL AND upper(trim(aircraft__reg)) <> '')
SELECT reg, flight_key,
       CAST(row_number() OVER w AS INTEGER) AS leg_no,
       lead(flight_key) OVER w AS next_flight_key,
       CAST(trunc((epoch_us(lead(sched_dep_ts_utc) OVER w) - epoch_us(sched_dep_ts_utc))
                  / 60000000.0) AS BIGINT) AS next_sched_gap_min,
       lag(dep_delay_min) OVER w AS prev_delay_min
FROM legs
WINDOW w AS (PARTITION BY reg, CAST(sched_dep_ts_utc AS DATE) ORDER BY sched_dep_ts_utc, flight_key)
"""

DELAY_PROPAGATION_SQL = f"""
WITH lf AS (
  SELECT * FROM ({CLEAN_FLIGHTS_SQL}) c
  QUALIFY row_number() OVER (PARTITION BY flight_key ORDER BY loaded_at_ts_utc DESC NULLS FIRST,
                             row_hash DESC NULLS FIRST, source_file DESC NULLS FIRST) = 1),
legs AS (
  SELECT departure_airport_iata, CAST(sched_dep_ts_utc AS DATE) AS sched_date, dep_delay_min,
         lag(dep_delay_min) OVER w AS prev_delay_min, row_number() OVER w AS leg_no
  FROM lf WHERE flight_key IS NOT NULL AND upper(trim(aircraft__reg)) <> ''
  WINDOW w AS (PARTITION BY upper(trim(aircraft__reg)), CAST(sched_dep_ts_utc AS DATE)
               ORDER BY sched_dep_ts_utc, flight_key))
SELECT departure_airport_iata, sched_date, COUNT(*) AS legs,
       count_if(prev_delay_min >= 15) AS inbound_delayed,
       count_if(prev_delay_min >= 15 AND dep_delay_min >= 15) AS propagated,
       CASE WHEN count_if(prev_delay_min >= 15) > 0
            THEN count_if(prev_delay_min >= 15 AND dep_delay_min >= 15) / count_if(prev_delay_min >= 15)
       END AS propagation_rate,
       avg(CASE WHEN prev_delay_min >= 15 THEN dep_delay_min END)
         AS avg_delay_after_delayed_inbound_min
FROM legs WHERE leg_no > 1 GROUP BY 1, 2
"""
