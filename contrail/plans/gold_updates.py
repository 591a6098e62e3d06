"""Training rows kept up to date: only flights that new data concerns are computed again.

A new snapshot concerns its flight. A new observation concerns the flights of its airport
whose cutoff it now is the nearest one to, whatever their age; those are found by an as-of
join of times alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.time import ntz_literal
from contrail.operators.asof import asof_join
from contrail.plans import gold, silver
from contrail.sources.parts import PartTable
from contrail.sources.stored import store
from contrail.sources.warehouse import Warehouse

#: Training rows are kept by scheduled day; the row of flights without a key stands alone.
PART = "CASE WHEN flight_key IS NOT NULL THEN date_format(sched_dep_ts_utc, 'yyyy-MM-dd') END"


def row_schema(snapshots: DataFrame, observations: DataFrame) -> T.StructType:
    return gold.training_rows(snapshots, observations).schema


def with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.coalesce(F.expr(PART), F.lit("none")))


def flights_with_new_weather(stored: DataFrame, observations: DataFrame, new_weather: DataFrame) -> DataFrame:
    """Keys of stored training rows whose nearest observation is among (airport_iata, obs_ts_utc)."""
    since = new_weather.groupBy("airport_iata").agg(F.min("obs_ts_utc").alias("since"))
    flights = stored.filter("flight_key is not null").select(
        "flight_key", F.col("departure_airport_iata").alias("airport_iata"), "cutoff_ts_utc")
    later = flights.join(since, "airport_iata").filter("cutoff_ts_utc >= since").drop("since")
    nearest = asof_join(later, observations.select("airport_iata", "obs_ts_utc"), left_on=["airport_iata"],
                        right_on=["airport_iata"], left_time="cutoff_ts_utc", right_time="obs_ts_utc",
                        right_cols=[], match_time_alias="obs_ts_utc")
    return nearest.join(new_weather, ["airport_iata", "obs_ts_utc"], "left_semi").select("flight_key")


def update_training_rows(table: PartTable, snapshots: DataFrame, observations: DataFrame, new_flights: DataFrame,
                         new_weather: DataFrame, mark: dt.datetime | None = None) -> None:
    """Bring the stored training rows up to date with snapshots and observations.

    ``new_flights`` (flight_key) and ``new_weather`` (airport_iata, obs_ts_utc) name what has
    been loaded since the last update. Repeating an update changes nothing.
    """
    schema = row_schema(snapshots, observations).add("part", "string")
    concerned = store(new_flights.select("flight_key").unionByName(
        flights_with_new_weather(table.read(schema), observations, new_weather)).distinct()
        .withColumnRenamed("flight_key", "concerned"), "gold_update")
    same = F.col("flight_key").eqNullSafe(F.col("concerned"))
    rows = store(with_part(gold.training_rows(snapshots.join(concerned, same, "left_semi"), observations)), "gold_update")
    days = [row["part"] for row in rows.select("part").distinct().collect()]
    kept = table.read(schema, days).join(concerned, same, "left_anti")
    table.replace(kept.unionByName(rows), mark=mark)


def build_training_rows(table: PartTable, snapshots: DataFrame, observations: DataFrame,
                        mark: dt.datetime | None = None) -> None:
    """Store all training rows, the first time."""
    table.replace(with_part(gold.training_rows(snapshots, observations)), mark=mark)


def incremental_training_rows(table: PartTable, bronze_flights: DataFrame, bronze_weather: DataFrame,
                              built_until: dt.datetime) -> DataFrame:
    """Take in the rows loaded since the table's mark, then raise it to the latest load time.

    A table that doesn't exist yet is first built from the rows loaded until ``built_until``.
    """
    until = F.col("loaded_at") <= ntz_literal(built_until)
    if table.is_new():
        build_training_rows(table, silver.flight_snapshots(bronze_flights.filter(until)),
                            silver.weather_observations(bronze_weather.filter(until)), built_until)
    mark = table.mark()
    snapshots, observations = silver.flight_snapshots(bronze_flights), silver.weather_observations(bronze_weather)
    latest = bronze_flights.select("loaded_at").union(bronze_weather.select("loaded_at")).agg(F.max("loaded_at")).first()[0]
    if latest is not None and latest > mark:
        since = F.col("loaded_at") > ntz_literal(mark)
        update_training_rows(
            table, snapshots, observations, silver.clean_flights(bronze_flights.filter(since)).select("flight_key"),
            silver.clean_weather(bronze_weather.filter(since)).select("airport_iata", "obs_ts_utc").distinct(), latest)
    return table.read(row_schema(snapshots, observations))


def refresh_training_rows(wh: Warehouse, snapshots: DataFrame, observations: DataFrame) -> DataFrame:
    """Take in the loads that the stored training rows don't hold yet; the rows afterwards.

    A stop after the update and before its loads are noted only repeats that update.
    """
    table = PartTable(wh.spark, wh.path("gold", "training_rows"))
    flights, weather = (wh.new_runs(name, "gold", "training_row_loads") for name in ("flights", "weather"))
    if table.is_new():
        build_training_rows(table, snapshots, observations)
    elif flights or weather:
        update_training_rows(
            table, snapshots, observations, silver.clean_flights(wh.bronze("flights", flights)).select("flight_key"),
            silver.clean_weather(wh.bronze("weather", weather)).select("airport_iata", "obs_ts_utc").distinct())
    if flights or weather:
        taken = wh.spark.createDataFrame([(run,) for run in (*flights, *weather)], "run_id string")
        wh.publish("gold", "training_row_loads", taken, runs=[*flights, *weather])
    return table.read(row_schema(snapshots, observations))
