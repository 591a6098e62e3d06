"""Operational reports over current flight states and training rows.

All are aggregations with partial (map-side) combining; the only windows run
over already-aggregated rows (one per airport or airline and day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.numbers import great_circle_km
from contrail.functions.time import dow_sunday_zero
from contrail.plans.silver import LATEST_FLIGHT_SQL
from contrail.plans.weather import AIRPORT_DAY_WEATHER_SQL

DELAY_THRESHOLD_MIN = 15
TOP_ROUTES = 20
MIN_ROUTE_FLIGHTS = 30



def _is_delayed() -> F.Column:
    return F.col("dep_delay_min") >= DELAY_THRESHOLD_MIN


def _is_cancelled() -> F.Column:
    return F.col("status_normalized") == "cancelled"


def _keyed(latest: DataFrame, *required: str) -> DataFrame:
    cond = F.col("flight_key").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return latest.filter(cond)


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def delay_by_airport(latest: DataFrame) -> DataFrame:
    """Flights, mean delay and delayed and cancelled shares per departure airport."""
    return (_keyed(latest, "departure_airport_iata")
            .groupBy("departure_airport_iata")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("dep_delay_min").cast("double").alias("avg_delay_min"),
                 _share(_is_delayed()).alias("delayed_15_share"),
                 _share(_is_cancelled()).alias("cancelled_share")))


def cancellation_trend(latest: DataFrame) -> DataFrame:
    """Cancelled share per departure airport and scheduled day."""
    return (_keyed(latest, "departure_airport_iata")
            .groupBy("departure_airport_iata", F.to_date("sched_dep_ts_utc").alias("sched_date"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(_is_cancelled()).cast("long").alias("cancelled"))
            .withColumn("cancelled_share", F.col("cancelled") / F.col("flights")))


def weather_impact(training: DataFrame) -> DataFrame:
    """Delay-label rate and mean temperature per weather condition at the cutoff."""
    return (training.filter(F.col("flight_key").isNotNull())
            .groupBy("condition_main")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("is_delayed_15") == 1).cast("long").alias("delayed"),
                 F.avg("temp_c").cast("double").alias("avg_temp_c"))
            .select("condition_main", "flights", "delayed",
                    (F.col("delayed") / F.col("flights")).alias("delay_rate"), "avg_temp_c"))


def airline_ontime_performance(latest: DataFrame) -> DataFrame:
    """On-time share per airline and scheduled day, densely ranked within the day."""
    daily = (_keyed(latest, "airline_iata")
             .groupBy("airline_iata", F.to_date("sched_dep_ts_utc").alias("sched_date"))
             .agg(F.count(F.lit(1)).alias("flights"),
                  F.count_if(_is_cancelled()).cast("long").alias("cancelled"),
                  F.count_if(~_is_cancelled() & (F.col("dep_delay_min") < DELAY_THRESHOLD_MIN))
                   .cast("long").alias("on_time"),
                  F.avg(F.when(~_is_cancelled(), F.col("dep_delay_min"))).cast("double")
                   .alias("avg_delay_min")))
    operated = F.col("flights") - F.col("cancelled")
    daily = daily.withColumn("on_time_share",
                             F.when(operated > 0, F.col("on_time") / operated))
    w = Window.partitionBy("sched_date").orderBy(F.col("on_time_share").desc_nulls_last())
    return daily.select("airline_iata", "sched_date", "flights", "cancelled", "on_time",
                        "on_time_share", "avg_delay_min",
                        F.dense_rank().over(w).cast("int").alias("day_rank"))


def hourly_departure_profile(latest: DataFrame) -> DataFrame:
    """Departures and delayed share by weekday (Sunday = 0) and UTC hour per airport."""
    return (_keyed(latest, "departure_airport_iata")
            .groupBy("departure_airport_iata",
                     dow_sunday_zero("sched_dep_ts_utc").alias("dow"),
                     F.hour("sched_dep_ts_utc").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(_is_delayed()).cast("long").alias("delayed_15"))
            .withColumn("delayed_share", F.col("delayed_15") / F.col("flights")))


def route_delay_top_k(latest: DataFrame, k: int = TOP_ROUTES,
                      min_flights: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    """The k routes with the highest mean delay among routes with enough operated flights."""
    routes = (_keyed(latest, "departure_airport_iata", "arrival_airport_iata")
              .filter(~_is_cancelled())
              .groupBy("departure_airport_iata", "arrival_airport_iata")
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.avg("dep_delay_min").cast("double").alias("avg_delay_min"))
              .filter(F.col("flights") >= min_flights))
    order = [F.col("avg_delay_min").desc(), F.col("flights").desc(),
             F.col("departure_airport_iata").asc(), F.col("arrival_airport_iata").asc()]
    top = routes.orderBy(*order).limit(k)
    # The ranking window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "departure_airport_iata", "arrival_airport_iata", "flights",
                      "avg_delay_min")


def flight_route_coords(latest: DataFrame, directory: DataFrame) -> DataFrame:
    """Origin and destination coordinates for each keyed current flight.

    The directory is a dimension (one row per airport code); the planner
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffled join otherwise.
    """
    dep = directory.select(F.col("airport_code").alias("_dep_code"),
                           F.col("lat").alias("dep_lat"), F.col("lon").alias("dep_lon"))
    arr = directory.select(F.col("airport_code").alias("_arr_code"),
                           F.col("lat").alias("arr_lat"), F.col("lon").alias("arr_lon"))
    flights = _keyed(latest).select("flight_key", "departure_airport_iata", "arrival_airport_iata")
    return (flights
            .join(dep, F.col("departure_airport_iata") == F.col("_dep_code"), "left")
            .join(arr, F.col("arrival_airport_iata") == F.col("_arr_code"), "left")
            .select("flight_key", "departure_airport_iata", "arrival_airport_iata",
                    "dep_lat", "dep_lon", "arr_lat", "arr_lon"))


def route_distance_stats(latest: DataFrame, directory: DataFrame) -> DataFrame:
    """Great-circle distance, flights, mean delay and delayed share per route.

    Flights are aggregated per route first, so the coordinate lookup and the
    distance run once per route rather than once per flight.
    """
    routes = (_keyed(latest, "departure_airport_iata", "arrival_airport_iata")
              .groupBy("departure_airport_iata", "arrival_airport_iata")
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.avg("dep_delay_min").cast("double").alias("avg_delay_min"),
                   _share(_is_delayed()).alias("delayed_share")))
    dep = directory.select(F.col("airport_code").alias("_dep_code"),
                           F.col("lat").alias("_dlat"), F.col("lon").alias("_dlon"))
    arr = directory.select(F.col("airport_code").alias("_arr_code"),
                           F.col("lat").alias("_alat"), F.col("lon").alias("_alon"))
    joined = (routes.join(dep, F.col("departure_airport_iata") == F.col("_dep_code"), "left")
                    .join(arr, F.col("arrival_airport_iata") == F.col("_arr_code"), "left"))
    return joined.select("departure_airport_iata", "arrival_airport_iata",
                         great_circle_km("_dlat", "_dlon", "_alat", "_alon").alias("distance_km"),
                         "flights", "avg_delay_min", "delayed_share")


def daily_departures(latest: DataFrame) -> DataFrame:
    """Flights, delayed and cancelled counts per departure airport and scheduled day."""
    return (_keyed(latest, "departure_airport_iata")
            .groupBy("departure_airport_iata", F.to_date("sched_dep_ts_utc").alias("sched_date"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(_is_delayed()).cast("long").alias("delayed_15"),
                 F.count_if(_is_cancelled()).cast("long").alias("cancelled")))


def delay_trend_7d(latest: DataFrame) -> DataFrame:
    """Daily delayed share per airport with trailing seven-calendar-day sums.

    The window runs over one row per airport and day, so its partitions are
    bounded by the number of days, whatever the flight volume.
    """
    daily = daily_departures(latest).drop("cancelled")
    day_no = F.datediff(F.col("sched_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("departure_airport_iata").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "departure_airport_iata", "sched_date", "flights", "delayed_15",
        F.sum("flights").over(w).cast("long").alias("flights_7d"),
        F.sum("delayed_15").over(w).cast("long").alias("delayed_7d"),
    ).withColumn("delayed_share_7d", F.col("delayed_7d") / F.col("flights_7d"))


def airport_day_board(latest: DataFrame, day_weather: DataFrame) -> DataFrame:
    """Daily board per departure airport: flights, delays, cancellations and that day's weather."""
    wx = day_weather.select(F.col("airport_iata").alias("_wx_airport"),
                            F.col("obs_date").alias("_wx_date"), "observations",
                            "dominant_condition", "bad_weather_obs")
    board = daily_departures(latest)
    joined = board.join(wx, (F.col("departure_airport_iata") == F.col("_wx_airport"))
                        & (F.col("sched_date") == F.col("_wx_date")), "left")
    return joined.select("departure_airport_iata", "sched_date", "flights", "delayed_15",
                         "cancelled",
                         F.coalesce("observations", F.lit(0)).cast("long").alias("observations"),
                         "dominant_condition",
                         F.coalesce("bad_weather_obs", F.lit(0)).cast("long").alias("bad_weather_obs"))


def approx_distinct_flights(snapshots: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct flights per airport and day, with exact row counts.

    The sketch buffers are fixed-size words, so the aggregation combines on the
    map side and each group costs a few kilobytes however many flights it has.
    """
    return (snapshots.filter(F.col("flight_key").isNotNull())
            .groupBy("departure_airport_iata", F.to_date("sched_dep_ts_utc").alias("sched_date"))
            .agg(F.approx_count_distinct("flight_key", rsd=relative_sd).cast("long")
                  .alias("approx_flights"),
                 F.count(F.lit(1)).alias("snapshot_rows")))


def approx_delay_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 delay per airport; rank error about n / accuracy."""
    q = F.percentile_approx("dep_delay_min", [0.5, 0.9, 0.99], accuracy)
    return (_keyed(latest, "departure_airport_iata").filter(~_is_cancelled())
            .groupBy("departure_airport_iata")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("departure_airport_iata", "n",
                    F.col("_q")[0].cast("long").alias("p50_delay_min"),
                    F.col("_q")[1].cast("long").alias("p90_delay_min"),
                    F.col("_q")[2].cast("long").alias("p99_delay_min")))


# Reference SQL (DuckDB), used by the tests.

_LF = f"(SELECT * FROM ({LATEST_FLIGHT_SQL}) lf WHERE flight_key IS NOT NULL)"
_LF_DEP = f"(SELECT * FROM {_LF} k WHERE departure_airport_iata IS NOT NULL)"

DELAY_BY_AIRPORT_SQL = f"""
SELECT departure_airport_iata, COUNT(*) AS flights, avg(dep_delay_min) AS avg_delay_min,
       avg(CASE WHEN dep_delay_min >= 15 THEN 1.0 ELSE 0.0 END) AS delayed_15_share,
       avg(CASE WHEN status_normalized = 'cancelled' THEN 1.0 ELSE 0.0 END) AS cancelled_share
FROM {_LF_DEP} f GROUP BY 1
"""

CANCELLATION_TREND_SQL = f"""
SELECT departure_airport_iata, CAST(sched_dep_ts_utc AS DATE) AS sched_date, COUNT(*) AS flights,
       count_if(status_normalized = 'cancelled') AS cancelled,
       count_if(status_normalized = 'cancelled') / COUNT(*) AS cancelled_share
FROM {_LF_DEP} f GROUP BY 1, 2
"""

AIRLINE_ONTIME_PERFORMANCE_SQL = f"""
WITH d AS (
  SELECT airline_iata, CAST(sched_dep_ts_utc AS DATE) AS sched_date, COUNT(*) AS flights,
         count_if(status_normalized = 'cancelled') AS cancelled,
         count_if(status_normalized <> 'cancelled' AND dep_delay_min < 15) AS on_time,
         avg(CASE WHEN status_normalized <> 'cancelled' THEN dep_delay_min END) AS avg_delay_min
  FROM {_LF} f WHERE airline_iata IS NOT NULL GROUP BY 1, 2)
SELECT airline_iata, sched_date, flights, cancelled, on_time,
       CASE WHEN flights - cancelled > 0 THEN on_time / (flights - cancelled) END AS on_time_share,
       avg_delay_min,
       CAST(dense_rank() OVER (PARTITION BY sched_date ORDER BY
            CASE WHEN flights - cancelled > 0 THEN on_time / (flights - cancelled) END
            DESC NULLS LAST) AS INTEGER) AS day_rank
FROM d
"""

HOURLY_DEPARTURE_PROFILE_SQL = f"""
SELECT departure_airport_iata, CAST(dayofweek(sched_dep_ts_utc) AS INTEGER) AS dow,
       CAST(hour(sched_dep_ts_utc) AS INTEGER) AS hour, COUNT(*) AS flights,
       count_if(dep_delay_min >= 15) AS delayed_15,
       count_if(dep_delay_min >= 15) / COUNT(*) AS delayed_share
FROM {_LF_DEP} f GROUP BY 1, 2, 3
"""

ROUTE_DELAY_TOP_K_SQL = f"""
WITH r AS (
  SELECT departure_airport_iata, arrival_airport_iata, COUNT(*) AS flights,
         avg(dep_delay_min) AS avg_delay_min
  FROM {_LF_DEP} f
  WHERE arrival_airport_iata IS NOT NULL AND status_normalized <> 'cancelled'
  GROUP BY 1, 2 HAVING COUNT(*) >= 30)
SELECT CAST(row_number() OVER (ORDER BY avg_delay_min DESC, flights DESC,
            departure_airport_iata, arrival_airport_iata) AS INTEGER) AS rank,
       departure_airport_iata, arrival_airport_iata, flights, avg_delay_min
FROM r ORDER BY rank LIMIT 20
"""

FLIGHT_ROUTE_COORDS_SQL = f"""
SELECT f.flight_key, f.departure_airport_iata, f.arrival_airport_iata,
       d.lat AS dep_lat, d.lon AS dep_lon, a.lat AS arr_lat, a.lon AS arr_lon
FROM {_LF} f
LEFT JOIN airport_directory d ON d.airport_code = f.departure_airport_iata
LEFT JOIN airport_directory a ON a.airport_code = f.arrival_airport_iata
"""

ROUTE_DISTANCE_STATS_SQL = f"""
WITH r AS (
  SELECT departure_airport_iata, arrival_airport_iata, COUNT(*) AS flights,
         avg(dep_delay_min) AS avg_delay_min,
         avg(CASE WHEN dep_delay_min >= 15 THEN 1.0 ELSE 0.0 END) AS delayed_share
  FROM {_LF_DEP} f WHERE arrival_airport_iata IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT r.*, d.lat AS la1, d.lon AS lo1, a.lat AS la2, a.lon AS lo2 FROM r
  LEFT JOIN airport_directory d ON d.airport_code = r.departure_airport_iata
  LEFT JOIN airport_directory a ON a.airport_code = r.arrival_airport_iata)
SELECT departure_airport_iata, arrival_airport_iata,
       CASE WHEN la1 IS NULL OR lo1 IS NULL OR la2 IS NULL OR lo2 IS NULL
                 OR isnan(la1) OR isnan(lo1) OR isnan(la2) OR isnan(lo2) THEN NULL
            ELSE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(la2) - radians(la1)) / 2), 2)
                 + cos(radians(la1)) * cos(radians(la2))
                   * pow(sin((radians(lo2) - radians(lo1)) / 2), 2)))) END AS distance_km,
       flights, avg_delay_min, delayed_share
FROM c
"""

_DAILY_SQL = f"""
SELECT departure_airport_iata, CAST(sched_dep_ts_utc AS DATE) AS sched_date, COUNT(*) AS flights,
       count_if(dep_delay_min >= 15) AS delayed_15,
       count_if(status_normalized = 'cancelled') AS cancelled
FROM {_LF_DEP} f GROUP BY 1, 2
"""

DELAY_TREND_7D_SQL = f"""
SELECT departure_airport_iata, sched_date, flights, delayed_15,
       CAST(sum(flights) OVER w AS BIGINT) AS flights_7d,
       CAST(sum(delayed_15) OVER w AS BIGINT) AS delayed_7d,
       sum(delayed_15) OVER w / sum(flights) OVER w AS delayed_share_7d
FROM ({_DAILY_SQL}) d
WINDOW w AS (PARTITION BY departure_airport_iata ORDER BY (sched_date - DATE '1970-01-01')
             RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

AIRPORT_DAY_BOARD_SQL = f"""
SELECT d.departure_airport_iata, d.sched_date, d.flights, d.delayed_15, d.cancelled,
       coalesce(w.observations, 0) AS observations, w.dominant_condition,
       coalesce(w.bad_weather_obs, 0) AS bad_weather_obs
FROM ({_DAILY_SQL}) d
LEFT JOIN ({AIRPORT_DAY_WEATHER_SQL}) w
  ON w.airport_iata = d.departure_airport_iata AND w.obs_date = d.sched_date
"""
