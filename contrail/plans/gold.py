"""Gold: point-in-time training rows for delay prediction.

For each flight, the snapshot known at the cutoff (scheduled departure minus a
lead time), the weather observed at the departure airport by the cutoff, and a
label saying whether any snapshot within a horizon after departure showed a
delay of at least the threshold.

Plan: one aggregation over the snapshots, grouped by flight, computes the
state at every requested cutoff and the label together (one shuffle, partial
aggregation on the map side). The weather is attached by the bucketed as-of
join, which never pairs a flight with all earlier observations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.time import dow_sunday_zero, epoch_micros, ntz_literal, shift_minutes
from contrail.operators.asof import asof_join
from contrail.operators.latest import latest_by
from contrail.sources.stored import store

DEFAULT_LEAD_MINUTES = 180
DEFAULT_HORIZON_MINUTES = 360
DEFAULT_DELAY_THRESHOLD_MIN = 15

STATE_FIELDS = ["flight_key", "departure_airport_iata", "arrival_airport_iata", "airline_iata",
                "flight_number_clean", "status_normalized", "sched_dep_ts_utc",
                "loaded_at_ts_utc", "dep_delay_min"]

WEATHER_FEATURES = {
    "temp_c": "temp_c",
    "pressure": "pressure_hpa",
    "humidity": "humidity_pct",
    "wind_speed_mps": "wind_speed_mps",
    "wind_deg": "wind_deg",
    "visibility_m": "visibility_m",
    "condition_main": "condition_main",
}

TRAINING_COLUMNS = [
    "flight_key", "departure_airport_iata", "arrival_airport_iata", "airline_iata",
    "flight_number_clean", "status_at_cutoff", "sched_dep_ts_utc", "cutoff_ts_utc",
    "snapshot_loaded_at_ts_utc", "delay_so_far_min", "sched_dep_hour_utc", "sched_dep_dow_utc",
    "wx_obs_ts_utc", "temp_c", "pressure_hpa", "humidity_pct", "wind_speed_mps", "wind_deg",
    "visibility_m", "condition_main", "is_delayed_15",
]


def flight_states_at_cutoffs(snapshots: DataFrame, leads: Sequence[int],
                             horizon_minutes: int = DEFAULT_HORIZON_MINUTES,
                             threshold_min: int = DEFAULT_DELAY_THRESHOLD_MIN,
                             with_label: bool = True) -> DataFrame:
    """One row per (lead, flight) seen by that lead's cutoff, with the label.

    Columns: lead_min, the state fields, cutoff_ts_utc and is_delayed_15. The
    NULL flight key forms one group; its label is NULL.
    """
    loaded = F.col("loaded_at_ts_utc")
    sched = F.col("sched_dep_ts_utc")
    state = F.struct(*[F.col(c) for c in STATE_FIELDS])
    aggs = [F.max_by(state, F.when(loaded <= shift_minutes(sched, -lead), loaded)).alias(f"_s{lead}")
            for lead in leads]
    if with_label:
        in_horizon = loaded <= shift_minutes(sched, horizon_minutes)
        flag = F.when(F.col("dep_delay_min") >= threshold_min, 1).otherwise(0)
        aggs.append(F.max(F.when(in_horizon, flag)).alias("_label"))
    per_flight = snapshots.groupBy("flight_key").agg(*aggs)
    tagged = F.array(*[F.struct(F.lit(lead).cast("int").alias("lead_min"), F.col(f"_s{lead}").alias("s"))
                       for lead in leads])
    label = (F.when(F.col("flight_key").isNotNull(), F.coalesce(F.col("_label"), F.lit(0)))
             .cast("int") if with_label else F.lit(None).cast("int"))
    rows = (per_flight.select(label.alias("is_delayed_15"), F.explode(tagged).alias("_x"))
            .filter(F.col("_x.s").isNotNull()))
    return rows.select(
        F.col("_x.lead_min").alias("lead_min"),
        *[F.col(f"_x.s.{c}").alias(c) for c in STATE_FIELDS],
        F.timestamp_add("MINUTE", -F.col("_x.lead_min"), F.col("_x.s.sched_dep_ts_utc"))
         .alias("cutoff_ts_utc"),
        "is_delayed_15",
    )


def _training_projection(df: DataFrame, with_lead: bool = False) -> DataFrame:
    lead = [F.col("lead_min")] if with_lead else []
    return df.select(
        *lead,
        "flight_key", "departure_airport_iata", "arrival_airport_iata", "airline_iata",
        "flight_number_clean", F.col("status_normalized").alias("status_at_cutoff"),
        "sched_dep_ts_utc", "cutoff_ts_utc",
        F.col("loaded_at_ts_utc").alias("snapshot_loaded_at_ts_utc"),
        F.col("dep_delay_min").alias("delay_so_far_min"),
        F.hour("sched_dep_ts_utc").cast("int").alias("sched_dep_hour_utc"),
        dow_sunday_zero("sched_dep_ts_utc").alias("sched_dep_dow_utc"),
        "wx_obs_ts_utc", *WEATHER_FEATURES.values(), "is_delayed_15",
    )


# Flights far outnumber observations, so each (airport, day) of flights is split
# over this many partitions, each receiving a copy of that day's observations.
FLIGHT_SALTS = 8


def attach_weather_asof(states: DataFrame, observations: DataFrame,
                        known_by_cutoff: bool = False, bucket_minutes: int = 1440,
                        salts: int = FLIGHT_SALTS) -> DataFrame:
    """Left as-of join of each flight state's cutoff to its departure airport's weather.

    The NULL flight key never receives weather. With ``known_by_cutoff`` an
    observation also needs a load time at or before the cutoff.
    """
    wx = observations.select("airport_iata", "obs_ts_utc", "loaded_at_ts_utc",
                             *[F.col(src).alias(dst) for src, dst in WEATHER_FEATURES.items()])
    return asof_join(
        states, wx, left_on=["departure_airport_iata"], right_on=["airport_iata"],
        left_time="cutoff_ts_utc", right_time="obs_ts_utc",
        right_cols=list(WEATHER_FEATURES.values()),
        right_available="loaded_at_ts_utc" if known_by_cutoff else None,
        left_eligible=F.col("flight_key").isNotNull(),
        bucket_minutes=bucket_minutes, match_time_alias="wx_obs_ts_utc", left_salts=salts)


def training_rows_for_leads(snapshots: DataFrame, observations: DataFrame, leads: Sequence[int],
                            horizon_minutes: int = DEFAULT_HORIZON_MINUTES,
                            threshold_min: int = DEFAULT_DELAY_THRESHOLD_MIN,
                            known_by_cutoff: bool = False) -> DataFrame:
    """Training rows for several lead times at once, tagged with ``lead_min``."""
    states = flight_states_at_cutoffs(snapshots, leads, horizon_minutes, threshold_min)
    return _training_projection(attach_weather_asof(states, observations, known_by_cutoff),
                                with_lead=True)


def training_rows(snapshots: DataFrame, observations: DataFrame,
                  lead_minutes: int = DEFAULT_LEAD_MINUTES,
                  horizon_minutes: int = DEFAULT_HORIZON_MINUTES,
                  threshold_min: int = DEFAULT_DELAY_THRESHOLD_MIN,
                  known_by_cutoff: bool = False) -> DataFrame:
    """One training row per flight seen by its cutoff (21 columns)."""
    states = flight_states_at_cutoffs(snapshots, [lead_minutes], horizon_minutes, threshold_min)
    return _training_projection(attach_weather_asof(states, observations, known_by_cutoff))


def weather_asof(snapshots: DataFrame, observations: DataFrame,
                 lead_minutes: int = DEFAULT_LEAD_MINUTES) -> DataFrame:
    """Each keyed flight's cutoff matched to the newest earlier weather at its airport."""
    states = (flight_states_at_cutoffs(snapshots, [lead_minutes], with_label=False)
              .filter(F.col("flight_key").isNotNull()))
    joined = attach_weather_asof(states, observations)
    return joined.select("flight_key", "departure_airport_iata", "cutoff_ts_utc", "wx_obs_ts_utc",
                         "temp_c", "humidity_pct", "condition_main")


HORIZON_HOURS = (0, 1, 2, 3, 6, 12, 24, 72)


def label_horizon_sweep(snapshots: DataFrame, hours: Sequence[int] = HORIZON_HOURS) -> DataFrame:
    """Flights of the training rows, and how many are labelled delayed, for each label horizon.

    One pass: a flight is delayed at every horizon from its first delayed snapshot on.
    """
    after = F.col("loaded_at_ts_utc") - F.col("sched_dep_ts_utc")
    delayed = F.col("dep_delay_min") >= DEFAULT_DELAY_THRESHOLD_MIN
    flights = (snapshots.filter("flight_key is not null").groupBy("flight_key")
               .agg(F.min(after).alias("seen"), F.min(F.when(delayed, after)).alias("shown"))
               .filter(F.col("seen") <= F.make_dt_interval(mins=F.lit(-DEFAULT_LEAD_MINUTES))))
    by_horizon = [F.struct(F.lit(h).alias("horizon_h"),
                           F.count_if(F.col("shown") <= F.make_dt_interval(hours=F.lit(h))).alias("delayed"))
                  for h in hours]
    return (flights.agg(F.count("*").alias("flights"), F.array(*by_horizon).alias("rates"))
            .select("flights", F.inline("rates"))
            .select("horizon_h", "flights", "delayed",
                    F.try_divide(F.col("delayed").cast("double"), F.col("flights")).alias("delay_rate")))


HISTORY_GROUPS = {
    "airport": ["departure_airport_iata"],
    "route": ["departure_airport_iata", "arrival_airport_iata"],
    "airline": ["airline_iata"],
}
HISTORY_HOURS = 7 * 24


def delay_history_features(rows: DataFrame) -> DataFrame:
    """Flights and delayed flights of the week before each cutoff, by airport, route and airline.

    A past flight counts once its label is complete, a label horizon after its departure; so
    nothing loaded after a cutoff changes that flight's features. Flights are summed by
    departure minute before the running totals, so the totals of a busy airport grow with the
    time covered and not with its flights.
    """
    codes = ["departure_airport_iata", "arrival_airport_iata", "airline_iata"]
    flights = store(rows.filter("flight_key is not null").select(
        "flight_key", *codes, "sched_dep_ts_utc", "cutoff_ts_utc", "is_delayed_15"), "delay_history")
    found = flights.select("flight_key", *codes, "cutoff_ts_utc")
    point = lambda at, n, delayed: F.struct(F.col(at).alias("cutoff_ts_utc"), n.alias("n"), delayed.alias("delayed"))
    points = F.array(point("sched_dep_ts_utc", F.lit(1), F.col("is_delayed_15")),
                     point("cutoff_ts_utc", F.lit(0), F.lit(0)))
    for group, keys in HISTORY_GROUPS.items():
        times = (flights.dropna(subset=keys).select(*keys, F.inline(points))
                 .groupBy(*keys, "cutoff_ts_utc").agg(F.sum("n").alias("n"), F.sum("delayed").alias("delayed")))
        by_time = Window.partitionBy(*keys).orderBy(epoch_micros("cutoff_ts_utc"))

        def before(column: str, minutes: int) -> F.Column:
            until = by_time.rangeBetween(Window.unboundedPreceding, -minutes * 60_000_000)
            return F.coalesce(F.sum(column).over(until), F.lit(0))

        recent = {f"{group}_{name}_7d": before(column, DEFAULT_HORIZON_MINUTES) - before(column, HISTORY_HOURS * 60)
                  for name, column in (("flights", "n"), ("delayed", "delayed"))}
        found = found.join(times.select(*keys, "cutoff_ts_utc", *[c.alias(n) for n, c in recent.items()]),
                           [*keys, "cutoff_ts_utc"], "left").fillna(0, list(recent))
    return found.drop(*codes, "cutoff_ts_utc")


def training_row_restatements(snapshots: DataFrame, weather_by_load: DataFrame,
                              published_at: dt.datetime) -> DataFrame:
    """Training rows that loads after ``published_at`` added or changed.

    Both inputs hold one row per key and load time. So the build of any past moment is a
    filter on the load time, and the two builds can't differ by how they decide ties.
    """
    snapshots = store(snapshots, "restatements")
    weather = store(weather_by_load, "restatements")
    features = [c for c in TRAINING_COLUMNS if c not in ("flight_key", "is_delayed_15")]

    def build(when: str, loaded: F.Column) -> DataFrame:
        observations = latest_by(weather.filter(loaded), ["airport_iata", "obs_ts_utc"], ["loaded_at_ts_utc"])
        return training_rows(snapshots.filter(loaded), observations).filter("flight_key is not null").select(
            "flight_key", F.col("is_delayed_15").alias(f"label_{when}"), F.struct(*features).alias(f"features_{when}"))

    both = build("after", F.lit(True)).join(
        build("before", F.col("loaded_at_ts_utc") <= ntz_literal(published_at)), "flight_key", "left")
    known = F.col("features_before").isNotNull()
    differs = lambda what: ~F.col(f"{what}_before").eqNullSafe(F.col(f"{what}_after"))
    return both.filter(~known | differs("features") | differs("label")).select(
        "flight_key", F.when(known, "changed").otherwise("added").alias("change"), "label_before", "label_after",
        F.when(known, differs("features")).alias("features_changed"))
