"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the landed tables (``raw_departures``, ``raw_weather``,
``airport_directory``, ``departure_payloads``, ``weather_payloads``) under
``root`` and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import (
    bronze, gold, gold_updates, history, incremental, ingest, ingest_runs, layer_tables as named_tables, ml,
    network, quality, rebuild, refresh, reports, silver, weather,
)
from contrail.plans.models import Layers
from contrail.session import apply_session_conf, new_work_dir
from contrail.sources import export, landing, raw
from contrail.sources.parts import PartTable
from contrail.sources.stored import store
from contrail.sources.warehouse import Warehouse
from contrail.streaming import jobs as streams


# Bronze ---------------------------------------------------------------------------

def load_bronze_flights(spark: SparkSession, root: str) -> DataFrame:
    """Load landed departures into bronze, rejects into quarantine; the bronze table."""
    wh = Warehouse(spark, new_work_dir(spark, "load_bronze_flights"))
    incremental.load_history(wh, "flights", raw.raw_departures(spark, root))
    return wh.bronze("flights").select(*bronze.LOAD_BRONZE_FLIGHTS_COLUMNS)


def load_bronze_weather(spark: SparkSession, root: str) -> DataFrame:
    """Load landed weather into bronze, rejects into quarantine; the bronze table."""
    wh = Warehouse(spark, new_work_dir(spark, "load_bronze_weather"))
    incremental.load_history(wh, "weather", raw.raw_weather(spark, root))
    return wh.bronze("weather").select(*bronze.LOAD_BRONZE_WEATHER_COLUMNS)


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per landed file and reason."""
    layers = Layers(spark, root)
    return bronze.reject_report(layers.raw_departures, layers.raw_weather)


def verify_loads(spark: SparkSession, root: str) -> DataFrame:
    """Row count and latest load time of both bronze tables."""
    layers = Layers(spark, root)
    return bronze.verify_loads(layers.bronze_flights, layers.bronze_weather)


# Silver ---------------------------------------------------------------------------

def publish_tested(spark: SparkSession, layer: str, model: str, table: DataFrame) -> DataFrame:
    """Publish a model and, beside it, the results of its tests; the published table."""
    wh = Warehouse(spark, new_work_dir(spark, model))
    wh.publish(layer, model, table)
    published = wh.read_model(layer, model)
    wh.publish(layer, f"{model}_tests", quality.model_tests({model: published}))
    return published


def flight_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned snapshot per flight and load."""
    return publish_tested(spark, "silver", "flight_snapshots", Layers(spark, root).flight_snapshots)


def latest_flight(spark: SparkSession, root: str) -> DataFrame:
    """The current state of each flight."""
    return publish_tested(spark, "silver", "latest_flight", Layers(spark, root).latest_flight)


def weather_observations(spark: SparkSession, root: str) -> DataFrame:
    """One observation per airport and observation time, latest load kept."""
    return publish_tested(spark, "silver", "weather_observations", Layers(spark, root).weather_observations)


def latest_weather(spark: SparkSession, root: str) -> DataFrame:
    """The newest observation per airport."""
    return publish_tested(spark, "silver", "latest_weather", Layers(spark, root).latest_weather)


# Gold -----------------------------------------------------------------------------

def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time training rows at the default 180-minute lead."""
    return publish_tested(spark, "gold", "training_rows", Layers(spark, root).training_rows)


def training_rows_known_by_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Training rows whose weather was also loaded by the cutoff."""
    layers = Layers(spark, root)
    return gold.training_rows(layers.flight_snapshots, layers.weather_observations,
                              known_by_cutoff=True)


LEAD_SWEEP_MINUTES = (60, 120, 180, 360)


def training_rows_lead_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Training rows for leads of 60, 120, 180 and 360 minutes in one pass."""
    layers = Layers(spark, root)
    return gold.training_rows_for_leads(layers.flight_snapshots, layers.weather_observations,
                                        LEAD_SWEEP_MINUTES)


def label_horizon_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Delay-label rates for horizons from 0 to 72 hours after departure."""
    return gold.label_horizon_sweep(Layers(spark, root).flight_snapshots)


def delay_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Recent delays at each training row's airport, route and airline, as known at its cutoff."""
    return gold.delay_history_features(Layers(spark, root).training_rows)


def training_row_restatements(spark: SparkSession, root: str,
                              published_at: _dt.datetime = _dt.datetime(2026, 3, 28)) -> DataFrame:
    """Training rows that late loads added or changed since gold was published."""
    layers = Layers(spark, root)
    return gold.training_row_restatements(
        layers.flight_snapshots, silver.weather_by_load(layers.bronze_weather), published_at)


def rebuild_from_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Training rows remade from the archived provider payloads alone."""
    layers = Layers(spark, root)
    return rebuild.rebuild_from_payloads(Warehouse(spark, new_work_dir(spark, "rebuild")),
                                         layers.departure_payloads, layers.weather_payloads)


def weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Backward as-of match of each flight's cutoff to airport weather."""
    layers = Layers(spark, root)
    return gold.weather_asof(layers.flight_snapshots, layers.weather_observations)


# Reports over current states ------------------------------------------------------



def delay_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Flights, mean delay and delayed and cancelled shares per departure airport."""
    return reports.delay_by_airport(Layers(spark, root).latest_flight)


def cancellation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled share per departure airport and scheduled day."""
    return reports.cancellation_trend(Layers(spark, root).latest_flight)


def weather_impact(spark: SparkSession, root: str) -> DataFrame:
    """Delay-label rate per weather condition at the cutoff."""
    return reports.weather_impact(Layers(spark, root).training_rows)


def airline_ontime_performance(spark: SparkSession, root: str) -> DataFrame:
    """On-time share per airline and day, ranked within the day."""
    return reports.airline_ontime_performance(Layers(spark, root).latest_flight)


def hourly_departure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Departures and delayed share by weekday and hour per airport."""
    return reports.hourly_departure_profile(Layers(spark, root).latest_flight)


def route_delay_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 20 routes with the highest mean delay among routes with 30+ flights."""
    return reports.route_delay_top_k(Layers(spark, root).latest_flight)


def flight_route_coords(spark: SparkSession, root: str) -> DataFrame:
    """Origin and destination coordinates of each current flight."""
    layers = Layers(spark, root)
    return reports.flight_route_coords(layers.latest_flight, layers.airport_directory)


def route_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance and delay figures per route."""
    layers = Layers(spark, root)
    return reports.route_distance_stats(layers.latest_flight, layers.airport_directory)


def delay_trend_7d(spark: SparkSession, root: str) -> DataFrame:
    """Daily delayed share with trailing seven-day sums per airport."""
    return reports.delay_trend_7d(Layers(spark, root).latest_flight)


def airport_day_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather summary per airport."""
    return weather.airport_day_weather(Layers(spark, root).weather_observations)


def airport_day_board(spark: SparkSession, root: str) -> DataFrame:
    """Daily departures board joined with that day's weather."""
    layers = Layers(spark, root)
    return reports.airport_day_board(layers.latest_flight,
                                     weather.airport_day_weather(layers.weather_observations))


def weather_hourly_fill(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather grid per airport with the last observation carried forward."""
    return weather.weather_hourly_fill(Layers(spark, root).weather_observations)


def weather_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours without weather per airport, as unbroken gaps."""
    layers = Layers(spark, root)
    return weather.weather_feed_gaps(layers.weather_observations, layers.flight_snapshots)


def rolling_weather_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing three-hour weather trends per observation."""
    return weather.rolling_weather_features(Layers(spark, root).weather_observations)


def weather_reading_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings far outside their airport's usual range."""
    return weather.weather_reading_outliers(Layers(spark, root).raw_weather)


def approx_distinct_flights(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct flight counts per airport and day."""
    return reports.approx_distinct_flights(Layers(spark, root).flight_snapshots)


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay percentiles per airport."""
    return reports.approx_delay_quantiles(Layers(spark, root).latest_flight)


# Flight history -------------------------------------------------------------------

def status_history(spark: SparkSession, root: str) -> DataFrame:
    """Status changes of each flight in load order."""
    return history.status_history(Layers(spark, root).flight_snapshots)


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status transitions between consecutive snapshots."""
    return history.status_transition_counts(Layers(spark, root).flight_snapshots)


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often and how early each flight was observed."""
    return history.snapshot_coverage(Layers(spark, root).flight_snapshots)


def delay_announce_lead(spark: SparkSession, root: str) -> DataFrame:
    """How long before departure a delay was first shown."""
    return history.delay_announce_lead(Layers(spark, root).flight_snapshots)


def _load_time_bounds(layers: Layers) -> tuple:
    """Earliest and latest load time over both landed tables (two scalars)."""
    both = (layers.raw_departures.select("loaded_at")
            .unionByName(layers.raw_weather.select("loaded_at")))
    row = both.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    return row["lo"], row["hi"]


def latest_flight_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Flight states as known midway through the loaded history."""
    layers = Layers(spark, root)
    lo, hi = _load_time_bounds(layers)
    as_of = lo + (hi - lo) / 2 if lo is not None else hi
    return history.latest_flight_as_of(layers.flight_snapshots, as_of)


def aircraft_rotations(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's legs per day with turnaround and inbound delay."""
    layers = Layers(spark, root)
    return history.aircraft_rotations(
        silver.latest_flight_from_bronze(layers.bronze_flights, extra_columns=["aircraft__reg"]))


def delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Delayed inbound legs followed by delayed departures, per airport and day."""
    layers = Layers(spark, root)
    return history.delay_propagation(
        silver.latest_flight_from_bronze(layers.bronze_flights, extra_columns=["aircraft__reg"]))


# Network --------------------------------------------------------------------------

def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Airport groups connected by flown routes."""
    return network.route_network_components(Layers(spark, root).latest_flight)


def airport_rank(spark: SparkSession, root: str) -> DataFrame:
    """Flight-weighted PageRank of airports."""
    return network.airport_rank(Layers(spark, root).latest_flight)


# Quality --------------------------------------------------------------------------

def _models(layers: Layers) -> dict[str, DataFrame]:
    return {"flight_snapshots": layers.flight_snapshots, "latest_flight": layers.latest_flight,
            "weather_observations": layers.weather_observations,
            "latest_weather": layers.latest_weather, "training_rows": layers.training_rows}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Failing not-null tests of the silver and gold models."""
    return quality.check_not_null(_models(Layers(spark, root)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated values of the single-column uniqueness tests."""
    return quality.check_unique(_models(Layers(spark, root)))


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated combinations of the multi-column uniqueness tests."""
    return quality.check_unique_combination(_models(Layers(spark, root)))


def model_tests(spark: SparkSession, root: str) -> DataFrame:
    """The whole declarative test suite, one row per test."""
    return quality.model_tests(_models(Layers(spark, root)))


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Freshness gate evaluated at the latest load time in the tables."""
    layers = Layers(spark, root)
    _, now = _load_time_bounds(layers)
    return quality.check_freshness(layers.flight_snapshots, layers.weather_observations, now)


def recent_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded within 75 minutes of the latest load time, per silver source."""
    layers = Layers(spark, root)
    _, now = _load_time_bounds(layers)
    return quality.recent_row_count(layers.flight_snapshots, layers.weather_observations, now)


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required columns that the landed files themselves lack, whatever schema readers declare."""
    return quality.require_columns(spark, {
        name: raw.scan_parquet(spark, raw.table_path(root, name))
        for name in ("raw_departures", "raw_weather", "airport_directory")})


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per landed table."""
    layers = Layers(spark, root)
    return quality.duplicate_rows_report({"raw_departures": layers.raw_departures,
                                          "raw_weather": layers.raw_weather})


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and blank counts per fetch date and column of landed departures."""
    return quality.null_profile(Layers(spark, root).raw_departures)


def load_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Fetch-to-load wait of each landed departures file."""
    return quality.load_latency_report(Layers(spark, root).raw_departures)


# Ingest ---------------------------------------------------------------------------

def departures_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Departure records of the provider payloads, flattened, stamped and landed."""
    out = new_work_dir(spark, "departures_ingest")
    records = landing.land_departures(
        Layers(spark, root).departure_payloads, f"{out}/raw", f"{out}/quarantine",
        _dt.datetime.now(_dt.timezone.utc), parent_key=raw.table_path(root, "departure_payloads"))
    return landing.read_landed(spark, f"{out}/raw").select(*records.columns)


def weather_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One landed weather row per usable weather payload."""
    out = new_work_dir(spark, "weather_ingest")
    rows = landing.land_weather(
        Layers(spark, root).weather_payloads, f"{out}/raw", f"{out}/quarantine",
        _dt.datetime.now(_dt.timezone.utc), parent_key=raw.table_path(root, "weather_payloads"))
    return landing.read_landed(spark, f"{out}/raw").select(*rows.columns)


def _land_runs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    layers = Layers(spark, root)
    return ingest_runs.land_runs(spark, new_work_dir(spark, "raw_ingest"), layers.departure_payloads,
                                 layers.airport_directory, layers.weather_payloads)


def raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rows that every six-hourly ingest run landed in each of its three datasets."""
    return _land_runs(spark, root)["runs"].select("run_ts", "dataset", "rows")


def trace_batches(spark: SparkSession, root: str) -> DataFrame:
    """The provider requests that each landed ingest batch derives from."""
    return ingest_runs.trace_batches(_land_runs(spark, root))


def airports_in_use(spark: SparkSession, root: str) -> DataFrame:
    """Directory airports mentioned by landed departures."""
    layers = Layers(spark, root)
    return ingest.airports_in_use(layers.raw_departures, layers.airport_directory)


def archive_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Departure payloads stored as keyed objects, partitioned by fetch time; read back."""
    path = f"{new_work_dir(spark, 'archive_payloads')}/objects"
    landing.write_archive(ingest.archive_objects(Layers(spark, root).departure_payloads), path)
    return landing.read_landed(spark, path).select(*ingest.ARCHIVE_COLUMNS)


def payload_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields carried by departure records, against the landed schema."""
    return ingest.payload_field_drift(Layers(spark, root).departure_payloads)


def stage_listing(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with rows still waiting to be loaded."""
    layers = Layers(spark, root)
    return ingest.stage_listing(layers.raw_departures, layers.raw_weather)


def raw_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Lineage metadata per landed batch."""
    layers = Layers(spark, root)
    return ingest.raw_lineage(layers.raw_departures, layers.raw_weather)


# Models ---------------------------------------------------------------------------

def delay_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Delay probabilities for held-out flights from a model trained on earlier ones."""
    layers = Layers(spark, root)
    return ml.train_and_score(layers.training_rows, new_work_dir(spark, "delay_classifier"))


# Named tables -------------------------------------------------------------------------

def layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """All models published under their names; rows and latest load time of each table."""
    layers = Layers(spark, root)
    return named_tables.publish_layers(spark, new_work_dir(spark, "layer_tables"),
                                       store(layers.bronze_flights.select(*named_tables.FLIGHT_COLUMNS), "bronze_flights"),
                                       layers.bronze_weather)


# Incremental and scheduled jobs ------------------------------------------------------

def _next_load_time(layers: Layers) -> _dt.datetime:
    """A load time one hour after the latest load recorded in the landed tables."""
    _, hi = _load_time_bounds(layers)
    return (hi or _dt.datetime(1970, 1, 1)) + _dt.timedelta(hours=1)


def load_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Load every waiting landed file once into a fresh warehouse folder."""
    layers = Layers(spark, root)
    wh = Warehouse(spark, new_work_dir(spark, "load_incremental"))
    return incremental.load_incremental(wh, layers.raw_departures, layers.raw_weather,
                                        _next_load_time(layers))


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """One refresh into a fresh warehouse folder, an hour after the latest landed load."""
    layers = Layers(spark, root)
    wh = Warehouse(spark, new_work_dir(spark, "refresh_layers"))
    return refresh.refresh_layers(spark, wh, layers.raw_departures, layers.raw_weather,
                                  _next_load_time(layers))


def incremental_flight_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots extended past a mid-history high-water mark, equal to a full rebuild."""
    layers = Layers(spark, root)
    lo, hi = _load_time_bounds(layers)
    mark = lo + (hi - lo) / 2 if lo is not None else None
    wh = Warehouse(spark, new_work_dir(spark, "incremental_flight_snapshots"))
    return incremental.incremental_flight_snapshots(wh, layers.bronze_flights, mark) \
        .select(*incremental.SNAPSHOT_MERGE_COLUMNS)


def incremental_training_rows(spark: SparkSession, root: str,
                              built_until: _dt.datetime = _dt.datetime(2026, 3, 28)) -> DataFrame:
    """Training rows stored from the loads until a past time, then updated with all later ones."""
    layers = Layers(spark, root)
    work = new_work_dir(spark, "incremental_training_rows")
    return gold_updates.incremental_training_rows(
        PartTable(spark, f"{work}/training_rows"), store(layers.bronze_flights, "bronze_flights"),
        store(layers.bronze_weather, "bronze_weather"), built_until)


def upsert_latest_flight(spark: SparkSession, root: str) -> DataFrame:
    """Latest flights stored up to mid-history, then merged with the later loads."""
    layers = Layers(spark, root)
    lo, hi = _load_time_bounds(layers)
    t = lo + (hi - lo) / 2 if lo is not None else _dt.datetime(1970, 1, 1)
    wh = Warehouse(spark, new_work_dir(spark, "upsert_latest_flight"))
    return incremental.upsert_latest_flight(wh, layers.bronze_flights, t) \
        .select(*incremental.LATEST_MERGE_COLUMNS)


# Streams ----------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    apply_session_conf(spark)
    base = new_work_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def stream_bronze_flights(spark: SparkSession, root: str) -> DataFrame:
    """Landed departures streamed into bronze; the final bronze table."""
    out, ckpt = _stream_dirs(spark, "stream_bronze_flights")
    streams.stream_bronze(spark, raw.table_path(root, "raw_departures"), out, ckpt, "flights")
    return streams.read_stream_bronze(spark, out, "flights").select(
        "number", "departure_airport_iata", "movement__scheduledTime__utc", "schema_version",
        "source_file", "loaded_at", "row_hash")


def stream_bronze_weather(spark: SparkSession, root: str) -> DataFrame:
    """Landed weather streamed into bronze; the final bronze table."""
    out, ckpt = _stream_dirs(spark, "stream_bronze_weather")
    streams.stream_bronze(spark, raw.table_path(root, "raw_weather"), out, ckpt, "weather")
    return streams.read_stream_bronze(spark, out, "weather").select(
        "airport_code", "obs_ts_utc", "temp_c", "pressure", "city_id", "source_file", "loaded_at")


def stream_latest_flight(spark: SparkSession, root: str) -> DataFrame:
    """Current flight states kept up to date as departures stream in."""
    out, ckpt = _stream_dirs(spark, "stream_latest_flight")
    streams.stream_latest(spark, "latest_flight", raw.table_path(root, "raw_departures"), out, ckpt)
    return streams.read_latest(spark, "latest_flight", out).select(
        "flight_key", "loaded_at_ts_utc", "status_normalized", "sched_dep_ts_utc",
        "dep_best_ts_utc", "dep_delay_min", "source_file")


def stream_weather_observations(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated weather observations kept up to date as weather streams in."""
    out, ckpt = _stream_dirs(spark, "stream_weather_observations")
    streams.stream_latest(spark, "weather_observations", raw.table_path(root, "raw_weather"), out, ckpt)
    return streams.read_latest(spark, "weather_observations", out).select(
        "airport_iata", "obs_ts_utc", "loaded_at_ts_utc", "temp_c", "humidity", "source_file")


def stream_latest_weather(spark: SparkSession, root: str) -> DataFrame:
    """Newest observation per airport kept up to date as weather streams in."""
    out, ckpt = _stream_dirs(spark, "stream_latest_weather")
    streams.stream_latest(spark, "latest_weather", raw.table_path(root, "raw_weather"), out, ckpt)
    return streams.read_latest(spark, "latest_weather", out).select(
        "airport_iata", "obs_ts_utc", "loaded_at_ts_utc", "temp_c", "condition_main",
        "source_file")


def stream_load_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows and files per raw table and hour of load time."""
    out, ckpt = _stream_dirs(spark, "stream_load_monitor")
    streams.stream_load_monitor(spark, raw.table_path(root, "raw_departures"),
                                raw.table_path(root, "raw_weather"), out, ckpt)
    return streams.read_load_monitor(spark, out).select("table_name", "window_start", "rows", "files")


def stream_delay_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The first 15-minute delay alert per flight, from a stateful stream."""
    out, ckpt = _stream_dirs(spark, "stream_delay_alerts")
    streams.stream_delay_alerts(spark, raw.table_path(root, "raw_departures"), out, ckpt)
    return streams.read_alerts(spark, out).select(
        "flight_key", "alert_loaded_at", "dep_delay_min", "status_normalized", "sched_dep_ts_utc")


# Exports ----------------------------------------------------------------------------

def export_weather_csv(spark: SparkSession, root: str) -> DataFrame:
    """Landed weather written as CSV with a header, read back as text."""
    layers = Layers(spark, root)
    path = f"{new_work_dir(spark, 'export_weather_csv')}/csv"
    export.export_csv(layers.raw_weather, path)
    return export.read_csv_text(spark, path, layers.raw_weather.columns)


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """Names, types and the first five landed departure rows (by file and flight number)."""
    return export.table_preview(Layers(spark, root).raw_departures,
                                ["source_file", "number", "callSign"])
