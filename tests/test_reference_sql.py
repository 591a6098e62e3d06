"""Spark models against their reference SQL run in DuckDB, on real and odd tables."""

from __future__ import annotations

import pytest

from contrail import jobs
from contrail.plans import bronze, gold, ingest, quality, silver
from tests.duck import assert_same, assert_same_up_to_ties

CASES = [
    ("load_bronze_flights", jobs.load_bronze_flights, bronze.LOAD_BRONZE_FLIGHTS_SQL),
    ("load_bronze_weather", jobs.load_bronze_weather, bronze.LOAD_BRONZE_WEATHER_SQL),
    ("reject_report", jobs.reject_report, bronze.REJECT_REPORT_SQL),
    ("verify_loads", jobs.verify_loads, bronze.VERIFY_LOADS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


TIE_CASES = [
    ("flight_snapshots", jobs.flight_snapshots, silver.FLIGHT_SNAPSHOTS_SQL,
     ["flight_key", "loaded_at_ts_utc", "row_hash", "source_file"], silver.CLEAN_FLIGHTS_SQL),
    ("latest_flight", jobs.latest_flight, silver.LATEST_FLIGHT_SQL,
     ["flight_key", "loaded_at_ts_utc", "row_hash", "source_file"], silver.CLEAN_FLIGHTS_SQL),
    ("weather_observations", jobs.weather_observations, silver.WEATHER_OBSERVATIONS_SQL,
     ["airport_iata", "obs_ts_utc", "loaded_at_ts_utc", "row_hash", "source_file"],
     silver.CLEAN_WEATHER_SQL),
    ("latest_weather", jobs.latest_weather, silver.LATEST_WEATHER_SQL,
     ["airport_iata", "obs_ts_utc", "loaded_at_ts_utc", "row_hash", "source_file"],
     silver.CLEAN_WEATHER_SQL),
]


@pytest.mark.parametrize("name,job,sql,ties,candidates", TIE_CASES, ids=[c[0] for c in TIE_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_matches_reference_sql_up_to_ties(spark, request, which, name, job, sql, ties, candidates):
    root = request.getfixturevalue(which)
    assert_same_up_to_ties(job(spark, root), root, sql, ties, candidates)


QUALITY_CASES = [
    ("recent_row_count", jobs.recent_row_count, quality.RECENT_ROW_COUNT_SQL),
    ("check_freshness", jobs.check_freshness, quality.CHECK_FRESHNESS_SQL),
    ("duplicate_rows_report", jobs.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    ("null_profile", jobs.null_profile, quality.NULL_PROFILE_SQL),
    ("load_latency_report", jobs.load_latency_report, quality.LOAD_LATENCY_REPORT_SQL),
    ("airports_in_use", jobs.airports_in_use, ingest.AIRPORTS_IN_USE_SQL),
    ("stage_listing", jobs.stage_listing, ingest.STAGE_LISTING_SQL),
    ("archive_payloads", jobs.archive_payloads, ingest.ARCHIVE_PAYLOADS_SQL),
    ("weather_ingest", jobs.weather_ingest, ingest.WEATHER_INGEST_SQL),
    ("departures_ingest", jobs.departures_ingest, ingest.DEPARTURES_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUALITY_CASES, ids=[c[0] for c in QUALITY_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_quality_and_ingest_match_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", [
    (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL), (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    (jobs.check_unique_combination, quality.CHECK_UNIQUE_COMBINATION_SQL),
    (jobs.model_tests, quality.MODEL_TESTS_SQL)])
def test_silver_checks_match_reference_sql(spark, sf001, job, sql):
    found = job(spark, sf001)
    name = "model" if "model" in found.columns else "test_name"
    assert_same(found.filter(~found[name].contains("training_rows")), sf001, sql)
