"""Training rows, and what is derived from them, against plain Python over the silver models."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from contrail import jobs
from contrail.plans import quality


@pytest.fixture(scope="module")
def silver(spark, sf0001):
    snapshots, weather = defaultdict(list), defaultdict(list)
    for r in jobs.flight_snapshots(spark, sf0001).filter("flight_key is not null").collect():
        snapshots[r.flight_key].append(r)
    for r in jobs.weather_observations(spark, sf0001).collect():
        weather[r.airport_iata].append(r)
    return snapshots, weather


def known_at(snapshots, weather, lead):
    """(key, cutoff, load time, observation time) of each flight seen before its cutoff."""
    ahead = dt.timedelta(minutes=lead)
    for key, seen in snapshots.items():
        known = [r for r in seen if r.loaded_at_ts_utc and r.loaded_at_ts_utc <= r.sched_dep_ts_utc - ahead]
        if known:
            state = max(known, key=lambda r: r.loaded_at_ts_utc)
            cutoff = state.sched_dep_ts_utc - ahead
            observed = [w.obs_ts_utc for w in weather[state.departure_airport_iata]
                        if w.obs_ts_utc and w.obs_ts_utc <= cutoff]
            yield key, cutoff, state.loaded_at_ts_utc, max(observed, default=None)


def test_state_and_weather_are_the_newest_before_the_cutoff(spark, sf0001, silver):
    found = jobs.training_rows(spark, sf0001).filter("flight_key is not null").collect()
    assert {(r.flight_key, r.cutoff_ts_utc, r.snapshot_loaded_at_ts_utc, r.wx_obs_ts_utc) for r in found} \
        == set(known_at(*silver, 180))


def test_every_lead_of_the_sweep(spark, sf0001, silver):
    found = jobs.training_rows_lead_sweep(spark, sf0001).filter("flight_key is not null").collect()
    for lead in (60, 120, 180, 360):
        assert {(r.flight_key, r.cutoff_ts_utc, r.snapshot_loaded_at_ts_utc, r.wx_obs_ts_utc)
                for r in found if r.lead_min == lead} == set(known_at(*silver, lead))


def test_weather_impact_and_null_checks(spark, sf0001):
    rows = jobs.training_rows(spark, sf0001).collect()
    groups = defaultdict(list)
    for r in rows:
        if r.flight_key is not None:
            groups[r.condition_main].append(r.is_delayed_15 == 1)
    found = {r.condition_main: (r.flights, r.delayed) for r in jobs.weather_impact(spark, sf0001).collect()}
    assert found == {k: (len(v), sum(v)) for k, v in groups.items()}
    nulls = {r.column_name: r.null_rows for r in jobs.check_not_null(spark, sf0001).collect() if r.model == "training_rows"}
    columns = next(columns for model, columns in quality.NOT_NULL_TESTS if model == "training_rows")
    assert nulls == {c: n for c in columns if (n := sum(r[c] is None for r in rows))}
