"""Delay history, restatements and the rebuild, against plain Python over other models."""

from __future__ import annotations

import datetime as dt

from contrail import jobs
from contrail.plans import gold, rebuild, silver
from contrail.plans.models import Layers
from contrail.sources.warehouse import Warehouse


def test_history_counts_flights_with_complete_labels(spark, sf0001):
    rows = jobs.training_rows(spark, sf0001).filter("flight_key is not null").collect()
    codes = {"airport": ["departure_airport_iata"], "route": ["departure_airport_iata", "arrival_airport_iata"],
             "airline": ["airline_iata"]}
    expected = set()
    for f in rows:
        counts = []
        for keys in codes.values():
            past = [p for p in rows if all(f[k] is not None and p[k] == f[k] for k in keys)
                    and f.cutoff_ts_utc - dt.timedelta(days=7) < p.sched_dep_ts_utc
                    <= f.cutoff_ts_utc - dt.timedelta(hours=6)]
            counts += [len(past), sum(p.is_delayed_15 for p in past)]
        expected.add((f.flight_key, *counts))
    found = jobs.delay_history_features(spark, sf0001).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected
    assert any(r.route_flights_7d for r in found)


def test_restatements_are_the_difference_of_two_builds(spark, sf0001):
    layers = Layers(spark, sf0001)
    days = sorted(r[0] for r in layers.raw_departures.select("loaded_at").distinct().collect() if r[0])
    at = days[len(days) // 2]

    def build(keep):
        return {r.flight_key: r for r in gold.training_rows(
            layers.flight_snapshots.filter(keep),
            silver.weather_observations(layers.bronze_weather.filter(keep.replace("_ts_utc", "")))).collect()
            if r.flight_key is not None}

    old, new = build(f"loaded_at_ts_utc <= timestamp_ntz'{at}'"), build("true")
    expected = set()
    for key, r in new.items():
        before = old.get(key)
        if before is None:
            expected.add((key, "added", None, r.is_delayed_15, None))
        elif before != r:
            expected.add((key, "changed", before.is_delayed_15, r.is_delayed_15, before[:-1] != r[:-1]))
    found = jobs.training_row_restatements(spark, sf0001, at).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {r.change for r in found} == {"added", "changed"}
    assert jobs.training_row_restatements(spark, sf0001, dt.datetime(2100, 1, 1)).isEmpty()


def test_rebuild_ignores_payload_order_and_keeps_bad_payloads_apart(spark, sf0001, tmp_path):
    layers = Layers(spark, sf0001)
    flights, weather = layers.departure_payloads, layers.weather_payloads
    first = Warehouse(spark, str(tmp_path / "first"))
    rows = rebuild.rebuild_from_payloads(first, flights, weather)
    again = rebuild.rebuild_from_payloads(Warehouse(spark, str(tmp_path / "again")),
                                          flights.orderBy("payload"), weather.orderBy("payload"))
    assert rows.columns == gold.TRAINING_COLUMNS
    assert rows.exceptAll(again).isEmpty() and again.exceptAll(rows).isEmpty()
    bad = first.read_model("quarantine", "departure_payloads")
    assert bad.filter("reason is null").isEmpty()
    good = flights.join(bad, "fetch_id", "left_anti")
    assert rows.exceptAll(rebuild.rebuild_from_payloads(
        Warehouse(spark, str(tmp_path / "good")), good, weather)).isEmpty()


def test_rebuild_without_payloads_is_empty(spark, sf0001, tmp_path):
    layers = Layers(spark, sf0001)
    assert rebuild.rebuild_from_payloads(Warehouse(spark, str(tmp_path)), layers.departure_payloads.limit(0),
                                         layers.weather_payloads.limit(0)).isEmpty()
