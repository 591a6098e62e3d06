"""Updates of stored training rows equal a full build and compute no other flights.

The flights and readings are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.plans import bronze, gold, gold_updates, silver
from contrail.plans.refresh import refresh_layers
from contrail.sources.parts import PartTable
from contrail.sources.raw import RAW_DEPARTURES_SCHEMA
from contrail.sources.warehouse import Warehouse
from tests.duck import normalize, spark_rows
from tests.rows import departure, departures_df, t, weather, weather_df


def flight(number, hour, loaded, revised=None, file="f", airport="BOS", day=2):
    return departure(number=number, departure_airport_iata=airport, source_file=f"{file}{loaded}", loaded_at=loaded,
                     movement__scheduledTime__utc=f"2026-02-0{day} {hour:02}:00Z", movement__revisedTime__utc=revised)


def reading(hour, loaded, temp, airport="BOS"):
    return weather(airport_code=airport, obs_ts_utc=f"2026-02-01T{hour:02}:00:00Z", temp_c=temp, loaded_at=loaded,
                   source_file=f"w{hour}-{loaded}")


FLIGHTS = [flight("B6 1", 9, t(1)), flight("B6 2", 9, t(1), airport="JFK"), flight("B6 3", 9, t(1), day=3),
           flight(None, 9, t(1)), flight("B6 4", 9, t(1), airport="LAX"),
           # Loaded later: a new flight, a changed label, and another flight without a key.
           flight("B6 5", 10, t(6)), flight("B6 1", 9, t(6), revised="2026-02-02 10:00Z"), flight(None, 9, t(7))]
READINGS = [reading(3, t(1), 3.0), reading(3, t(1), 9.0, "JFK"), reading(3, t(1), 4.0, "LAX"),
            # Loaded later: an older time that changes nothing, and a nearer one.
            reading(2, t(6), 5.0, "LAX"), reading(5, t(8), 6.0, "JFK")]


def full(flights, readings):
    return gold.training_rows(silver.flight_snapshots(flights), silver.weather_observations(readings))


@pytest.mark.parametrize("hour", [0, 5, 9])
def test_update_equals_a_full_build_whatever_the_mark(spark, tmp_path, monkeypatch, hour):
    flights = bronze.bronze_flights(departures_df(spark, FLIGHTS))
    readings = bronze.bronze_weather(weather_df(spark, READINGS))
    table, computed = PartTable(spark, f"{tmp_path}/gold"), []
    build = gold.training_rows

    def noted(snapshots, observations):
        computed.append(snapshots)
        return build(snapshots, observations)

    want = normalize(spark_rows(full(flights, readings)))
    assert len(want) == 6
    monkeypatch.setattr(gold, "training_rows", noted)
    found = gold_updates.incremental_training_rows(table, flights, readings, t(hour))
    assert normalize(spark_rows(found)) == want and table.mark() == max(t(hour), t(8))
    if hour == 5:
        concerned = min(({row[0] for row in s.select("flight_key").distinct().collect()} for s in computed), key=len)
        assert concerned == {None, "BOS|B61|202602020900", "JFK|B62|202602020900", "BOS|B65|202602021000"}
    assert normalize(spark_rows(gold_updates.incremental_training_rows(table, flights, readings, t(hour)))) == want


def test_refresh_updates_gold(spark, tmp_path):
    keyed = [row for row in FLIGHTS if row[RAW_DEPARTURES_SCHEMA.names.index("number")]]
    later = [flight("B6 6", 11, None), flight("B6 3", 9, None, revised="2026-02-03 09:40Z", day=3)]
    wh = Warehouse(spark, f"{tmp_path}/wh")
    for flights, now in ((keyed, t(7)), (keyed + later, t(9))):
        stages = refresh_layers(spark, wh, departures_df(spark, flights), weather_df(spark, READINGS), now)
        assert [row["status"] for row in stages.orderBy("stage_no").collect()] == ["ok"] * 7
        want = full(wh.bronze("flights"), wh.bronze("weather"))
        found = PartTable(spark, wh.path("gold", "training_rows")).read(want.schema)
        assert normalize(spark_rows(found)) == normalize(spark_rows(want))
    assert found.filter(F.col("is_delayed_15") == 1).count() == 2
