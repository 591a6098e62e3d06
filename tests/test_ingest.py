"""Payload parsing edge cases, airport lookup, archive keys and field drift."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import ingest
from contrail.sources.raw import DEPARTURE_PAYLOADS_SCHEMA, WEATHER_PAYLOADS_SCHEMA
from tests.duck import normalize, spark_rows
from tests.rows import departure, departures_df, t, weather, weather_df

START = dt.datetime(2026, 3, 1, 6, 0)
RECORD = {"number": " xx 1", "status": "Expected", "isCargo": False, "extra": {"a": 1},
          "movement": {"airport": {"iata": "jfk"}, "scheduledTime": {"utc": "2026-03-01 09:00Z"},
                       "quality": ["Basic"]},
          "airline": None}


def _payloads(spark, bodies):
    rows = [(i, "BOS", START, START, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, DEPARTURE_PAYLOADS_SCHEMA)


def test_bad_payloads_are_quarantined_with_reasons(spark):
    bodies = ['{"departures": [' + json.dumps(RECORD) + ']}', "{}", '{"departures": []}',
              '{"departures": null}', '{"departures": 5}', '{"departures": [1]}',
              '{"departures": [null]}', '{"departures": [{"number": "A',
              json.dumps({"departures": [RECORD, RECORD]})]
    df = _payloads(spark, bodies)
    bad = {r["fetch_id"]: r["reason"] for r in ingest.bad_departure_payloads(df).collect()}
    assert bad == {3: "departures_not_list", 4: "departures_not_list", 5: "non_object_element",
                   6: "non_object_element", 7: "invalid_json"}
    recs = ingest.departure_records(df).orderBy("fetch_id", "element_pos").collect()
    assert [(r["fetch_id"], r["element_pos"]) for r in recs] == [(0, 0), (8, 0), (8, 1)]
    r = recs[0]
    assert r["number"] == " xx 1" and r["movement__airport__iata"] == "jfk"
    assert r["airline__name"] is None and r["movement__quality"] == ["Basic"]
    assert r["window_end_utc"] == START + dt.timedelta(minutes=180)
    assert (r["source"], r["schema_version"], r["sched_dep_date"]) == ("departures_api", "1.0", "2026-03-01")


def test_weather_payload_with_missing_parts(spark):
    rows = [(1, "BOS", 1.0, 2.0, START, '{"id": 1, "main": null, "weather": []}'),
            (2, " ", 1.0, 2.0, START, '{"id": 2}'),
            (3, None, 1.0, 2.0, START, '{"id": 3, "visibility": 10000, "weather": '
                                       '[{"main": "Rain", "description": "light rain"}, {"main": "Fog"}]}'),
            (4, "DEN", float("nan"), 2.0, START, '{"id": 4}'),
            (5, "DEN", 1.0, 2.0, START, '{"id": 5')]
    df = spark.createDataFrame(rows, WEATHER_PAYLOADS_SCHEMA)
    got = {r["fetch_id"]: r for r in ingest.weather_rows(df).collect()}
    assert set(got) == {1, 3}
    assert got[1]["temp_c"] is None and got[1]["weather_main"] is None and got[1]["city_id"] == 1
    assert got[3]["visibility"] == 10000.0 and got[3]["weather_main"] == "Rain"
    assert got[1]["obs_ts_utc"] == "2026-03-01T06:00:00Z"
    assert [r["fetch_id"] for r in ingest.bad_weather_payloads(df).collect()] == [5]


def test_airports_in_use_matches_codes_exactly(spark):
    deps = departures_df(spark, [departure(departure_airport_iata=c, movement__airport__iata=None)
                                 for c in ["BOS", "BOS", "bos", " ", None, "ZZZ"]])
    directory = spark.createDataFrame([("BOS", 1.0, 2.0), ("JFK", 3.0, 4.0)],
                                      "airport_code string, lat double, lon double")
    got = [tuple(r) for r in ingest.airports_in_use(deps, directory).collect()]
    assert got == [("BOS", 1.0, 2.0)]


def test_archive_key(spark):
    df = spark.createDataFrame([(7, "BOS", START, dt.datetime(2026, 2, 1, 6, 5, 9, 500), "{}")],
                               DEPARTURE_PAYLOADS_SCHEMA)
    r = ingest.archive_objects(df).first()
    assert r["object_key"] == "bronze/departures/dt=2026-02-01/hr=06/min=05/departures_20260201T060509Z_7.json"
    assert (r["dt"], r["hr"], r["min"]) == ("2026-02-01", "06", "05") and bytes(r["body"]) == b"{}"


def _leaf_paths(obj, prefix=""):
    for k, v in obj.items():
        name = f"{prefix}__{k}" if prefix else k
        if isinstance(v, dict):
            yield from _leaf_paths(v, name)
        else:
            yield name


def test_field_drift_matches_python_walk(spark, sf001):
    got = {r["field"]: (r["records"], r["payloads"], r["known"])
           for r in jobs.payload_field_drift(spark, sf001).collect()}
    payloads = spark.read.parquet(f"{sf001}/departure_payloads.parquet").select("fetch_id", "payload")
    records, fetches = {}, {}
    for row in payloads.collect():
        try:
            doc = json.loads(row["payload"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("departures"), list):
            continue
        for rec in doc["departures"]:
            if not isinstance(rec, dict):
                continue
            for f in set(_leaf_paths(rec)):
                records[f] = records.get(f, 0) + 1
                fetches.setdefault(f, set()).add(row["fetch_id"])
    want = {f: (n, len(fetches[f]), f in ingest.DEPARTURE_RECORD_FIELDS) for f, n in records.items()}
    assert got == want


def test_csv_round_trip(spark, sf001):
    back = jobs.export_weather_csv(spark, sf001)
    src = spark.read.parquet(f"{sf001}/raw_weather.parquet")
    assert back.count() == src.count() and back.columns == src.columns
    typed = back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.dataType.typeName() != "string"
                          else F.col(f.name) for f in src.schema.fields])
    assert normalize(spark_rows(typed)) == normalize(spark_rows(src))


def test_table_preview_shape(spark, sf001):
    prev = jobs.table_preview(spark, sf001)
    assert prev.select("row_no").distinct().count() == 5
    assert prev.count() == 5 * len(spark.read.parquet(f"{sf001}/raw_departures.parquet").columns)


def test_field_drift_counts_objects_in_mixed_lists(spark):
    bodies = ['{"departures": [{"number": "A 1", "odd": {"x": null}}, null, 5]}',
              '{"departures": [{"number": "B 2", "movement": {"airport": {"iata": "JFK"}}}]}',
              '{"departures": null}', "not json"]
    got = {r["field"]: (r["records"], r["payloads"], r["known"])
           for r in ingest.payload_field_drift(_payloads(spark, bodies)).collect()}
    assert got == {"number": (2, 2, True), "odd__x": (1, 1, False),
                   "movement__airport__iata": (1, 1, True)}


def test_payloads_are_judged_by_type(spark):
    # Made-up bodies: lists and objects inside texts, trailing text, and values that are not objects.
    bodies = ['{"departures": "[{}]"}', '{"departures": ["{x"]}', '{"departures": []} and more', "[]", "1],[2",
              '{"departures": [{"number": "{\\"a\\": 1}"}]}']
    df = _payloads(spark, bodies)
    bad = {r["fetch_id"]: r["reason"] for r in ingest.bad_departure_payloads(df).collect()}
    assert bad == {0: "departures_not_list", 1: "non_object_element", 2: "invalid_json", 4: "invalid_json"}
    assert [r["number"] for r in ingest.departure_records(df).collect()] == ['{"a": 1}']
    assert [r["field"] for r in ingest.payload_field_drift(df).collect()] == ["number"]
    weather = spark.createDataFrame([(i, "BOS", 1.0, 2.0, START, b) for i, b in
                                     enumerate(["[]", "null", '[{"id": 5}]', '{"id": 5} x', '{"id": 6}'])],
                                    WEATHER_PAYLOADS_SCHEMA)
    assert {r["fetch_id"]: r["city_id"] for r in ingest.weather_rows(weather).collect()} == \
        {0: None, 1: None, 2: None, 4: 6}


def test_ingest_jobs_land_what_they_return(spark, sf0001):
    payloads = spark.read.parquet(f"{sf0001}/departure_payloads.parquet")
    landed = jobs.departures_ingest(spark, sf0001)
    assert normalize(spark_rows(landed)) == normalize(spark_rows(ingest.departure_records(payloads)))
    assert "dt=" in landed.inputFiles()[0]
    assert "dt=" in jobs.weather_ingest(spark, sf0001).inputFiles()[0]


def test_jobs_stop_when_landed_files_lack_a_column(spark, tmp_path):
    departures_df(spark, [departure()]).drop("departure_airport_iata") \
        .write.parquet(str(tmp_path / "raw_departures.parquet"))
    with pytest.raises(ValueError, match="departure_airport_iata"):
        jobs.delay_by_airport(spark, str(tmp_path))


def test_weather_batches_lead_back_to_the_newest_departures(spark):
    flights = departures_df(spark, [departure(source_file=name, window_start_utc=at) for name, at in
                                    [("d1", t(1)), ("d1", t(2)), ("d2", t(3)), ("d3", t(3)), ("d4", t(9))]])
    readings = weather_df(spark, [weather(source_file=name, obs_ts_utc=at) for name, at in [
        ("w0", "2026-02-01T00:30:00Z"), ("w1", "2026-02-01T03:00:00Z"), ("w2", "2026-02-01 04:00"),
        ("w2", "2026-02-01T03:59:00Z"), ("w2", "no time"), ("w3", None)]])
    found = {r.source_file: (r.source_table, r.rows, r.lineage) for r in ingest.raw_lineage(flights, readings).collect()}
    at = "2026-02-01T{}:00Z".format
    assert found == {
        "d1": ("raw_departures", 2, {"source": "departures", "ingest_ts_utc": at("01:00")}),
        "d2": ("raw_departures", 1, {"source": "departures", "ingest_ts_utc": at("03:00")}),
        "d3": ("raw_departures", 1, {"source": "departures", "ingest_ts_utc": at("03:00")}),
        "d4": ("raw_departures", 1, {"source": "departures", "ingest_ts_utc": at("09:00")}),
        "w0": ("raw_weather", 1, {"source": "weather", "ingest_ts_utc": at("00:30")}),
        "w1": ("raw_weather", 1, {"source": "weather", "ingest_ts_utc": at("03:00"), "parent_key": "d3"}),
        "w2": ("raw_weather", 3, {"source": "weather", "ingest_ts_utc": at("03:59"), "parent_key": "d3"}),
        "w3": ("raw_weather", 1, {"source": "weather"})}
    mine = ingest.raw_lineage(flights, readings, {"source": "mine", "run": "7"}).filter("source_file = 'w1'").first()
    assert mine.lineage == {"source": "mine", "run": "7", "ingest_ts_utc": at("03:00"), "parent_key": "d3"}
