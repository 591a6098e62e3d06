"""The scheduled ingest over stored payloads: departures, airports in use, then weather.

Payloads are grouped into six-hourly runs. Every run lands three datasets, each made from the
one before as it was landed. A run owns its part of each table and replaces just that, so a
run that is repeated, or that gets late payloads, leaves nothing behind and nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.time import truncate_ntz
from contrail.plans import ingest
from contrail.sources.landing import PARTITIONS, partition_columns
from contrail.sources.parts import PartTable
from contrail.sources.stored import store

RUN_HOURS = 6
DATASETS = ("departures", "airports_in_use", "weather")


def run_start(time: str) -> Column:
    """The scheduled run that a time belongs to: 00:00, 06:00, 12:00 or 18:00 UTC."""
    hour = (F.floor(F.hour(time) / RUN_HOURS) * RUN_HOURS).cast("int")
    return F.timestamp_add("HOUR", hour, truncate_ntz(time, "day"))


def run_part() -> Column:
    """A run's part of a table, also its name in batch keys."""
    return F.date_format("run_ts", "yyyyMMdd'T'HH")


class IngestStore:
    """The landed datasets, quarantines and run reports under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def land(self, name: str, rows: DataFrame, runs: list[str], time: str) -> DataFrame:
        """Replace the given runs of a dataset; its rows of these runs as landed."""
        table = PartTable(self.spark, f"{self.path}/{name}", PARTITIONS)
        rows = rows.withColumns({"part": run_part(), **partition_columns(time)})
        table.replace(rows, emptied=runs)
        return table.read(rows.schema, runs)


def lineage(source: str, parent: str) -> Column:
    """Ingest time, source and parent of a run's batch, the same whenever the run is repeated."""
    return ingest.lineage_map({
        "ingest_ts_utc": F.date_format("run_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'"), "source": source,
        "parent_key": F.concat(F.lit(f"{parent}/run="), run_part())})


def land_runs(spark: SparkSession, path: str, departure_payloads: DataFrame, directory: DataFrame,
              weather_payloads: DataFrame) -> dict[str, DataFrame]:
    """Land all runs that have payloads; the three datasets and ``runs``, their report.

    Weather is kept for the airports that the same run's departures mention and whose
    coordinates the directory knows. Bad payloads go to a quarantine with their reason. The
    report has one row per run and dataset; a run without any departure record is ``failed``.
    """
    stored = IngestStore(spark, path)
    flights = departure_payloads.withColumn("run_ts", run_start("fetched_at"))
    readings = weather_payloads.withColumn("run_ts", run_start("fetched_at"))
    all_runs = store(flights.select("run_ts").union(readings.select("run_ts")).distinct()
                     .withColumn("part", run_part()), "ingest_runs")
    runs = [row["part"] for row in all_runs.collect()]

    def quarantine(name: str, bad: DataFrame) -> None:
        stored.land(f"quarantine/{name}", bad.withColumn("run_ts", run_start("fetched_at")), runs, "fetched_at")

    quarantine("departures", ingest.bad_departure_payloads(flights))
    quarantine("weather", ingest.bad_weather_payloads(readings))
    departures = stored.land("departures", ingest.departure_records(flights, "run_ts", "fetched_at").withColumn(
        "lineage", lineage("departures", "departure_payloads")), runs, "fetched_at")
    in_use = stored.land("airports_in_use", ingest.airports_in_use(departures, directory, "run_ts").withColumn(
        "lineage", lineage("airports_in_use", "departures")), runs, "run_ts")
    located = in_use.filter("lat is not null and not isnan(lat) and lon is not null and not isnan(lon)")
    weather = stored.land("weather", ingest.weather_rows(readings, "run_ts", "fetched_at").join(
        located.select("run_ts", "airport_code").distinct(), ["run_ts", "airport_code"], "left_semi").withColumn(
        "lineage", lineage("weather", "airports_in_use")), runs, "fetched_at")

    landed = dict(zip(DATASETS, (departures, in_use, weather)))
    counts = [rows.groupBy("run_ts").agg(F.count("*").alias(name)) for name, rows in landed.items()]
    report = all_runs.select("run_ts")
    for count in counts:
        report = report.join(count, "run_ts", "left")
    report = report.na.fill(0, DATASETS).select(
        "run_ts", F.when(F.col("departures") > 0, "ok").otherwise("failed").alias("status"),
        F.inline(F.array(*[F.struct(F.lit(name).alias("dataset"), F.col(name).alias("rows")) for name in DATASETS])))
    return landed | {"runs": stored.land("runs", report, runs, "run_ts")}


def trace_batches(landed: dict[str, DataFrame]) -> DataFrame:
    """(run_ts, dataset, payload_table, fetch_id, links): the requests behind each landed batch.

    Parents are provider requests or other batches of the run. Batches are followed from
    parent to parent until only requests remain; ``links`` counts the steps.
    """
    def parents(name: str, parent: str, fetch_id: Column) -> DataFrame:
        return landed[name].select("run_ts", F.lit(name).alias("dataset"), F.lit(parent).alias("parent"),
                                   fetch_id.alias("fetch_id")).distinct()

    no_request = F.lit(None).cast("long")
    links = store(
        parents("departures", "departure_payloads", F.col("fetch_id"))
        .unionByName(parents("airports_in_use", "departures", no_request))
        .unionByName(parents("weather", "airports_in_use", no_request))
        .unionByName(parents("weather", "weather_payloads", F.col("fetch_id"))), "trace")
    upwards = links.select("run_ts", F.col("dataset").alias("parent"), F.col("parent").alias("next"),
                           F.col("fetch_id").alias("next_id"))
    reached = links.withColumn("links", F.lit(1))
    found = reached.filter("fetch_id is not null")
    while not (open_ends := reached.filter("fetch_id is null")).isEmpty():
        reached = store(open_ends.join(upwards, ["run_ts", "parent"]).select(
            "run_ts", "dataset", F.col("next").alias("parent"), F.col("next_id").alias("fetch_id"),
            (F.col("links") + 1).alias("links")), "trace")
        found = found.unionByName(reached.filter("fetch_id is not null"))
    return found.withColumnRenamed("parent", "payload_table")
