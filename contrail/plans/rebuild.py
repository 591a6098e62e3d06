"""Rebuild of all layers from the archived provider payloads alone.

For use after a loss or a change of rules: no landed or loaded table is read. Every layer is
written before the next one reads it, so a lost executor repeats one layer at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.plans import bronze, gold, ingest, silver
from contrail.sources.raw import RAW_DEPARTURES_SCHEMA, RAW_WEATHER_SCHEMA
from contrail.sources.stored import store
from contrail.sources.warehouse import Warehouse


def _sortable(*numbers: str) -> Column:
    """Numbers as one text that sorts as they do."""
    return F.concat(*[F.lpad(F.col(n).cast("string"), 20, "0") for n in numbers])


def landed_departures(payloads: DataFrame) -> DataFrame:
    """Departure records in the landed layout, loaded when their payload was fetched."""
    return (ingest.departure_records(payloads, "fetched_at")
            .withColumns({"source_file": _sortable("fetch_id", "element_pos"), "loaded_at": F.col("fetched_at")})
            .select(*RAW_DEPARTURES_SCHEMA.names))


def landed_weather(payloads: DataFrame) -> DataFrame:
    """Weather rows in the landed layout, loaded when their payload was fetched."""
    return (ingest.weather_rows(payloads, "fetched_at")
            .withColumns({"source_file": _sortable("fetch_id"), "loaded_at": F.col("fetched_at")})
            .select(*RAW_WEATHER_SCHEMA.names))


def rebuild_from_payloads(wh: Warehouse, departure_payloads: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """Write bronze, silver and gold anew; the training rows.

    Bad payloads and rejected rows go to the ``quarantine`` layer with their reason.
    """
    def publish(layer: str, model: str, table: DataFrame) -> DataFrame:
        wh.publish(layer, model, table)
        return wh.read_model(layer, model)

    def load(model: str, typed: DataFrame) -> DataFrame:
        judged = store(typed, "rebuild")
        publish("quarantine", model, judged.filter("_reject_reason is not null"))
        return publish("bronze", model, judged.filter("_reject_reason is null").drop("_reject_reason", "_landed"))

    publish("quarantine", "departure_payloads", ingest.bad_departure_payloads(departure_payloads))
    publish("quarantine", "weather_payloads", ingest.bad_weather_payloads(weather_payloads))
    flights = load("flights", bronze.type_flights(landed_departures(departure_payloads)))
    weather = load("weather", bronze.type_weather(landed_weather(weather_payloads)))
    snapshots = publish("silver", "flight_snapshots", silver.flight_snapshots(flights))
    observations = publish("silver", "weather_observations", silver.weather_observations(weather))
    return publish("gold", "training_rows", gold.training_rows(snapshots, observations))
