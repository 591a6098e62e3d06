"""One scheduled refresh: load, build, test and gate, stopping at the first failure.

Stages run in order; a stage fails when its job raises or, for tests and the
freshness gate, when any violation is returned. Every stage after a failure
is skipped and writes nothing. Loads go through the ledger, so rerunning or
resuming a stopped refresh never loads a file twice; models are published as
new committed versions only after their upstream stage passed. Silver and gold are built
incrementally: each model takes in the loads that it does not hold yet, and only the training
rows that these concern are computed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import gold_updates, incremental, quality
from contrail.sources.warehouse import Warehouse

STAGES = ["load_flights", "load_weather", "silver_build", "silver_tests", "freshness",
          "gold_build", "gold_tests"]


def refresh_layers(spark: SparkSession, wh: Warehouse, raw_departures: DataFrame,
                   raw_weather: DataFrame, now: dt.datetime) -> DataFrame:
    """Run the seven stages and return (stage_no, stage, status).

    The stored run record under ``_runs`` also keeps each failed stage's error.
    """
    incremental.load_history(wh, "flights", raw_departures)
    incremental.load_history(wh, "weather", raw_weather)
    state: dict = {}

    def load_flights():
        incremental.load_table(wh, "flights", raw_departures, now).count()
        return True

    def load_weather():
        incremental.load_table(wh, "weather", raw_weather, now).count()
        return True

    def silver_build():
        for model in incremental.SILVER:
            incremental.take_new_loads(wh, model)
        state["models"] = {model: incremental.stored_silver(wh, model) for model in incremental.SILVER}
        return True

    def silver_tests():
        result = quality.model_tests(state["models"], only=quality.SILVER_MODELS)
        return result.filter(~F.col("passed")).isEmpty()

    def freshness():
        m = state["models"]
        return quality.check_freshness(m["flight_snapshots"], m["weather_observations"],
                                       now).isEmpty()

    def gold_build():
        m = state["models"]
        m["training_rows"] = gold_updates.refresh_training_rows(
            wh, m["flight_snapshots"], m["weather_observations"])
        return True

    def gold_tests():
        result = quality.model_tests(state["models"], only=quality.GOLD_MODELS)
        return result.filter(~F.col("passed")).isEmpty()

    steps = [load_flights, load_weather, silver_build, silver_tests, freshness, gold_build,
             gold_tests]
    statuses, errors = [], []
    failed = False
    for step in steps:
        if failed:
            statuses.append("skipped")
            errors.append(None)
            continue
        error = None
        try:
            ok = step()
            if not ok:
                error = "violations returned"
        except Exception as exc:
            ok, error = False, f"{type(exc).__name__}: {exc}"
        statuses.append("ok" if ok else "failed")
        errors.append(error)
        failed = not ok
    rows = [(i + 1, name, status, err)
            for i, (name, status, err) in enumerate(zip(STAGES, statuses, errors))]
    result = spark.createDataFrame(rows, "stage_no int, stage string, status string, error string")
    run_id = Warehouse.new_run_id(now)
    result.coalesce(1).write.parquet(wh.path("_runs", f"run_id={run_id}"))
    return spark.read.parquet(wh.path("_runs", f"run_id={run_id}")).select("stage_no", "stage", "status")
