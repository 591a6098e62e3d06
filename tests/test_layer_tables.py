from __future__ import annotations

from contrail.plans import bronze, gold
from contrail.plans.layer_tables import publish_layers
from tests.duck import normalize, spark_rows
from tests.rows import departure, departures_df, t, weather, weather_df

MODELS = ["bronze.flights", "bronze.weather", "silver.flight_snapshots", "silver.latest_flight",
          "silver.weather_observations", "silver.latest_weather", "gold.training_rows"]


def test_models_can_be_queried_by_name_and_published_again(spark, tmp_path):
    # Two made-up flights, one of them loaded twice.
    flights = bronze.bronze_flights(departures_df(spark, [
        departure(number=f"B6 {k}", departure_airport_iata="BOS", loaded_at=t(hour),
                  movement__scheduledTime__utc="2026-02-02 09:00Z") for k, hour in ((1, 1), (1, 2), (2, 3))]))
    readings = bronze.bronze_weather(weather_df(spark, [
        weather(airport_code="BOS", obs_ts_utc="2026-02-01T03:00:00Z", temp_c=1.5, loaded_at=t(4))]))

    def publish():
        report = publish_layers(spark, str(tmp_path), flights, readings).collect()
        tables = {name: normalize(spark_rows(spark.table(name))) for name in MODELS}
        return {f"{r.layer}.{r.table_name}": (r.row_count, r.last_loaded_at) for r in report}, tables

    report, tables = publish()
    assert report == {
        "bronze.flights": (3, t(3)), "bronze.weather": (1, t(4)), "silver.flight_snapshots": (3, t(3)),
        "silver.latest_flight": (2, t(3)), "silver.weather_observations": (1, t(4)), "silver.latest_weather": (1, t(4)),
        "gold.training_rows": (2, t(3))}
    assert publish() == (report, tables)
    assert spark.sql("SELECT temp_c FROM silver.latest_weather").count() == 1
    assert {row.tableName for row in spark.sql("SHOW TABLES IN silver").collect()} == {
        name.split(".")[1] for name in MODELS if name.startswith("silver")}

    per_flight = gold.flight_states_at_cutoffs(spark.table("silver.flight_snapshots"), [180])
    plan = per_flight._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
