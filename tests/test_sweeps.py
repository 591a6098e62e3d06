"""Label horizons and weather gaps against small examples and their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import gold
from contrail.plans.models import Layers


def test_label_horizons_agree_with_the_training_rows(spark, sf0001):
    layers = Layers(spark, sf0001)
    rows = {r["horizon_h"]: r for r in gold.label_horizon_sweep(layers.flight_snapshots).collect()}
    want = layers.training_rows.filter("flight_key is not null").agg(
        F.count("*"), F.sum("is_delayed_15")).first()
    assert (rows[6]["flights"], rows[6]["delayed"]) == tuple(want)
    delayed = [rows[h]["delayed"] for h in gold.HORIZON_HOURS]
    assert delayed == sorted(delayed) and delayed[-1] > 0
    assert rows[6]["delay_rate"] == rows[6]["delayed"] / rows[6]["flights"]
    empty = gold.label_horizon_sweep(layers.flight_snapshots.limit(0)).collect()
    assert {(r["flights"], r["delayed"], r["delay_rate"]) for r in empty} == {(0, 0, None)}
