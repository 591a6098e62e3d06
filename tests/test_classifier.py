"""The delay classifier beats the per-airport base rate on held-out flights."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import ml


def test_classifier_quality_law(spark, sf001):
    rows = jobs.training_rows(spark, sf001).filter(F.col("flight_key").isNotNull())
    scores = ml.train_and_score(rows)
    train, held = ml.split(rows)
    assert scores.count() == held.count()
    assert scores.filter((F.col("p_delayed") < 0) | (F.col("p_delayed") > 1)).count() == 0
    model_auc = ml.auc(scores, rows)
    base = (train.groupBy("departure_airport_iata").agg(F.avg(ml.LABEL).alias("p_base")))
    base_scores = held.join(base, "departure_airport_iata", "left") \
        .select("flight_key", F.coalesce("p_base", F.lit(0.0)).alias("p_delayed"))
    base_auc = ml.auc(base_scores, rows)
    assert model_auc >= 0.60 and model_auc >= base_auc + 0.02, (model_auc, base_auc)
