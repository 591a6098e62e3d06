"""Delay prediction from the training rows with Spark ML.

Training and scoring run on the executors; the fitted pipeline (feature
steps and model) is saved with its feature list next to the scores.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.time import ntz_literal

SPLIT_AT = dt.datetime(2026, 3, 22)
LABEL = "is_delayed_15"
NUMERIC_FEATURES = ["delay_so_far_min", "temp_c", "pressure_hpa", "humidity_pct",
                    "wind_speed_mps", "wind_deg", "visibility_m"]
CATEGORICAL_FEATURES = ["status_at_cutoff", "condition_main", "departure_airport_iata",
                        "airline_iata", "sched_dep_hour_utc", "sched_dep_dow_utc"]


def _prepare(rows: DataFrame) -> DataFrame:
    """Cast numerics to double, flag missing weather, and make categories text."""
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    cols += [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC_FEATURES]
    cols += [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c)
             for c in CATEGORICAL_FEATURES]
    return rows.select("flight_key", "sched_dep_ts_utc", F.col(LABEL).cast("double").alias(LABEL),
                       *cols)


def feature_list() -> list[str]:
    return (NUMERIC_FEATURES + [f"{c}_missing" for c in NUMERIC_FEATURES]
            + CATEGORICAL_FEATURES)


def build_pipeline() -> Pipeline:
    imputed = [f"{c}_imp" for c in NUMERIC_FEATURES]
    imputer = Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=imputed + [f"{c}_missing" for c in NUMERIC_FEATURES]
        + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=50,
                               regParam=0.01, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[imputer, *indexers, encoder, assembler, model])


def split(training_rows: DataFrame, split_at: dt.datetime = SPLIT_AT) -> tuple[DataFrame, DataFrame]:
    rows = _prepare(training_rows.filter(F.col("flight_key").isNotNull()))
    cut = ntz_literal(split_at)
    return rows.filter(F.col("sched_dep_ts_utc") < cut), rows.filter(F.col("sched_dep_ts_utc") >= cut)


def fit(train: DataFrame) -> PipelineModel:
    return build_pipeline().fit(train.filter(F.col(LABEL).isNotNull()))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(flight_key, p_delayed, predicted) for every row."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select("flight_key", p.alias("p_delayed"),
                         F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("predicted"))


def train_and_score(training_rows: DataFrame, model_dir: str | None = None,
                    split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Fit on flights before ``split_at`` and score those on or after it.

    With ``model_dir``, the prepared rows are kept in memory (spilling to
    disk) during the iterative fit so the training rows are computed once;
    the fitted pipeline, its feature list and the scores are saved there and
    the scores are returned from that table. Without it, the scores are
    returned as a lazy DataFrame.
    """
    rows = _prepare(training_rows.filter(F.col("flight_key").isNotNull()))
    cut = ntz_literal(split_at)
    if not model_dir:
        model = fit(rows.filter(F.col("sched_dep_ts_utc") < cut))
        return score(model, rows.filter(F.col("sched_dep_ts_utc") >= cut))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit(rows.filter(F.col("sched_dep_ts_utc") < cut))
        scores = score(model, rows.filter(F.col("sched_dep_ts_utc") >= cut))
        spark = training_rows.sparkSession
        model.write().save(f"{model_dir}/model")
        spark.createDataFrame([(json.dumps(feature_list()), LABEL, split_at.isoformat())],
                              "features string, label string, split_at string") \
             .write.json(f"{model_dir}/features")
        scores.write.parquet(f"{model_dir}/scores")
        return spark.read.parquet(f"{model_dir}/scores")
    finally:
        rows.unpersist()


def auc(scores: DataFrame, labels: DataFrame, score_col: str = "p_delayed") -> float:
    """Area under the ROC curve of a score against the label."""
    joined = scores.join(labels.select("flight_key", F.col(LABEL).cast("double").alias(LABEL)),
                         "flight_key").filter(F.col(LABEL).isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=LABEL,
                                              metricName="areaUnderROC")
    return evaluator.evaluate(joined.select(F.col(score_col).cast("double").alias(score_col), LABEL))
