"""The flown route network: connected airport groups and airport importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.graph import connected_components, pagerank

DAMPING = 0.85


def _routes(latest: DataFrame) -> DataFrame:
    dep, arr = F.col("departure_airport_iata"), F.col("arrival_airport_iata")
    return (latest.filter(F.col("flight_key").isNotNull() & dep.isNotNull() & arr.isNotNull()
                          & (dep != "") & (arr != ""))
                  .groupBy(dep.alias("src"), arr.alias("dst"))
                  .agg(F.count(F.lit(1)).alias("weight")))


def route_network_components(latest: DataFrame) -> DataFrame:
    """Each airport's connected group (smallest code reachable) and the group's size."""
    comps = connected_components(_routes(latest))
    return comps.select(F.col("node").alias("airport"), "component", "component_size")


def airport_rank(latest: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Flight-weighted PageRank of airports with 1-based positions (ties by code)."""
    scores = pagerank(_routes(latest), damping=damping)
    w = Window.orderBy(F.col("rank_score").desc(), F.col("node").asc())
    return scores.select(F.col("node").alias("airport"), "rank_score",
                         F.row_number().over(w).cast("int").alias("rank_pos"))
