"""Iterative graph algorithms over edge DataFrames.

Each round is a join of the edges with per-vertex values and an aggregation by
vertex. The driver only checks convergence (one row per round); vertices and edges
stay distributed. Lineage is cut in the shared checkpoint folder, so a lost executor
repeats a few rounds at most, and cached rounds are released at each cut.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir
from contrail.sources.stored import store


CHECKPOINT_EVERY = 5


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    Edges are undirected; nodes without an edge to another node, and the smallest node
    of each component, are left out. Alternating star contraction: each round links
    every larger neighbour of a node to the node's smallest neighbour, then every
    smaller one, until only stars around the smallest nodes are left. The number of
    rounds grows with the logarithm of the longest path, and loops run until nothing
    changes.
    """
    a, b = F.col("a"), F.col("b")
    links = (edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
                  .filter(a > b).distinct())
    links, seen = store(links, "components"), None
    while True:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), a).alias("m"))
        links = (both.filter(a < b).join(nearest, "a")
                     .select(b.alias("a"), F.col("m").alias("b")).distinct())
        nearest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(nearest, "a").select(b.alias("a"), F.col("m").alias("b"))
                      .filter(a > b).unionByName(nearest.withColumnRenamed("m", "b")).distinct())
        links = store(links, "components")
        state = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(a.alias("node"), b.alias("component"))
        seen = state


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component, component_size): component is the smallest reachable node id."""
    nodes = (edges.select(F.col(src).alias("node"))
                  .unionByName(edges.select(F.col(dst).alias("node"))).distinct())
    labels = (nodes.join(component_roots(edges, src, dst), "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """(node, rank_score) for a weighted directed graph; scores sum to 1.

    r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v) / W(u) + D / N), where
    D is the total score of nodes without outgoing edges. Iterates until the
    L1 change is below ``tolerance``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = (edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v"))
              .agg(F.sum(weight).cast("double").alias("w")))
    out_w = e.groupBy("u").agg(F.sum("w").alias("_W"))
    e = e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("_W")).alias("p"))
    e = e.checkpoint(eager=True)
    nodes = (e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node")))
              .distinct())
    has_out = out_w.select(F.col("u").alias("node"), F.lit(True).alias("_has_out"))
    nodes = nodes.join(has_out, "node", "left") \
                 .select("node", F.coalesce("_has_out", F.lit(False)).alias("has_out")) \
                 .checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank_score"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("r")).checkpoint(eager=True)
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("r")))).first()[0] or 0.0
    kept = []
    for i in itertools.count(1):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (e.join(ranks.select(F.col("node").alias("u"), "r"), "u")
                    .groupBy(F.col("v").alias("node"))
                    .agg(F.sum(F.col("r") * F.col("p")).alias("_c")))
        new = (ranks.select("node", "has_out", F.col("r").alias("_old"))
                    .join(contrib, "node", "left")
                    .select("node", "has_out", "_old",
                            (F.lit(base) + F.lit(damping) * F.coalesce("_c", F.lit(0.0))).alias("r")))
        new = new.checkpoint() if i % CHECKPOINT_EVERY == 0 else new.cache()
        stats = new.agg(F.sum(F.abs(F.col("r") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("r"))).alias("dangling")).first()
        ranks = new.drop("_old")
        dangling = stats["dangling"] or 0.0
        if i % CHECKPOINT_EVERY == 0:
            for old in kept:
                old.unpersist()
            kept = []
        else:
            kept.append(new)
        if stats["delta"] < tolerance:
            return ranks.select("node", F.col("r").alias("rank_score"))
