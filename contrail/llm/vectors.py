"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are projected on the leading principal directions of a sample and sorted by
their cells in a grid as wide as the largest distance of a link. The sorted sequence is cut
into blocks, which carry the box of their projections. Starting with the whole sequence,
pairs of intervals are split again and again; pairs whose boxes are further apart than a
link can reach are skipped, and the blocks that remain are multiplied: first as short codes,
then, where these allow a link, in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.graph import component_roots
from contrail.session import apply_session_conf
from contrail.sources.stored import store

DIRECTIONS = 6
BLOCK_ROWS, FAN_OUT = 1024, 8
#: The sorted sequence has this many spans, or more where the vectors of a span would take more bytes.
SPANS, SPAN_BYTES = 12, 2**24
KEY = ["key_a", "key_b"]


def unit_rows(vectors) -> np.ndarray:
    """Vectors scaled to length one, in double precision; shorter ones end in zeros."""
    size = max(map(len, vectors), default=0)
    if all(len(v) == size for v in vectors):
        rows = np.array([np.asarray(v, float) for v in vectors]).reshape(len(vectors), size)
    else:
        rows = np.array([np.pad(np.asarray(v, float), (0, size - len(v))) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_directions(distinct: DataFrame, sample: int) -> np.ndarray:
    """Leading directions of up to ``sample`` vectors, chosen by their hash."""
    chosen = distinct.orderBy(*KEY).limit(sample).select("embedding").toPandas()["embedding"]
    if chosen.empty:
        return np.zeros((0, DIRECTIONS))
    rows = unit_rows(chosen)
    _, directions = np.linalg.eigh(np.cov(rows, rowvar=False).reshape(rows.shape[1], -1) if len(rows) > 1
                                   else np.eye(rows.shape[1]))
    return directions[:, ::-1][:, :DIRECTIONS]


def code_type(size: int) -> np.dtype:
    """A unit vector in steps of its own, and how far this lies from the vector."""
    return np.dtype([("step", "<f4"), ("gap", "<f4"), ("at", "i1", size)])


def encode(rows: np.ndarray, size: int) -> np.ndarray:
    """Short codes of unit vectors."""
    codes = np.zeros(len(rows), code_type(size))
    codes["step"] = np.abs(rows).max(axis=1) / 127
    codes["at"][:, :rows.shape[1]] = np.rint(rows / codes["step"][:, None].astype(float))
    codes["gap"] = np.sqrt(((codes["at"][:, :rows.shape[1]] * codes["step"][:, None].astype(float) - rows) ** 2).sum(axis=1))
    return codes


def grid_blocks(distinct: DataFrame, directions: np.ndarray, reach: float, size: int) -> DataFrame:
    """Blocks of neighbours in grid order: their rows, codes and the box of their projections."""
    @F.pandas_udf("at array<double>, code binary")
    def project(vectors: pd.Series) -> pd.DataFrame:
        rows = unit_rows(vectors)
        shared = min(rows.shape[1], len(directions))
        return pd.DataFrame({"at": list(rows[:, :shared] @ directions[:shared]),
                             "code": [code.tobytes() for code in encode(rows, size)]})

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin in range(0, len(frame), BLOCK_ROWS):
                rows = frame.iloc[begin:begin + BLOCK_ROWS]
                at = np.stack(rows["at"])
                yield pd.DataFrame([{"low": at.min(axis=0), "high": at.max(axis=0), "rows": rows["row"].to_numpy(),
                                     "codes": b"".join(rows["code"])}])

    placed = distinct.select("row", project("embedding").alias("found")).select("row", "found.*")
    order = [*[F.floor(F.col("at")[k] / reach) for k in range(directions.shape[1])], F.col("row")]
    blocks = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        cut, "low array<double>, high array<double>, rows array<long>, codes binary")
    return store(blocks.withColumn("block", F.monotonically_increasing_id()), "vectors")


def number_blocks(blocks: DataFrame) -> DataFrame:
    """(block, place, low, high): places count the blocks in grid order."""
    part = F.shiftright("block", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("block")) - 1
    return store(blocks.select("block", "low", "high", part.alias("part")).withColumn("place", place)
                       .join(starts, "part").select("block", (F.col("start") + F.col("place")).alias("place"),
                                                    "low", "high"), "vectors")


def near_spans(boxes: DataFrame, total: int, span: int, reach: float) -> DataFrame:
    """(a, b) pairs of spans of ``span`` blocks, a <= b, whose boxes are near enough for a link.

    An interval of one level holds FAN_OUT neighbouring intervals of the level below.
    """
    width = span
    while width < total:
        width *= FAN_OUT
    pairs = boxes.limit(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    near = sum((F.pow(F.greatest(F.lit(0.0), F.col(f"al{k}") - F.col(f"bh{k}"), F.col(f"bl{k}") - F.col(f"ah{k}")), 2.0)
                for k in range(DIRECTIONS)), F.lit(0.0)) <= reach * reach * (1 + 1e-9)
    while width > span:
        width //= FAN_OUT
        level = boxes.groupBy(F.floor(F.col("place") / width).alias("node")).agg(
            *[F.min(F.get("low", F.lit(k))).alias(f"l{k}") for k in range(DIRECTIONS)],
            *[F.max(F.get("high", F.lit(k))).alias(f"h{k}") for k in range(DIRECTIONS)])
        sides = [level.select(F.floor(F.col("node") / FAN_OUT).alias(s), F.col("node").alias(f"node_{s}"),
                              *[F.col(f"{edge}{k}").alias(f"{s}{edge}{k}") for edge in "lh" for k in range(DIRECTIONS)])
                 for s in "ab"]
        pairs = pairs.join(sides[0], "a").join(sides[1], "b").filter(near & (F.col("node_a") <= F.col("node_b"))) \
                     .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    return pairs


def find_candidates(cell: pd.DataFrame, cosine: float, reach: float, size: int) -> pd.DataFrame:
    """(a, b, row, first) of the vectors whose codes allow a link between two spans.

    Codes decide nothing but what to leave out: the limit is lowered by their distance from
    the vectors, so no link is lost.
    """
    a, b = cell["a"].iloc[0], cell["b"].iloc[0]
    spans, places = cell["span"].to_numpy(), cell["place"].to_numpy()
    low, high = np.stack(cell["low"]), np.stack(cell["high"])
    codes = [np.frombuffer(c, code_type(size)) for c in cell["codes"]]
    vectors = [c["at"] * c["step"][:, None] for c in codes]
    gaps = np.array([c["gap"].max() for c in codes], float)
    met = [np.zeros(len(c), bool) for c in codes]
    for p in np.flatnonzero(spans == a):
        apart = np.maximum(0, np.maximum(low[p] - high, low - high[p]))
        near = (spans == b) & ((apart * apart).sum(axis=1) <= reach * reach * (1 + 1e-9))
        for k in np.flatnonzero(near & (places >= places[p]) if a == b else near):
            likeness = vectors[p] @ vectors[k].T
            if p == k:
                np.fill_diagonal(likeness, -2)
            least = cosine - gaps[p] - (1 + gaps[p]) * gaps[k] - 1e-5 - 1e-6 * size
            if likeness.max() >= least:
                likely = likeness >= least
                met[p] |= likely.any(axis=1)
                met[k] |= likely.any(axis=0)
    rows = [np.asarray(r)[m] for r, m in zip(cell["rows"], met)]
    return pd.DataFrame({"a": a, "b": b, "row": np.concatenate(rows).astype(np.int64),
                         "first": np.repeat(spans == a, [len(r) for r in rows])})


def link_candidates(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """(vec_id, links, root) of the vectors that have links between two spans.

    Where a root turns out to belong to another one, it has a row of its own without links.
    """
    same = cell["a"].iloc[0] == cell["b"].iloc[0]
    vectors, ids, copies = unit_rows(cell["embedding"]), cell["vec_id"].to_numpy(), cell["copies"].to_numpy()
    first = np.flatnonzero(cell["first"])
    second = first if same else np.flatnonzero(~cell["first"])
    links, root, merged = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    for p in range(0, len(first), BLOCK_ROWS):
        for q in range(p if same else 0, len(second), BLOCK_ROWS):
            i, k = first[p:p + BLOCK_ROWS], second[q:q + BLOCK_ROWS]
            near = vectors[i] @ vectors[k].T >= cosine
            if same and p == q:
                near = np.triu(near, 1)
            rows, columns = near.any(axis=1), near.any(axis=0)
            i, k, near = i[rows], k[columns], near[rows][:, columns]
            if not len(i):
                continue
            links[i] += near @ copies[k]
            links[k] += copies[i] @ near
            both = np.concatenate([i, k])
            old, before = root[both], None
            while before is None or (root[both] != before).any():
                before = root[both]
                root[i] = np.minimum(root[i], np.where(near, root[k], len(ids)).min(axis=1))
                root[k] = np.minimum(root[k], np.where(near, root[i][:, None], len(ids)).min(axis=0))
            moved = (old != root[both]) & (old != both)
            merged.append(np.unique(np.stack([old[moved], root[both][moved]]), axis=1))
    met = np.flatnonzero(links)
    old, new = np.concatenate([np.stack([met, root[met]]), *merged], axis=1)
    return pd.DataFrame({"vec_id": ids[old], "links": np.append(links[met], np.zeros(len(old) - len(met), np.int64)),
                         "root": ids[new]})


def linked_vectors(distinct: DataFrame, cosine: float, sample: int) -> DataFrame:
    """(vec_id, links, root): links of distinct vectors, to be summed, and edges that connect them.

    Every pair of near spans is one group. So a vector is moved once for each span, not once
    for each block, and as a short code; whole vectors follow only where codes allow a link.
    """
    reach = math.sqrt(2 - 2 * cosine)
    size = distinct.agg(F.max(F.size("embedding"))).first()[0] or 0
    blocks = grid_blocks(distinct, principal_directions(distinct, sample), reach, size)
    boxes = number_blocks(blocks)
    total = boxes.count()
    span = max(1, min(-(-total // SPANS), SPAN_BYTES // (4 * BLOCK_ROWS * max(size, 1))))
    pairs = near_spans(boxes, total, span, reach)
    placed = blocks.join(boxes.select("block", "place", F.floor(F.col("place") / span).alias("span")), "block").drop("block")
    cells = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("span"))
    candidates = store(cells.join(placed, "span").groupBy("a", "b").applyInPandas(
        lambda cell: find_candidates(cell, cosine, reach, size), "a long, b long, row long, first boolean"), "vectors")
    return store(candidates.join(distinct.select("row", "vec_id", "copies", "embedding"), "row").groupBy("a", "b").applyInPandas(
        lambda cell: link_candidates(cell, cosine), "vec_id long, links long, root long"), "vectors")


def similar_vectors(embeddings: DataFrame, cosine: float = 0.9, sample: int = 4000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Two vectors are linked if their cosine is at least ``cosine``. Vectors that are null,
    empty or zero, or hold null or non-finite numbers, are linked with nothing. Equal
    vectors are compared once and counted as often as they occur. ``sample`` bounds the
    vectors that the principal directions are taken from; all vectors are joined.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", "embedding", usable.alias("usable"), F.xxhash64("embedding").alias("key_a"),
                             F.xxhash64(F.lit(1), "embedding").alias("key_b"))
    distinct = store(rows.filter("usable and vec_id is not null").groupBy(*KEY).agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("row", F.monotonically_increasing_id()), "vectors")
    found = linked_vectors(distinct, cosine, sample)
    roots = component_roots(found, "vec_id", "root").withColumnRenamed("node", "first_id")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = distinct.select(*KEY, F.col("vec_id").alias("first_id"), "copies") \
                     .join(links, "first_id", "left").join(roots, "first_id", "left")
    alone = rows.select("vec_id", *[F.when(F.col("usable") & F.col("vec_id").isNotNull(), F.col(k)).alias(k) for k in KEY])
    component = F.coalesce("component", "first_id", "vec_id")
    return alone.join(groups, KEY, "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def group_similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all vectors with a cosine of 0.9 or more, and group them."""
    apply_session_conf(spark)
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
