"""Quality rules: text statistics and robust multivariate outliers.

Every document gets exact counts. Fixed rules reject very short and very repetitive texts.
The others are compared with documents of the same language and source: a minimum
covariance determinant estimate describes the bulk of each group, and documents whose
Mahalanobis distance from it is too large are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import apply_session_conf
from contrail.sources.stored import store

SPACE, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
WINDOW_WORDS = 8
COUNTS = ["n_lines", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DIMENSIONS = 5
#: Share of a group's rows that its estimate rests on, and the factor by which the
#: covariance of that central share of a five-dimensional normal sample falls short.
BULK, BULK_FACTOR = 0.75, 1.41
#: Standard deviations expected before any row is seen, and the number of rows that this
#: prior weighs as much as. A group's rows never weigh more than FULL_ROWS against it: most
#: texts repeat nothing, so one repeated line would otherwise be unusual in a large group.
PRIOR_DEVIATIONS, PRIOR_ROWS, FULL_ROWS = (1.0, 0.15, 0.7, 0.7, 0.7), 30, 100
MAX_DISTANCE = 11.0


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more in the text.

    Words are numbered, then pairs, fours and eights of them, so equal numbers mean equal
    windows.
    """
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    for step in (1, 2, 4):
        if len(codes) <= step:
            return 0
        codes = codes[:-step] * (int(codes.max()) + 1) + codes[step:]
        distinct, codes = np.unique(codes, return_inverse=True)
        if len(distinct) == len(codes):
            return 0
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW_WORDS, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in COUNTS; words are separated by ASCII white space only."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.translate(None, SPACE)]
    return (len(lines), len(words), len(text) - (len(data) - len(data.translate(None, SPACE))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def document_counts(documents: DataFrame) -> DataFrame:
    """(doc_id, lang, source) and the exact counts of each whole text (null: no words)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(text or "") for text in batch["text"].to_pylist()],
                              np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], batch["source"], *map(pa.array, counts.T)],
                ["doc_id", "lang", "source", *COUNTS])

    rows = documents.select("doc_id", "lang", "source", "text")
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:3]]
                       + [f"{name} long" for name in COUNTS])
    return rows.mapInArrow(count, schema)


def transformed() -> list[Column]:
    """Text length, word length and the shares of symbols and repetition, near normal."""
    def share(part: str, whole: str) -> Column:
        return F.log((F.col(part) + 1) / (F.col(whole) + 20))

    return [F.log1p("n_words"), F.log((F.col("word_chars") + 5) / (F.col("n_words") + 1)),
            share("n_symbols", "n_words"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")]


def squared_distance() -> Column:
    """Mahalanobis distance of ``x`` from ``center``; ``whiten`` is a flat square matrix."""
    gaps = [F.col("x")[k] - F.col("center")[k] for k in range(DIMENSIONS)]
    total = F.lit(0.0)
    for i in range(DIMENSIONS):
        part = sum((F.col("whiten")[i * DIMENSIONS + k] * gap for k, gap in enumerate(gaps)), F.lit(0.0))
        total = total + part * part
    return total


def estimate_from_moments(moments: DataFrame) -> DataFrame:
    """(kind, center, whiten, spread) from each group's count, sums and sums of products."""
    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prior = np.diag(np.square(PRIOR_DEVIATIONS))
        for frame in frames:
            if frame.empty:
                continue
            n = frame["n"].to_numpy()[:, None, None]
            center = np.stack(frame["sums"]) / n[:, 0]
            products = np.stack(frame["products"]).reshape(-1, DIMENSIONS, DIMENSIONS)
            scatter = BULK_FACTOR * (products - n * center[:, :, None] * center[:, None, :])
            weight = np.minimum(n, FULL_ROWS)
            covariance = (scatter / n * weight + PRIOR_ROWS * prior) / (weight + PRIOR_ROWS)
            whiten = np.linalg.inv(np.linalg.cholesky(covariance))
            yield pd.DataFrame({"kind": frame["kind"], "center": list(center),
                                "whiten": list(whiten.reshape(len(frame), -1)),
                                "spread": np.linalg.slogdet(covariance)[1]})

    return moments.mapInPandas(solve, "kind long, center array<double>, whiten array<double>, spread double")


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates of (kind, x) rows, one row per kind.

    Starts from medians and quartile ranges. Each concentration step keeps the rows of each
    group nearest to its estimate and computes the estimate anew, until no group's
    determinant falls any more. All rows take part in every step; quartiles and the bulk's
    edge are approximate quantiles, which Spark merges from partial sketches.
    """
    quartiles = vectors.groupBy("kind").agg(F.array(*[
        F.percentile_approx(F.col("x")[k], [0.25, 0.5, 0.75], 1000) for k in range(DIMENSIONS)]).alias("q"))
    deviations = [(F.col("q")[k][2] - F.col("q")[k][0]) / 1.349 + PRIOR_DEVIATIONS[k] for k in range(DIMENSIONS)]
    estimates = store(quartiles.select(
        "kind", F.transform("q", lambda q: q[1]).alias("center"),
        F.array(*[1 / deviations[i] if i == k else F.lit(0.0)
                  for i in range(DIMENSIONS) for k in range(DIMENSIONS)]).alias("whiten"),
        F.lit(float("inf")).alias("spread")), "outliers")
    while True:
        distances = vectors.join(estimates, "kind").select("kind", "x", squared_distance().alias("d"))
        edges = distances.groupBy("kind").agg(F.percentile_approx("d", BULK, 1000).alias("edge"))
        x = [F.col("x")[k] for k in range(DIMENSIONS)]
        moments = distances.join(edges, "kind").filter("d <= edge").groupBy("kind").agg(
            F.count("d").alias("n"), F.array(*map(F.sum, x)).alias("sums"),
            F.array(*[F.sum(a * b) for a in x for b in x]).alias("products"))
        tighter = store(estimate_from_moments(moments), "outliers")
        fall = tighter.join(estimates.select("kind", F.col("spread").alias("before")), "kind") \
                      .agg(F.max(F.col("before") - F.col("spread"))).first()[0]
        if fall is None or fall < 0.05:
            return estimates if fall is not None and fall < 0 else tighter
        estimates = tighter


def judge_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, lang, source, counts, base_failed, distance, kept) for every document.

    Nulls in language or source form groups of their own. A group of few rows leans on a
    wide prior, so it rejects only extreme texts; from some hundred rows on, the size of a
    group changes no verdict. Rows that repeat are judged alike.
    """
    counts = store(document_counts(documents), "outliers")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = counts.withColumn("base_failed", failed).withColumn("x", F.array(*transformed())).withColumn(
        "kind", F.xxhash64("lang", F.isnull("lang"), "source", F.isnull("source")))
    estimates = robust_estimates(rows.select("kind", "x"))
    return rows.join(estimates, "kind").select(
        "doc_id", "lang", "source", *COUNTS, "base_failed", F.sqrt(squared_distance()).alias("distance"),
        (~failed & (squared_distance() <= MAX_DISTANCE ** 2)).alias("kept"))


def check_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, fixed-rule failures and the verdict on every document."""
    apply_session_conf(spark)
    judged = judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "distance")
