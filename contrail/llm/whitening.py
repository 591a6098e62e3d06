"""Whitening of embeddings on their principal components.

Each partition keeps the eigendecomposition of the scatter of its vectors and updates it one
centred vector at a time: the new eigenvalues are the roots of a secular equation. A block of
vectors is first reduced to as many vectors as there are dimensions (the rows of its
triangular factor), which have the same scatter, so the number of updates does not grow with
the length of the blocks. The spectra of partitions are combined by the same updates, one
scaled eigenvector after the other. A last Rayleigh-Ritz step over all vectors removes what
rounding has added up to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import apply_session_conf
from contrail.sources.stored import store

#: Entries become whole numbers: steps of 1/64, moved by OFFSET.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS, COMBINED_AT_ONCE = 16, 16
#: A share of the whole below which a part counts as zero.
TINY = 1e-15


class Spectrum(NamedTuple):
    """Row count, mean, and eigenvalues (rising) and eigenvectors (columns) of the scatter."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty_spectrum(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """All roots of 1 + sum(weights / (poles - root)) = 0, as distances from every pole.

    ``poles`` rise and ``weights`` are positive, so one root follows each pole. Brackets are
    halved around the nearer pole, which keeps small distances exact. Row i belongs to root i.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    at_middle = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    upper = at_middle < 0
    upper[-1] = False
    from_origin = poles - np.where(upper, np.append(poles[1:], 0), poles)[:, None]
    low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, gaps / 2)
    high[-1] = gaps[-1]
    for _ in range(60):
        middle = (low + high) / 2
        above = (weights / (from_origin - middle[:, None])).sum(axis=1) > -1
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return np.where(upper, low, high)[:, None] - from_origin


def add_product(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and vectors after adding the product of a vector with itself.

    Deflation leaves out directions that the vector does not touch; where eigenvalues are
    equal, their directions are turned so that it touches one of them only.
    """
    parts, vectors = vectors.T @ added, vectors.copy()
    total = values[-1] + parts @ parts
    for i in np.flatnonzero(np.diff(values) <= TINY * total):
        length = np.hypot(parts[i], parts[i + 1])
        if length > 0:
            cos, sin = parts[i + 1] / length, parts[i] / length
            vectors[:, i:i + 2] = vectors[:, i:i + 2] @ np.array([[cos, sin], [-sin, cos]])
            parts[i], parts[i + 1] = 0, length
    moved = np.flatnonzero(parts ** 2 > TINY * TINY * total)
    if not len(moved):
        return values, vectors
    poles = values[moved]
    distances = secular_roots(poles, parts[moved] ** 2)
    # The parts for which these roots are exact: they keep the eigenvectors orthogonal.
    exact = np.sqrt(np.abs(np.prod(distances / (poles[:, None] - poles + np.eye(len(poles))), axis=0)))
    turned = (np.copysign(exact, parts[moved]) / -distances).T
    values = values.copy()
    values[moved] = poles + distances.diagonal()
    vectors[:, moved] = vectors[:, moved] @ (turned / np.linalg.norm(turned, axis=0))
    order = np.argsort(values)
    return values[order], vectors[:, order]


def combine(spectrum: Spectrum, n: int, mean: np.ndarray, rows: np.ndarray) -> Spectrum:
    """Take in n more vectors, given by their mean and by rows with the same scatter."""
    both, gap = spectrum.n + n, mean - spectrum.mean
    values, vectors = spectrum.values, spectrum.vectors
    for row in [*rows, gap * np.sqrt(spectrum.n * n / both)]:
        values, vectors = add_product(values, vectors, row)
    return Spectrum(both, spectrum.mean + gap * (n / both), values, vectors)


def as_matrix(rows: pd.Series, size: int) -> np.ndarray:
    """Whole-number vectors less the offset, so that products of usual entries stay exact."""
    return (np.stack(rows) if len(rows) else np.zeros((0, size), np.int64)) - OFFSET


def partition_spectra(distinct: DataFrame, size: int) -> DataFrame:
    """(part, n, mean, values, vectors): one spectrum for each partition with vectors."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spectrum = empty_spectrum(size)
        for frame in frames:
            if len(frame):
                rows = as_matrix(frame["x"], size).astype(float)
                mean = rows.mean(axis=0)
                spectrum = combine(spectrum, len(rows), mean, np.linalg.qr(rows - mean, mode="r"))
        if spectrum.n:
            yield as_row(TaskContext.get().partitionId(), spectrum)

    return distinct.mapInPandas(read, SPECTRUM_SCHEMA)


SPECTRUM_SCHEMA = "part long, n long, mean array<double>, values array<double>, vectors array<double>"


def as_row(part: int, spectrum: Spectrum) -> pd.DataFrame:
    return pd.DataFrame([{"part": part, **spectrum._asdict(), "vectors": spectrum.vectors.ravel()}])


def combined_spectrum(spectra: DataFrame, size: int) -> Spectrum:
    """All partitions' spectra in one, combined by small groups in parallel."""
    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        total = empty_spectrum(size)
        for row in frame.sort_values("part").itertuples():
            scaled = np.asarray(row.vectors).reshape(size, size) * np.sqrt(np.maximum(row.values, 0))
            total = combine(total, row.n, np.asarray(row.mean), scaled.T)
        return as_row(frame["part"].min() // COMBINED_AT_ONCE, total)

    while True:
        spectra = store(spectra, "whitening")
        last = spectra.agg(F.max("part")).first()[0]
        if last < COMBINED_AT_ONCE:
            row = merge(spectra.toPandas()).iloc[0]
            return Spectrum(row["n"], row["mean"], row["values"], row["vectors"].reshape(size, size))
        spectra = spectra.groupBy(F.floor(F.col("part") / COMBINED_AT_ONCE)).applyInPandas(merge, SPECTRUM_SCHEMA)


def projected_covariance(distinct: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of all vectors on the columns of ``basis``."""
    size, width = basis.shape

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            on_basis = (as_matrix(frame["x"], size) - mean) @ basis
            total += on_basis.T @ on_basis
        yield pd.DataFrame({"cell": np.arange(width * width), "product": total.ravel()})

    cells = distinct.mapInPandas(read, "cell int, product double").groupBy("cell").agg(F.sum("product").alias("product"))
    return cells.toPandas().sort_values("cell")["product"].to_numpy().reshape(width, width) / n


def whole_numbers(vector: Column) -> Column:
    """floor(64 c) + 1000000 of every entry c; null if an entry is null, not finite or too
    large for a long."""
    steps = F.transform(vector, lambda c: c.cast("double") * STEPS)
    usable = F.forall(steps, lambda c: F.coalesce(F.abs(c) < 2.0 ** 62, F.lit(False)))
    return F.when(usable, F.transform(steps, lambda c: F.floor(c) + OFFSET))


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(row, n, deviation, whitened, explained, identity_error) for every usable vector.

    ``whitened`` holds the vector's place on each leading component, in standard deviations;
    ``explained`` the component's share of the variance. Mean and covariance are those of the
    ``n`` distinct vectors, so copies carry no weight. ``deviation`` is the exact sum of
    squares of n * x - S, null if it passes a long. ``identity_error`` is the largest gap
    between the measured covariance of ``whitened`` and the identity. ``row`` is a struct of
    the input columns. Rows whose vector is null or holds an entry that is null, not finite or
    beyond a long are dropped; shorter vectors end in zeros. Components without variance have
    null places. An empty table gives no rows.
    """
    rows = vectors.select(F.struct("*").alias("row"), whole_numbers(F.col("embedding")).alias("x")).filter("x is not null")
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(OFFSET).cast("long"), size - F.size("x"))))
    distinct = store(rows.select("x").distinct(), "whitening")
    n = distinct.count()
    sums = dict(distinct.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(20,0)") - OFFSET)).collect())
    # Python's whole numbers: exact whatever their size.
    sums = [int(sums[k]) for k in range(len(sums))]
    mean = np.array([total / n for total in sums])
    components = min(components, size) if n else 0
    if components:
        start, _ = np.linalg.qr(combined_spectrum(partition_spectra(distinct, size), size).vectors[:, ::-1])
        covariance = projected_covariance(distinct, n, mean, start)
        values, turn = np.linalg.eigh(covariance)
        values, basis = values[::-1][:components], (start @ turn)[:, ::-1][:, :components]
        varied = int(np.count_nonzero(values > TINY * size * max(values[0], 0)))
        basis = basis[:, :varied] / np.sqrt(values[:varied])
        error = float(np.abs(projected_covariance(distinct, n, mean, basis) - np.eye(varied)).max()) if varied else 0.0
        explained = [float(v / np.trace(covariance)) for v in values[:varied]] + [0.0] * (components - varied)
    else:
        basis, varied, error, explained = np.zeros((size, 0)), 0, 0.0, []

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(x: pd.Series) -> pd.DataFrame:
        found = as_matrix(x, size)
        places = np.full((len(found), components), None, object)
        places[:, :varied] = (found - mean) @ basis
        largest = n * int(np.abs(found).max(initial=0)) + max(map(abs, sums), default=0)
        exact = found if largest ** 2 * size < 2 ** 63 else found.astype(object)
        squares = ((n * exact - np.array(sums, exact.dtype)) ** 2).sum(axis=1).tolist()
        return pd.DataFrame({"deviation": pd.array([s if s < 2 ** 63 else None for s in squares], "Int64"),
                             "whitened": list(places)})

    return rows.withColumn("p", place("x")).select(
        "row", F.lit(n).cast("long").alias("n"), "p.deviation", "p.whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the leading principal components, one row for each of them."""
    apply_session_conf(spark)
    whitened = whiten_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    places = whitened.select("row.vec_id", "n", "deviation", "identity_error", "explained",
                             F.posexplode("whitened").alias("place", "whitened"))
    return places.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                         F.get("explained", "place").alias("explained"), "identity_error")
