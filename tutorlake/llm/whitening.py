"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The covariance matrix is never built. A pass over the vectors multiplies it with a
thin matrix, as centred XᵀXQ summed over all tasks. Chebyshev polynomials of such
passes damp the part of the spectrum that is not wanted; QR and Rayleigh-Ritz then turn
the block into eigenvectors, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.tables import keep, read

#: Steps per unit of a component, and what is added so that steps are positive.
STEPS, OFFSET = 64, 1_000_000
#: Steps beyond which a component counts as this many, so that sums fit.
FURTHEST = 1 << 40
#: Passes of one polynomial. Each multiplies the lead of wanted directions, and rounding limits that lead.
DEGREE = 8
#: Passes that find where the spectrum begins.
PROBES = 12
#: Residual, in terms of the largest eigenvalue, at which an eigenvector is certified.
RESIDUAL = 1e-13
#: Rounding may stop residuals from shrinking further; this is the most that is accepted then.
ROUNDING = 1e-10
#: Components with less of the largest eigenvalue than this have no variance to scale.
NO_VARIANCE = 1e-12
SEED = 11
_CHUNK = 1 << 21

Product = Callable[[np.ndarray], np.ndarray]


def _chunks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The vectors in column `x`, as matrices of bounded size."""
    rows = max(1, _CHUNK // width)
    for batch in batches:
        x = batch.column(batch.schema.get_field_index("x")).flatten().to_numpy().reshape(-1, width)
        for start in range(0, len(x), rows):
            yield x[start : start + rows]


def _summed(fit: DataFrame, width: int, make: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of the numbers that `make` gives for a matrix of them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [make(x) for x in _chunks(batches, width)]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = fit.select("x").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(cells.collect())])


def _start_of_spectrum(product: Product, width: int) -> float:
    """About the smallest eigenvalue, by Lanczos steps."""
    q = np.random.default_rng(SEED).normal(size=(width, 1))
    basis = q / np.linalg.norm(q)
    for _ in range(min(PROBES, width)):
        y = product(basis[:, -1:])
        images = y if basis.shape[1] == 1 else np.hstack([images, y])
        rest = y - basis @ (basis.T @ y)
        rest -= basis @ (basis.T @ rest)
        size = float(np.linalg.norm(rest))
        values, vectors = np.linalg.eigh(basis.T @ images)
        low = values[0] - size * abs(vectors[-1, 0])
        if size <= NO_VARIANCE * values[-1]:
            break
        basis = np.hstack([basis, rest / size])
    return max(0.0, float(low))


def _damp(product: Product, q: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times `q`: small between `low` and `high`, 1 near `top`."""
    centre, half = (high + low) / 2, (high - low) / 2
    first = scale = half / (top - centre)
    before, now = q, (product(q) - centre * q) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * (following / half) * (product(now) - centre * now) - scale * following * before
        scale = following
    return now


def leading_eigenvectors(product: Product, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors as columns, of a symmetric matrix without negative ones.

    `product` multiplies the matrix with a thin one; all else here is of the size of its result.
    """
    block = min(width, count + count // 2 + 1)
    q = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, block)))[0]
    low, before = None, np.inf
    while True:
        y = product(q)
        projected = q.T @ y
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, y = q @ turn, y @ turn
        top = values[0]
        worst = float(np.linalg.norm(y - q * values, axis=0)[:count].max())
        if worst <= RESIDUAL * top or block == width or (worst <= ROUNDING * top and worst > before / 2):
            return values[:count], q[:, :count]
        before = worst
        low = _start_of_spectrum(product, width) if low is None else low
        wanted = values[min(count, block) - 1]
        high = max(min(values[-1], wanted - 0.02 * (wanted - low)), low + NO_VARIANCE * top)
        q = np.linalg.qr(_damp(product, q, low, high, top))[0]


def whiten_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for `vectors` (vec_id, embedding).

    Vectors are taken in whole steps of 1/64. Each usable row gives one row per component:
    its place along that component in standard deviations, and the share of all variance
    that the component explains. `deviation` is n² times its squared distance from the mean,
    or null where a long cannot hold it. `identity_error` says how far the covariance of the
    result is from the identity.

    A vector that is null, or holds a null or non-finite component, is left out, and so are
    vectors whose length isn't the most common one (of equally common ones the longest).
    Components without variance are left out too; without usable vectors, or if all are
    alike, the result is empty. Repeated rows each count. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda c: F.greatest(F.least(F.floor(c.cast("double") * STEPS), F.lit(FURTHEST)), F.lit(-FURTHEST)) + OFFSET)
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    fit = keep(vectors.where("size(embedding) > 0").where(usable).select("vec_id", whole.alias("x")), "whole-vectors")
    lengths = fit.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("width")).first()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    kind = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if usual is None:
        return vectors.sparkSession.createDataFrame([], kind)
    width, n = usual
    fit = fit.where(F.size("x") == width)
    sums = _summed(fit, width, lambda x: x.sum(axis=0), "long").astype(np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return (c.T @ (c @ q)).ravel()
        return _summed(fit, width, part).reshape(q.shape) / n

    values, directions = leading_eigenvectors(product, width, min(components, width))
    some = values > NO_VARIANCE * max(values[0], 0)
    if not some.any():
        return vectors.sparkSession.createDataFrame([], kind)
    values, scaled = values[some], directions[:, some] / np.sqrt(values[some])

    def squares(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        w = c @ scaled
        return np.append((w.T @ w).ravel(), (c * c).sum())

    *covariance, trace = _summed(fit, width, squares) / n
    error = float(np.abs(np.reshape(covariance, (len(values), -1)) - np.eye(len(values))).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations, places = [], []
            for x in _chunks([batch], width):
                d = x * n - sums
                fits = (d.astype(float) ** 2).sum(axis=1) < 9e18
                deviations.append(pa.array(np.where(fits, (d * d).sum(axis=1), 0), mask=~fits))
                places.append(((d / n) @ scaled).ravel())
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.concat_arrays(deviations), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(places)))],
                ["vec_id", "deviation", "places"])

    rows = fit.mapInArrow(project, f"vec_id {id_type}, deviation long, places array<double>")
    shares = F.array(*[F.lit(float(v / trace)) for v in values])
    return rows.select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The table `embeddings`, whitened to 32 components."""
    return whiten_vectors(read(spark, folder, "embeddings"))
