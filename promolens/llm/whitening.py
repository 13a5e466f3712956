"""Whitening of embeddings: uncorrelated components of equal variance.

The components are the leading eigenvectors of the covariance of all distinct
vectors, so that copies do not pull them. The covariance matrix itself is never
built: the eigenvectors come from products with it (``eigen``), and each product is
one pass over the centred vectors, whose partial sums Spark adds up. The vectors are
held in dense blocks for these passes, cached, with a written table behind them in
case an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.eigen import leading_eigenpairs
from promolens.llm.vectors import as_matrix, whole_vectors, width_of
from promolens.sources.files import Workspace

LONGEST = 2**63 - 1


def _blocks(distinct: DataFrame) -> DataFrame:
    """The vectors ``x`` of ``distinct`` in blocks, each the bytes of a matrix of longs."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = batch.column("x").flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({"block": [numbers.tobytes()]})

    return distinct.mapInArrow(collect, "block binary")


def _total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all blocks. Only one result of its size comes back to the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column("block"):
                total = total + part(np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(-1, width))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    sums = blocks.mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("place").collect()])


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over the dimensions of (n * x - sums) ** 2 for each row, exactly; None beyond a long."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    exact = x.shape[1] * largest**2 <= LONGEST
    x, sums = (x, sums) if exact else (x.astype(object), sums.astype(object))
    squares = ((n * x - sums) ** 2).sum(axis=1)
    return [d if d <= LONGEST else None for d in squares.tolist()]


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Whitened coordinates of every vector, one row for each component.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors become whole numbers x =
    floor(``scale`` * component). Null vectors and those with null or non-finite
    components take no part; a shorter vector counts as filled with zeros. The
    covariance is taken over the n distinct x. Rows with equal vectors, or with
    equal ``vec_id``, are returned each.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``, ``deviation``
    (squared length of n * x less the sum of all x; null if it exceeds a long), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``, the
    largest difference between the covariance of ``whitened`` and the identity. A
    component without variance cannot be scaled and is left out, so vectors that are
    all alike give no rows.
    """
    work = Workspace(vectors.sparkSession, "whitening")
    width = max(width_of(vectors), 1)
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    given = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), "embedding")
    rows = work.keep(whole_vectors(given, width, scale))
    blocks = work.keep(_blocks(rows.select("x").distinct())).persist()

    counted = _total(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(counted):
        blocks.unpersist()
        return vectors.sparkSession.createDataFrame([], f"vec_id long, {schema}")
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / n

    variances = _total(blocks, width, lambda x: ((x - mean) ** 2).sum(axis=0), "double") / n
    trace = variances.sum()

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)

        return _total(blocks, width, part, "double").reshape(columns.shape) / n

    # What rounding alone leaves in a product of centred vectors.
    rounding = np.finfo(float).eps * (trace + np.abs(mean).max() * np.sqrt(trace))
    values, axes = leading_eigenpairs(product, width, components, rounding)
    real = values > width * rounding
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scaled
        return y.T @ y

    identity = np.eye(len(values))
    covariance = _total(blocks, width, spread, "double").reshape(identity.shape) / n if len(values) else identity
    error = float(np.abs(covariance - identity).max(initial=0))
    blocks.unpersist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x"), width)
            each = np.repeat(np.arange(len(x)), len(values))
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n),
                "deviation": pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(each)),
                "whitened": ((x - mean) @ scaled).ravel(),
                "explained": np.tile(values / trace, len(x)),
                "identity_error": np.full(len(each), error),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return work.finish(rows.mapInArrow(project, f"vec_id long, {schema}"))
