"""Reading embedding vectors as dense matrices of whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def width_of(vectors: DataFrame) -> int:
    """Components of the longest vector."""
    return vectors.agg(F.max(F.size("embedding"))).first()[0] or 0


def whole_numbers(column: pa.ListArray, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of ``column`` can be used, and floor(``scale`` * x) of their components, one row each.

    A null vector and one with a null or non-finite component cannot be used. A
    vector shorter than ``width`` is filled with zeros. The numbers must fit a long.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy()
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    dense = np.zeros((len(column), width))
    dense[row, place] = column.flatten().to_numpy(zero_copy_only=False)
    usable = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(dense).all(axis=1)
    return usable, np.floor(scale * dense[usable]).astype(np.int64)


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vectors`` without the rows that cannot be used, and with :func:`whole_numbers` of ``embedding`` as ``x`` in its place."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = whole_numbers(batch.column("embedding"), width, scale)
            rest = batch.drop_columns(["embedding"]).filter(pa.array(usable))
            yield rest.append_column("x", as_lists(x))

    kept = T.StructType([f for f in vectors.schema if f.name != "embedding"])
    return vectors.mapInArrow(convert, kept.add("x", T.ArrayType(T.LongType())))


def as_lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as one list each."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def as_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists of ``width`` values as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), width)
