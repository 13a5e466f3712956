"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Each part position has a codebook of its own. In every round, tasks assign their
parts (``orchard``) and add them up by entry; Spark sums these few rows, and the means
become the next codebooks. Only codebooks, whose size is fixed, go to and from the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.orchard import Codebook
from promolens.llm.vectors import as_matrix, whole_vectors, width_of
from promolens.sources.files import Workspace


def _sums(rows: DataFrame, books: list[Codebook], width: int) -> np.ndarray:
    """By codebook and entry: sums of the parts nearest to the entry, and last their number."""
    shape = (len(books), len(books[0].entries), width // len(books) + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            parts = np.split(as_matrix(batch.column("x"), width), len(books), axis=1)
            for book, part, sums in zip(books, parts, total):
                np.add.at(sums, book.nearest(part)[0], np.column_stack([part, np.ones(len(part), dtype=np.int64)]))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": place, "value": total.ravel()[place]})

    total = np.zeros(shape, dtype=np.int64)
    for row in rows.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).collect():
        total.flat[row["place"]] = row["value"]
    return total


def train_codebooks(rows: DataFrame, width: int, parts: int, entries: int, rounds: int) -> list[Codebook]:
    """Codebooks for each part position of the vectors ``x`` of ``rows``.

    They start from the vectors with the smallest ``vec_id``. Means are rounded down;
    an entry that is nearest to nothing stays as it is.
    """
    first = rows.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()
    start = np.array([r["x"] for r in first], dtype=np.int64).reshape(len(first), width)
    books = [Codebook(part) for part in np.split(start, parts, axis=1)]
    for _ in range(rounds):
        total = _sums(rows, books, width)
        sums, counts = total[:, :, :-1], total[:, :, -1:]
        means = sums // np.maximum(counts, 1)
        books = [Codebook(np.where(n > 0, mean, book.entries)) for book, mean, n in zip(books, means, counts)]
    return books


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of every vector, and the codebooks (one matrix for each part position, entries as rows).

    ``vectors`` has ``vec_id`` and ``embedding``. Components become the integers
    floor(``scale`` * x), and each vector is cut into ``parts`` equal parts. In the
    table, ``embedding`` gives way to ``codes`` (an entry's number for each part, ties to the
    lower number) and ``error`` (squared distances to these entries, summed); other
    columns are carried along, unless they have these names. Null vectors and those with
    null or non-finite components are left out; a shorter vector counts as filled with zeros.
    With fewer vectors than ``entries``, the codebooks are as small; without any there are
    none. Repeated rows are returned each.
    """
    work = Workspace(vectors.sparkSession, "vector_codes")
    width = -(-max(width_of(vectors), 1) // parts) * parts
    carried = vectors.drop("embedding", "codes", "error").columns
    given = vectors.select("vec_id", "embedding", F.struct(*carried).alias("row"))
    rows = work.keep(whole_vectors(given, width, scale))
    books: list[Codebook] = []
    if not rows.isEmpty():
        trained = rows.select("vec_id", "x").persist()
        books = train_codebooks(trained, width, parts, entries, rounds)
        trained.unpersist()

    @F.pandas_udf("codes array<int>, error long")
    def encode(x: pd.Series) -> pd.DataFrame:
        found = [book.nearest(part) for book, part in zip(books, np.split(np.stack(x), parts, axis=1))]
        codes, errors = (np.stack(of, axis=1) for of in zip(*found))
        return pd.DataFrame({"codes": list(codes.astype(np.int32)), "error": errors.sum(axis=1)})

    coded = work.finish(rows.select("row.*", encode("x").alias("to")).select(*carried, "to.*"))
    return coded, [book.entries for book in books]
