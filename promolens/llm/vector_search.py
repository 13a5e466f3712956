"""Exact top-k by inner product with MaxScore.

The dimensions of a query are its terms. Within a shard of candidates, a term's
score has an upper and a lower bound, from the largest and smallest component in
the shard. Terms are taken by the width of these bounds. Once the scores of k
candidates are known, terms are essential as long as the others together cannot lift
a candidate into the top k by themselves. Essential terms are scored for all
candidates of the shard; the others are probed in small steps, and only for
candidates that can still reach the k-th best score. Shards are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidates in a shard and queries in a block, on average.
SHARD_ROWS = 8192
BLOCK_ROWS = 4096
STEP = 8


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Components by row, shorter vectors filled with zeros."""
    out = np.zeros((width, len(vectors)), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


def top_k(query: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray, k: int):
    """Positions and scores of all candidates (columns of ``rows``) that may be among the k best.

    ``low`` and ``high`` bound each dimension's components; ``allowed`` lists the
    candidates. Ties with the k-th best are all returned.
    """
    least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    terms = np.argsort(least - most, kind="stable")
    rest = np.r_[np.cumsum(most[terms][::-1])[::-1], 0]  # the most that terms from here on can add
    seeds = allowed
    if len(allowed) > 4 * k:
        lead = (query[terms[:STEP]] @ rows[terms[:STEP]])[allowed]
        seeds = allowed[np.argpartition(lead, len(lead) - 4 * k)[-4 * k :]]
    known = np.sort(query @ rows[:, seeds])
    floor = known[-min(k, len(known))]
    spread = np.r_[np.cumsum((most - least)[terms][::-1])[::-1], 0]
    essential = max(STEP, int(np.argmax(least.sum() + spread < floor))) if len(allowed) > k else len(terms)
    score = (query[terms[:essential]] @ rows[terms[:essential]])[allowed]
    for first in range(min(essential, len(terms)), len(terms), STEP):
        alive = score + rest[first] >= floor
        allowed, score = allowed[alive], score[alive]
        more = terms[first : first + STEP]
        score = score + query[more] @ rows[np.ix_(more, allowed)]
    return allowed, score


def _valid(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``. Components become the integers
    floor(``scale`` * x). Rows for which ``is_query`` holds are the queries; all
    rows but a query's own ``vec_id`` are its candidates. Ties go to the smaller
    ``vec_id``. Null vectors and those with null or non-finite components take no
    part; a shorter vector counts as filled with zeros. Scores must fit a long.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    whole = F.transform(vectors["embedding"], lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.filter(_valid(vectors["embedding"])).select("vec_id", whole.alias("v"), is_query.alias("q"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("q")).first()
    n_shards, n_blocks = n_rows // SHARD_ROWS + 1, n_queries // BLOCK_ROWS + 1
    dealt = F.xxhash64("vec_id")
    shard = F.pmod(dealt, F.lit(n_shards)).alias("shard")
    block = F.pmod(dealt, F.lit(n_blocks)).alias("block")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block")
    to_all = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))).alias("shard")
    candidates = rows.select("vec_id", "v", shard, everywhere)
    queries = rows.filter("q").select("vec_id", "v", block, to_all)

    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            width = max(1, held["v"].map(len).max(), asked["v"].map(len).max())
            table, asks, ids = _matrix(held["v"], width), _matrix(asked["v"], width), held["vec_id"].to_numpy()
            if np.abs(table).max().astype(float) * np.abs(asks).max() * width < 2**53:  # floats stay exact and are faster
                table, asks = table.astype(np.float64), asks.astype(np.float64)
            low, high = table.min(axis=1), table.max(axis=1)
            for query_id, query in zip(asked["vec_id"], asks.T):
                others = np.flatnonzero(ids != query_id)
                if len(others):
                    at, scores = top_k(query, table, low, high, others, k)
                    best = np.lexsort((ids[at], -scores))[:k]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": scores[best].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    keys = ["shard", "block"]
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
