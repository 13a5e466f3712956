"""Mixing sources to target weights.

Each source's documents are laid out in hashed order and cut into blocks of about
equal words. A source's quota is the number of blocks its target weight asks for;
a source asked for more than it has starts over, up to ``cap`` times. A splitting
tree then deals the quotas to output shards: at each node a multivariate
hypergeometric draw divides the blocks of every source between the two halves, as
drawing them without replacement would. A shard walks from the root to its leaf by
itself, with random numbers seeded by the node, so shards need no coordination and
a lost task repeats the same draw. Shards own disjoint ranges of each source's
blocks and are shuffled locally.

Running totals are taken in two levels (blocks of a source, documents of a block).
Block size grows with the square root of the corpus, which keeps both levels small
however large one source is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.text import word_count
from promolens.sources.files import Workspace

# Largest recipe (one row per source) that is broadcast; a longer one is shuffled.
BROADCAST_SOURCES = 100_000


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: float = 2.0
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``cap`` times its source; what
    is over goes to the others by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left = share * sum(sizes.values())
    target: dict[str | None, float] = {}
    open_ = list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > cap * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        for s in full:
            target[s] = cap * sizes[s]
            left -= target[s]
        open_ = [s for s in open_ if s not in target]
    return target


def shard_quota(quotas: np.ndarray, n_shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source that fall to ``shard``."""
    first, count = np.zeros_like(quotas), quotas.copy()
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        take = int(count.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(count, take, method="marginals")
        if shard < middle:
            count, high = left, middle
        else:
            first, count, low = first + left, count - left, middle
    return first, count


def _identity(docs: DataFrame) -> Column:
    """The ``doc_id`` of each document; one without goes by its text and source."""
    return F.coalesce(docs["doc_id"], F.xxhash64(docs["text"], docs["source"]).cast(docs.schema["doc_id"].dataType))


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    cap: float = 2.0,
    shard_words: int = 4_000_000,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix, and in which shards.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words the mix takes, repeats counted)
    and ``shards`` (one entry per copy taken). A null source is a source of its
    own. Documents without words are never drawn. Rows that repeat a ``doc_id``
    are drawn one by one. An empty table gives an empty plan. Reruns agree.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "mixing")
    sized = work.keep(
        docs.select(
            "doc_id",
            "source",
            word_count(docs["text"]).alias("size"),
            F.xxhash64(F.lit(seed), _identity(docs)).alias("place"),
        )
    )
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    total = sum(sizes.values())
    targets = source_targets(sizes, weights, share, cap)
    block = max(1, math.ceil(4 * math.sqrt(total)))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    quotas = np.array([int(targets[s] // block) + 1 for s in order], dtype=np.int64)
    n_shards = max(1, round(sum(targets.values()) / shard_words))

    recipe = spark.createDataFrame(
        [(i, s, sizes[s], float(targets[s]), math.ceil(sizes[s] / block)) for i, s in enumerate(order)],
        "number int, name string, source_size long, target double, n_blocks long",
    )
    if len(order) <= BROADCAST_SOURCES:
        recipe = F.broadcast(recipe)
    # The hashed place, from 0 to 1, picks the block; its order goes on within the block.
    part = (F.col("place") / F.lit(2.0**64) + 0.5) * F.col("n_blocks")
    placed = sized.join(recipe, sized["source"].eqNullSafe(recipe["name"])).withColumn("block", F.floor(part))
    before = (
        placed.groupBy("number", "block")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(Window.partitionBy("number").orderBy("block")) - F.col("words"))
        .drop("words")
    )
    within = Window.partitionBy("number", "block").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    laid = placed.withColumn("start", F.sum("size").over(within) - F.col("size")).join(before, ["number", "block"])
    laid = laid.withColumn("start", F.col("start") + F.col("before"))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_quota(quotas, n_shards, int(shard), seed)
                rows = np.repeat(np.arange(len(quotas)), count)
                step = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
                yield pd.DataFrame({"number": rows, "mix_block": np.repeat(first, count) + step, "shard": shard})

    dealt = work.keep(spark.range(n_shards).mapInPandas(deal, "number int, mix_block long, shard int"))
    for copy in range(math.ceil(cap)):
        start = F.col("start") + copy * F.col("source_size")
        taken = (F.col("size") > 0) & (start + F.col("size") / 2 <= F.col("target"))
        # Documents that are not taken get keys that match nothing, spread so that they don't meet in one task.
        unmatched = -1 - F.pmod(F.col("place"), F.lit(4096))
        laid = laid.withColumn("mix_block", F.when(taken, F.floor(start / block)).otherwise(unmatched))
        laid = laid.join(dealt.withColumnRenamed("shard", f"shard_{copy}"), ["number", "mix_block"], "left")
        laid = laid.drop("mix_block")
    shards = F.array_compact(F.array(*[f"shard_{copy}" for copy in range(math.ceil(cap))]))
    return work.finish(
        laid.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.size(shards) * F.col("size")).alias("taken"),
            shards.alias("shards"),
        )
    )


def mix_sources(docs: DataFrame, seed: int = 17, **recipe) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the plan takes it,
    shard by shard, in random order within a shard.

    Takes the parameters of :func:`mixing_plan`. Rows that repeat a ``doc_id``
    share the plan of the one taken most often; so do rows without a ``doc_id`` that
    have the same text and source.
    """
    plan = mixing_plan(docs.withColumn("doc_id", _identity(docs)), seed=seed, **recipe).filter(F.size("shards") > 0)
    plan = plan.groupBy("doc_id").agg(F.max_by("shards", F.struct(F.size("shards"), "shards")).alias("shards"))
    copies = plan.select(F.col("doc_id").alias("id"), F.posexplode("shards").alias("copy", "shard"))
    rows = docs.select(_identity(docs).alias("row_id"), F.struct(*docs.columns).alias("row"))
    # The same join at every size, so that what it costs on a small table tells what it will on a large one.
    mixed = rows.join(copies.hint("merge"), F.col("row_id") == F.col("id"))
    mixed = mixed.select("row", "shard", F.xxhash64(F.lit(seed), "shard", "id", "copy").alias("order"))
    return mixed.repartition("shard").sortWithinPartitions("shard", "order").select("row.*")
