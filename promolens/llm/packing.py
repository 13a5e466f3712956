"""Packing documents into training sequences of equal length.

Documents longer than a sequence are cut into pieces at word boundaries. Pieces are
dealt evenly to shards, and each shard packs its own, largest first. Open bins are
ordered by their free room. From the smallest bin that a piece fits, the search goes
on to the next until one is compatible: a bin never holds two texts of the same
duplicate cluster, and takes no more from a source that already fills its share.
Clusters and sources are numbered within a shard, and each bin carries them as bitmaps.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.text import WORD

# Characters of text that one shard packs, on average.
SHARD_CHARS = 16_000_000


def best_fit(
    sizes: Sequence[int], sources: Sequence[int], clusters: Sequence[int], capacity: int, source_share: float = 0.5
) -> list[int]:
    """Bin of each piece; pieces are placed in the given order.

    ``sources`` and ``clusters`` are small numbers. A source that holds
    ``source_share`` of a bin's capacity or more gets no further piece into it.
    """
    free: list[tuple[int, int]] = []  # free room and bin, ordered
    held: list[dict[int, int]] = []  # words by source
    full_sources: list[int] = []
    seen_clusters: list[int] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        at = bisect_left(free, (size, 0))
        while at < len(free):
            bin_ = free[at][1]
            if not (seen_clusters[bin_] >> cluster & 1 or full_sources[bin_] >> source & 1):
                room = free.pop(at)[0]
                break
            at += 1
        else:
            bin_, room = len(held), capacity
            held.append({})
            full_sources.append(0)
            seen_clusters.append(0)
        held[bin_][source] = held[bin_].get(source, 0) + size
        seen_clusters[bin_] |= 1 << cluster
        if held[bin_][source] >= source_share * capacity:
            full_sources[bin_] |= 1 << source
        if room > size:
            insort(free, (room - size, bin_))
        placed.append(bin_)
    return placed


def cut(text: str | None, capacity: int) -> list[tuple[str, int]]:
    """Pieces of at most ``capacity`` words with their word counts; together they are ``text``."""
    n_words = len((text or "").encode().split())
    if n_words <= capacity:
        return [(text or "", n_words)]
    starts = [m.start() for i, m in enumerate(re.finditer(WORD, text)) if i % capacity == 0]
    edges = [0, *starts[1:], len(text)]
    return [(text[a:b], min(capacity, n_words - i * capacity)) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def pack(docs: DataFrame, capacity: int = 2048, source_share: float = 0.5, cluster: str | None = None) -> DataFrame:
    """One row per piece of a document, with the ``bin`` (training sequence) it is packed in.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns ``bin``, ``place``
    (order within the bin), ``doc_id``, ``piece`` (from 0), ``n_words``, ``source``
    and ``text``. A duplicate cluster holds the documents with the same value in the
    column ``cluster``, such as the ``component_id`` of near duplicates. Without that
    column, or where it is null, it holds texts with the same words, ignoring the
    case of A-Z. Documents without words have one piece and a null bin. Rows that
    repeat a document are packed each, in different bins. A null source is a
    source of its own.
    """

    @F.pandas_udf("cluster long, pieces array<string>, sizes array<long>")
    def pieces(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            cluster = xxhash.xxh3_64_intdigest(b" ".join((text or "").lower().encode().split())) - 2**63
            parts = cut(text, capacity)
            rows.append((cluster, [p for p, _ in parts], [n for _, n in parts]))
        return pd.DataFrame(rows, columns=["cluster", "pieces", "sizes"])

    def pack_shard(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["n_words", "doc_id", "piece", "cluster"], ascending=[False, True, True, True], ignore_index=True)
        worded = part["n_words"].to_numpy() > 0
        codes = [pd.factorize(part[c][worded], use_na_sentinel=False)[0].tolist() for c in ("source", "cluster")]
        bins = np.array(best_fit(part["n_words"][worded].tolist(), *codes, capacity, source_share), dtype=np.int64)
        part["bin"] = pd.Series(part["shard"][worded].to_numpy() * 2**32 + bins, index=part.index[worded]).astype("Int64")
        part["place"] = part.groupby("bin", dropna=False).cumcount()
        return part[["bin", "place", "doc_id", "piece", "n_words", "source", "text"]]

    chars = docs.agg(F.sum(F.length(docs["text"]))).first()[0] or 0
    given = F.when(docs[cluster].isNotNull(), F.xxhash64(docs[cluster])) if cluster else F.lit(None).cast("long")
    cut_up = docs.select("doc_id", "source", given.alias("given"), pieces(docs["text"]).alias("p"))
    cut_up = cut_up.select("doc_id", "source", F.coalesce("given", "p.cluster").alias("cluster"), F.posexplode(F.arrays_zip("p.pieces", "p.sizes")).alias("piece", "of"))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(chars // SHARD_CHARS + 1)).alias("shard")
    rows = cut_up.select("doc_id", "source", "cluster", "piece", F.col("of.sizes").alias("n_words"), F.col("of.pieces").alias("text"), shard)
    return rows.groupBy("shard").applyInPandas(
        pack_shard, "bin long, place long, doc_id long, piece int, n_words long, source string, text string"
    )
