"""Removing lines that many documents share.

Every document lists the hashes of its long lines once. Counting them gives the
repeated lines, whose hashes go into sharded minimal perfect hash indexes
(``line_index``) with compact arrays of fingerprints, counts and keepers. The line
hashes of documents are dealt to the shard that could hold them and probe its
arrays; neither line texts nor documents are joined on lines.

A line that appears in a large share of all documents would crowd one shard. Lines
above one ``HOT_SHARE``-th of all line occurrences can number ``HOT_SHARE`` at
most, so they get an index of their own that travels to every task. So do lines above
``LARGEST_GROUP``, however many lines there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.line_index import LineIndex
from promolens.sources.files import Workspace

HOT_SHARE = 2000
LARGEST_GROUP = 5_000_000
# Line hashes that one shard's task holds, on average.
SHARD_LINES = 500_000
COUNTS = ("n_lines", "n_dropped")


def _key(line: bytes) -> bytes:
    return line.strip().lower()


def _long_lines(text: str | None, min_chars: int) -> dict[bytes, int]:
    """128-bit hashes of the distinct long keys among the lines of ``text``."""
    keys = {_key(line) for line in (text or "").encode().split(b"\n")}
    return {k: xxhash.xxh3_128_intdigest(k) for k in keys if len(k) >= min_chars and len(k.decode()) >= min_chars}


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, dtype=np.uint64).view(np.int64)


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` (before)
    and ``n_dropped``.

    Lines are compared without spaces at their ends and with A-Z in lower case.
    A line of ``min_chars`` characters or more that ``min_docs`` documents hold
    stays only in the largest ``doc_id`` among them. A null or empty text is one
    empty line. Rows that repeat a ``doc_id`` count as documents each and lose
    the same lines. Other columns are carried along, except that ``n_lines`` and
    ``n_dropped`` replace columns of these names.
    """
    work = Workspace(docs.sparkSession, "line_dedup")

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                lines = _long_lines(text, min_chars).values()
                ids += [doc_id] * len(lines)
                found += lines
            yield pd.DataFrame(
                {
                    "doc_id": np.array(ids, dtype=np.int64),
                    "high": _signed([h >> 64 for h in found]),
                    "low": _signed([h & 2**64 - 1 for h in found]),
                }
            )

    # A null id comes before all others.
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(2**63)))
    texts = docs.select(doc_id.alias("doc_id"), "text")
    lines = work.keep(texts.mapInPandas(hashes, "doc_id long, high long, low long"))
    repeated = work.keep(
        lines.groupBy("high", "low")
        .agg(F.count("*").alias("count"), F.max("doc_id").alias("keeper"))
        .filter(F.col("count") >= min_docs)
    )
    n_lines = lines.count()
    hot_count = max(min_docs, min(LARGEST_GROUP, n_lines // HOT_SHARE + 1))
    frequent = repeated.filter(F.col("count") >= hot_count).toPandas().astype(np.int64)
    hot = LineIndex(*(frequent[c].to_numpy() for c in ("high", "low", "count", "keeper")))
    n_shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_lines // SHARD_LINES)
    shard = F.pmod(F.col("low"), F.lit(n_shards)).alias("shard")

    def probe_hot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count, keeper = hot.probe(batch["high"].to_numpy(), batch["low"].to_numpy())
            batch["is_hot"], batch["drop"] = count > 0, (count > 0) & (keeper != batch["doc_id"])
            yield batch[(count == 0) | batch["drop"]]

    def probe_shard(part: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        index = LineIndex(*(shard[c].to_numpy() for c in ("high", "low", "count", "keeper")))
        count, keeper = index.probe(part["high"].to_numpy(), part["low"].to_numpy())
        return part.loc[(count > 0) & (keeper != part["doc_id"].to_numpy()), ["doc_id", "high"]]

    probed = lines.mapInPandas(probe_hot, "doc_id long, high long, low long, is_hot boolean, drop boolean")
    rest = (
        probed.filter(~F.col("is_hot")).select("doc_id", "high", "low", shard).groupBy("shard")
        .cogroup(repeated.filter(F.col("count") < hot_count).select("*", shard).groupBy("shard"))
        .applyInPandas(probe_shard, "doc_id long, high long")
    )
    drops = probed.filter("drop").select("doc_id", "high").unionByName(rest)
    drops = work.finish(drops.groupBy("doc_id").agg(F.collect_set("high").alias("gone")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, gone):
            rows = (text or "").split("\n")
            n_lines = len(rows)
            if drop is not None:
                drop = {int(h) % 2**64 for h in drop}
                lost = {k for k, h in _long_lines(text, min_chars).items() if h >> 64 in drop}
                rows = [row for row in rows if _key(row.encode()) not in lost]
            out.append(("\n".join(rows), n_lines, n_lines - len(rows)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    rows = docs.select(doc_id.alias("row_id"), docs["text"].alias("before"), F.struct(*docs.columns).alias("row"))
    # The same join at every size, so that what it costs on a small table tells what it will on a large one.
    after = rows.join(drops.hint("merge"), F.col("row_id") == F.col("doc_id"), "left").select("row", rewrite("before", "gone").alias("after"))
    carried = [F.col(f"row.`{c}`") if c != "text" else F.col("after.text") for c in docs.columns if c not in COUNTS]
    return after.select(*carried, *[F.col(f"after.{c}") for c in COUNTS])
