"""Structured Streaming jobs over the ticket-line and loyalty-movement feeds.

Feeds arrive as files in a folder, in load order. Every job reads them with the
table's declared schema, keeps its progress in a checkpoint folder and can be
stopped and restarted at any point: a restart resumes from the last committed
micro-batch, without losing or doubling rows.

Files may arrive at any time after their load stamp, and re-sent rows (exact
copies, load stamp included) may follow weeks later. Each micro-batch therefore
compares its rows with those already recorded for the same days, and writes into a
folder of its own, which a replay of the batch rewrites. No state is kept in memory between batches.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from promolens.sources.files import exists
from promolens.sources.schemas import SCHEMAS
from promolens.sources.tables import conform


def read_feed(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``folder``, read with the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(folder), table)


def new_rows(batch: DataFrame, recorded: str, batch_id: int, day: str) -> DataFrame:
    """The distinct rows of ``batch`` that no other batch has recorded under ``recorded``.

    Only the days (column ``day``) that the batch touches are read back.
    """
    fresh = batch.distinct()
    if not exists(batch.sparkSession, recorded):
        return fresh
    schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
    earlier = batch.sparkSession.read.schema(schema).parquet(recorded).where(F.col("batch_id") != batch_id)
    earlier = earlier.join(batch.select(day).distinct(), day, "left_semi").select(batch.columns)
    return fresh.join(earlier, [fresh[c].eqNullSafe(earlier[c]) for c in batch.columns], "left_anti")


def _record(rows: DataFrame, path: str, batch_id: int, day: str | None = None) -> None:
    """Write the batch's own folder; a replay of the batch rewrites it. A day with
    many rows is spread over as many writers as its size asks for."""
    writer = (rows.hint("rebalance", day) if day else rows).write.mode("overwrite")
    (writer.partitionBy(day) if day else writer).parquet(f"{path}/batch_id={batch_id}")


@contextmanager
def _held(batch: DataFrame):
    """The batch, computed once and kept by the executors while several outputs are written from it."""
    held = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# Running sales per store and day


SALES_SUMS = ["units", "net_amount", "gross_amount"]


def on_time(late_days: int) -> Column:
    """Lines loaded at most ``late_days`` days (UTC) after their sale day."""
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return F.datediff(loaded, F.col("sale_date")) <= late_days


def run_store_day_sales(
    feed: DataFrame, out: str, checkpoint: str, late_days: int = 30, too_late: bool = False
) -> StreamingQuery:
    """Process every feed file available now and record its sales per store and day.

    Lines loaded more than ``late_days`` after their sale day are ignored; exact
    re-sent lines count once; returns (negative lines) count with their sign. Each
    micro-batch records its new lines, then their sums; ``store_day_totals`` adds up
    the sums of all batches. With ``too_late``, the ignored lines are recorded
    instead, to audit the rule.
    """
    wanted = ~on_time(late_days) if too_late else on_time(late_days)

    def record(batch: DataFrame, batch_id: int) -> None:
        with _held(batch.where(wanted)) as lines:
            _record(new_rows(lines, f"{out}/lines", batch_id, "sale_date"), f"{out}/lines", batch_id, "sale_date")
        written = batch.sparkSession.read.schema(batch.schema).parquet(f"{out}/lines/batch_id={batch_id}")
        sums = written.groupBy("store_id", "sale_date").agg(
            F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in SALES_SUMS]
        )
        _record(sums, f"{out}/sums", batch_id)

    return _run(feed.writeStream.foreachBatch(record), checkpoint)


def store_day_totals(spark: SparkSession, out: str) -> DataFrame:
    """Running lines, units and amounts of each store and day recorded under ``out``."""
    sums = spark.read.parquet(f"{out}/sums").groupBy("store_id", "sale_date")
    totals = [F.sum(c).cast(kind).alias(c) for c, kind in zip(SALES_SUMS, ("decimal(28,3)", "decimal(28,4)", "decimal(28,4)"))]
    return sums.agg(F.sum("lines").alias("lines"), *totals)


# Ingest with quarantine


def _checked(feed: DataFrame, rules: list[tuple[str, DataFrame, str]], required: list[str]) -> DataFrame:
    """The feed with a ``reason`` column: null for accepted rows, else the first failed rule.

    ``rules`` are (column, reference frame, reason): the row's value must be a key
    of the reference frame. ``required`` columns must not be null.
    """
    out = feed
    reasons = []
    for col in required:
        reasons.append(F.when(F.col(col).isNull(), F.lit(f"missing {col}")))
    for col, ref, reason in rules:
        flag = f"_known_{col}"
        out = out.join(ref.select(F.col(col), F.lit(True).alias(flag)).distinct(), col, "left")
        reasons.append(F.when(F.col(flag).isNull(), F.lit(reason)))
    return out.withColumn("reason", F.coalesce(*reasons)).select(*feed.columns, "reason")


def run_ingest(checked: DataFrame, accepted_path: str, quarantine_path: str, checkpoint: str, partition_by: str) -> StreamingQuery:
    """Write accepted rows (exact copies once) partitioned by ``partition_by``, and
    rejected rows with their reason. Both are exactly once across restarts."""
    columns = [c for c in checked.columns if c != "reason"]

    def record(batch: DataFrame, batch_id: int) -> None:
        with _held(batch) as rows:
            accepted = rows.where(F.col("reason").isNull()).select(columns)
            _record(new_rows(accepted, accepted_path, batch_id, partition_by), accepted_path, batch_id, partition_by)
            _record(rows.where(F.col("reason").isNotNull()), quarantine_path, batch_id)

    return _run(checked.writeStream.foreachBatch(record), checkpoint)


def check_ticket_lines(feed: DataFrame, articles: DataFrame, shops: DataFrame) -> DataFrame:
    """Ticket lines are accepted when their article and store are known."""
    return _checked(
        feed,
        [("article_id", articles, "unknown article"), ("store_id", shops, "unknown store")],
        required=[],
    )


def check_loyalty_moves(feed: DataFrame, members: DataFrame, shops: DataFrame) -> DataFrame:
    """Loyalty movements are accepted when the customer is set and known and the store is known."""
    return _checked(
        feed,
        [("customer_id", members, "unknown customer"), ("store_id", shops, "unknown store")],
        required=["customer_id"],
    )


def read_ingested(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Rows an ingest committed to ``path``, with the declared schema and column order."""
    return conform(spark.read.schema(SCHEMAS[table]).parquet(path), table)
