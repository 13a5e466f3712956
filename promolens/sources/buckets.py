"""Ticket lines and loyalty movements stored in buckets by ticket.

Every purchase report ties sale lines to customers through the ticket. Read from plain files,
all lines are shuffled for that join each time. Stored in buckets, they are shuffled once,
when they are written, and each task then joins a bucket of lines with the same bucket of movements.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from promolens.sources.tables import Tables

BY_TICKET = ("ticket_lines", "loyalty_moves")


def store_by_ticket(t: Tables, database: str, buckets: int) -> None:
    """Save both tables in ``database`` of the session's catalog, in buckets by ticket.

    Fails if they exist. Choose ``buckets`` so that one bucket of lines fits a task's memory when
    sorted (some hundred MB), and not below ``spark.sql.shuffle.partitions``, or Spark may
    prefer to shuffle again.
    """
    for name in BY_TICKET:
        # One task for each bucket, so that a bucket is a single sorted file.
        rows = t.table(name).repartition(buckets, F.col("ticket_id"))
        rows.write.bucketBy(buckets, "ticket_id").sortBy("ticket_id").saveAsTable(f"{database}.{name}")


def with_buckets(t: Tables, database: str) -> Tables:
    """``t`` with both tables read from their buckets; every report takes it like any other."""
    for name in BY_TICKET:
        t = t.with_table(name, t.spark.table(f"{database}.{name}"))
    return t
