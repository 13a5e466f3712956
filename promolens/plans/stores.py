"""Dominant stores kept up to date from newly loaded rows.

A refresh reads the ticket lines and loyalty movements loaded since the refresh before, not
the whole look-back. Below its folder it keeps, for each refresh,

- ``tickets``: what each newly loaded ticket adds to a store and day,
- ``moves``: the newly loaded movements that tie a ticket to its customer,
- ``spend``: what both add to a customer's spend by store and day of sale,
- ``stores``: the resulting dominant store of each customer.

New tickets meet all movements, and new movements meet the earlier tickets, so the order in
which a ticket and its movement arrive doesn't matter, and late rows count on their own day of sale.
``spend`` is written after the tables that it is built from: a refresh that is stopped counts for nothing
and can be repeated, and repeating a finished one gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.dates import DateLike, add_months, lit_date, shift_days, to_date
from promolens.operators.audiences import DOMINANT_STORE_SQL, best_store, earning_moves, spend_lines
from promolens.sources import versions
from promolens.sources.tables import Tables

TICKETS = "load string, ticket_id long, store_id long, sale_date date, spend decimal(28,4)"
MOVES = "load string, ticket_id long, customer_id long"
SPEND = "load string, customer_id long, store_id long, sale_date date, spend decimal(28,4)"
STORES = "as_of string, customer_id long, store_id long, store_code long, spend decimal(28,4)"

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class OutOfOrder(ValueError):
    """A refresh that lies before the latest one."""


def _end_of_load(t: Tables, loaded_before: dt.datetime | None) -> int:
    """Microseconds since 1970 (UTC) before which a row must be loaded; just after the last row by default."""
    if loaded_before is not None:
        return (loaded_before - EPOCH) // dt.timedelta(microseconds=1)
    loads = t.ticket_lines.select("loaded_at").union(t.loyalty_moves.select("loaded_at"))
    last = loads.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    return 0 if last is None else last + 1


def _loaded(since: int | None, until: int) -> Column:
    """Whether a row was loaded from ``since`` until before ``until``, in a form that reaches the scan."""
    loaded = F.col("loaded_at")
    before = loaded < F.timestamp_micros(F.lit(until))
    return before if since is None else before & (loaded >= F.timestamp_micros(F.lit(since)))


def _table(spark: SparkSession, path: str, columns: str, only: list[str]) -> DataFrame:
    return versions.read_table(spark, path, spark.createDataFrame([], columns).schema, only)


def refresh_dominant_stores(
    t: Tables,
    as_of: DateLike,
    folder: str,
    loaded_before: dt.datetime | None = None,
    months: int = 24,
    business_unit: int = 2,
    excluded_section: int | None = 42,
    movement_pattern: str = "RP",
) -> DataFrame:
    """Bring the dominant stores in ``folder`` up to ``as_of`` and return them.

    The result equals ``dominant_store`` over the rows loaded before ``loaded_before`` (a time
    with its zone; all rows by default). Every refresh of a folder must use the same rules, and neither ``as_of``
    nor ``loaded_before`` may lie before those of an earlier refresh. Shops and
    articles count as they are when a row is loaded.
    """
    spark = t.spark
    first, last = add_months(as_of, -months), shift_days(as_of, -1)
    day = to_date(as_of).isoformat()
    until = _end_of_load(t, loaded_before)
    load = f"{until:020}"
    done = versions.partitions(spark, f"{folder}/spend")
    if any(d > load for d in done) or any(d > day for d in versions.partitions(spark, f"{folder}/stores")):
        raise OutOfOrder(f"{folder} already holds a refresh after {day}")
    earlier = [d for d in done if d < load]
    loaded = _loaded(int(earlier[-1]) if earlier else None, until)

    def keep(name: str, rows: DataFrame, columns: str) -> DataFrame:
        path = f"{folder}/{name}"
        versions.replace_partitions(rows.withColumn("load", F.lit(load)), path, "load", [load])
        return _table(spark, path, columns, [load])

    # Days before the look-back never count again, since it only moves forward.
    lines = spend_lines(t, business_unit, excluded_section).where(loaded & (F.col("sale_date") >= lit_date(first)))
    tickets = keep("tickets", lines.groupBy("ticket_id", "store_id", "sale_date").agg(F.sum("net_amount").cast("decimal(28,4)").alias("spend")), TICKETS)
    moves = keep("moves", earning_moves(t, movement_pattern).where(loaded).select("ticket_id", "customer_id"), MOVES)
    earlier_tickets = _table(spark, f"{folder}/tickets", TICKETS, earlier).where(F.col("sale_date") >= lit_date(first))
    all_moves = _table(spark, f"{folder}/moves", MOVES, [*earlier, load])
    columns = ["customer_id", "store_id", "sale_date", "spend"]
    added = (
        tickets.join(all_moves, "ticket_id").select(columns)
        .unionByName(earlier_tickets.join(moves, "ticket_id").select(columns))
        .groupBy("customer_id", "store_id", "sale_date")
        .agg(F.sum("spend").cast("decimal(28,4)").alias("spend"))
    )
    keep("spend", added, SPEND)
    total = (
        _table(spark, f"{folder}/spend", SPEND, [*earlier, load])
        .where(F.col("sale_date").between(lit_date(first), lit_date(last)))
        .groupBy("customer_id", "store_id")
        .agg(F.sum("spend").cast("decimal(28,4)").alias("spend"))
    )
    versions.replace_partitions(best_store(total, t.shops).withColumn("as_of", F.lit(day)), f"{folder}/stores", "as_of", [day])
    return stores_on(spark, folder, as_of)


def stores_on(spark: SparkSession, folder: str, as_of: DateLike) -> DataFrame:
    """The dominant stores as the refresh for ``as_of`` left them."""
    return _table(spark, f"{folder}/stores", STORES, [to_date(as_of).isoformat()]).drop("as_of")


def store_moves(spark: SparkSession, folder: str, previous: DateLike, current: DateLike) -> DataFrame:
    """Each customer's dominant store at two refreshes, and whether it changed. A customer without
    a store at one of them has nulls there and counts as moved."""
    before = stores_on(spark, folder, previous).select(
        "customer_id", F.col("store_id").alias("previous_store_id"), F.col("spend").alias("previous_spend")
    )
    now = stores_on(spark, folder, current).select("customer_id", "store_id", "spend")
    return before.join(now, "customer_id", "full").select(
        "customer_id", "previous_store_id", "previous_spend", "store_id", "spend",
        (~F.col("previous_store_id").eqNullSafe(F.col("store_id"))).alias("moved"),
    )


_LOADED = "WHERE loaded_at < TIMESTAMPTZ '2025-06-02 00:00:00+00'"

DOMINANT_STORE_REFRESH_SQL = f"""
WITH now AS ({DOMINANT_STORE_SQL}),
sp AS (
  SELECT m.customer_id, l.store_id, h.store_code, sum(l.net_amount) AS spend
  FROM (SELECT * FROM ticket_lines {_LOADED}) l JOIN (SELECT * FROM loyalty_moves {_LOADED}) m ON l.ticket_id = m.ticket_id
  JOIN shops h ON h.store_id = l.store_id AND h.business_unit = 2
  JOIN articles a ON a.article_id = l.article_id AND a.section_id <> 42
  WHERE m.customer_id IS NOT NULL AND contains(m.movement_type, 'RP')
    AND l.sale_date BETWEEN DATE '2023-06-01' AND DATE '2025-05-31'
  GROUP BY ALL),
before AS (
  SELECT customer_id, store_id AS previous_store_id, spend AS previous_spend FROM sp
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, store_code) = 1)
SELECT customer_id, previous_store_id, previous_spend, store_id, spend,
       previous_store_id IS DISTINCT FROM store_id AS moved
FROM before FULL JOIN now USING (customer_id)
"""
