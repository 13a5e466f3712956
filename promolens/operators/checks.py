"""Data checks: duplicate keys, conflicting values, count reconciliation and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key occurs in two or more rows, with ``copies`` = rows with that key.

    Null keys are equal to each other here. Counting is a grouped aggregation
    (partially aggregated before the shuffle, so a hot key costs one row per
    task); the repeated keys are then joined back with null-safe equality.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    k = counts.select(*[F.col(c).alias(f"_k_{c}") for c in keys], "copies")
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys])
    return df.join(k, cond).select(*df.columns, "copies")


def ledger_audit(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Faults of each campaign's audience: repeated rows, customers under two profiles, and
    customers who opted out or are not members.

    Rows are first counted per customer and subclass, then per customer, then per campaign,
    so each level only moves the few rows that the level below leaves.
    """
    keys = ["campaign", "send_date"]
    pairs = ledger.groupBy(*keys, "customer_id", "subclass_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("profile").alias("first"), F.max("profile").alias("last")
    )
    customers = pairs.groupBy(*keys, "customer_id").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("rows") > 1, F.col("rows")).otherwise(0)).alias("repeated"),
        (F.min("first") != F.max("last")).alias("both"),
    )
    known = members.groupBy("customer_id").agg(F.max(F.coalesce("opted_out", F.lit(False))).alias("out"))
    return (
        customers.join(known, "customer_id", "left")
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("ledger_rows"),
            F.sum("repeated").alias("repeated_rows"),
            F.count("customer_id").alias("customers"),
            F.count_if("both").alias("both_profiles"),
            F.count_if("out").alias("opted_out"),
            F.count_if(F.col("customer_id").isNotNull() & F.col("out").isNull()).alias("unknown"),
        )
    )


def conflicting_values(df: DataFrame, key: str, value: str, name: str = "labels") -> DataFrame:
    """Keys carrying two or more distinct values (compared exactly)."""
    return df.groupBy(key).agg(F.count_distinct(value).alias(name)).where(F.col(name) > 1)


def reconcile_counts(actual: DataFrame, per: DataFrame, per_key: str, factor: DataFrame) -> DataFrame:
    """One row: whether ``actual``'s row count equals distinct ``per_key`` values of ``per``
    times the row count of ``factor``. Each count is a scalar subquery."""
    n_actual = actual.agg(F.count(F.lit(1))).scalar()
    n_keys = per.agg(F.count_distinct(per_key)).scalar()
    n_factor = factor.agg(F.count(F.lit(1))).scalar()
    one = actual.sparkSession.range(1)
    return one.select(
        n_actual.alias("actual"),
        (n_keys * n_factor).cast("long").alias("expected"),
    ).withColumn("matches", F.col("actual") == F.col("expected"))


def value_counts(df: DataFrame, column: str, distinct_of: str | None = None) -> DataFrame:
    """Frequency of each value of ``column`` (null is a value), optionally with the number
    of distinct non-null ``distinct_of`` values beside it."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    if distinct_of is not None:
        aggs.append(F.count_distinct(distinct_of).alias("customers"))
    return df.groupBy(column).agg(*aggs)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Per column: distinct non-null values (text compared exactly) and null count."""
    cols = df.columns
    aggs = []
    for c in cols:
        aggs.append(F.count_distinct(c).alias(f"d_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `d_{c}`, `n_{c}`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) AS (column, distinct_values, nulls)")


DUPLICATE_ROWS_SQL = """
SELECT l.*, k.copies FROM campaign_ledger l JOIN (
  SELECT campaign, send_date, customer_id, subclass_id, count(*) AS copies FROM campaign_ledger
  GROUP BY ALL HAVING count(*) > 1) k
ON l.campaign IS NOT DISTINCT FROM k.campaign AND l.send_date IS NOT DISTINCT FROM k.send_date
  AND l.customer_id IS NOT DISTINCT FROM k.customer_id AND l.subclass_id IS NOT DISTINCT FROM k.subclass_id
"""

LEDGER_AUDIT_SQL = """
WITH l AS (SELECT *, count(*) OVER (PARTITION BY campaign, send_date, customer_id, subclass_id) AS copies FROM campaign_ledger),
p AS (SELECT campaign, send_date, count(*) AS n FROM (
        SELECT campaign, send_date, customer_id FROM campaign_ledger GROUP BY ALL HAVING count(DISTINCT profile) > 1)
      GROUP BY ALL)
SELECT l.campaign, l.send_date, count(*) AS ledger_rows, count(*) FILTER (copies > 1) AS repeated_rows,
       count(DISTINCT l.customer_id) AS customers, coalesce(any_value(p.n), 0) AS both_profiles,
       count(DISTINCT l.customer_id) FILTER (l.customer_id IN (SELECT customer_id FROM members WHERE opted_out)) AS opted_out,
       count(DISTINCT l.customer_id) FILTER (l.customer_id NOT IN (SELECT customer_id FROM members)) AS unknown
FROM l LEFT JOIN p ON p.campaign = l.campaign AND p.send_date = l.send_date GROUP BY l.campaign, l.send_date
"""

CONFLICTING_VALUES_SQL = """
SELECT sku, count(DISTINCT basket) AS labels
FROM (SELECT DISTINCT sku, basket FROM product_months WHERE month = (SELECT max(month) FROM product_months))
GROUP BY sku HAVING count(DISTINCT basket) > 1
"""

VALUE_COUNTS_SQL = """
SELECT campaign, count(*) AS rows, count(DISTINCT customer_id) AS customers FROM campaign_ledger GROUP BY campaign
"""

DISTINCT_COUNTS_SQL = """
SELECT 'customer_id' AS column, count(DISTINCT customer_id) AS distinct_values, count(*) - count(customer_id) AS nulls FROM members
UNION ALL SELECT 'doc_type', count(DISTINCT doc_type), count(*) - count(doc_type) FROM members
UNION ALL SELECT 'doc_number', count(DISTINCT doc_number), count(*) - count(doc_number) FROM members
UNION ALL SELECT 'first_name', count(DISTINCT first_name), count(*) - count(first_name) FROM members
UNION ALL SELECT 'birth_date', count(DISTINCT birth_date), count(*) - count(birth_date) FROM members
UNION ALL SELECT 'phone', count(DISTINCT phone), count(*) - count(phone) FROM members
UNION ALL SELECT 'email', count(DISTINCT email), count(*) - count(email) FROM members
UNION ALL SELECT 'has_messaging', count(DISTINCT has_messaging), count(*) - count(has_messaging) FROM members
UNION ALL SELECT 'opted_out', count(DISTINCT opted_out), count(*) - count(opted_out) FROM members
"""
