"""Approximate aggregates for chain-wide runs.

``approx_campaign_reach`` counts distinct customers with Theta sketches: a
sketch keeps every hash until it holds 2^lg_k entries, so small campaigns are
counted exactly, and larger ones within about 1/sqrt(2^lg_k) relative error.
Sketches merge, so the count is partially aggregated before the shuffle.

``approx_median_shelf_price`` finds the weighted median on a log-bucketed
histogram: prices fall into buckets of relative width ``alpha``, bucket weights
are summed per group, and prices are ranked only inside the bucket that holds the
median rank. The answer is a real price of the group at that rank.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.dates import DateLike
from promolens.operators.daily import MEDIAN_GROUP, promoted_shelf_prices
from promolens.sources.tables import Tables


def approx_campaign_reach(t: Tables, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers and exact rows per (campaign, send date)."""
    return t.campaign_ledger.groupBy("campaign", "send_date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_k)).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("rows"),
    )


def _bucket(price: F.Column, alpha: float) -> F.Column:
    """Order-preserving bucket index of relative width ``alpha``; zero and negatives handled."""
    g = math.log1p(alpha)
    pos = F.floor(F.log(price) / F.lit(g))
    neg = F.floor(F.log(-price) / F.lit(g))
    offset = F.lit(1_000_000)
    return (
        F.when(price > 0, offset + pos)
        .when(price == 0, F.lit(0))
        .otherwise(-offset - neg)
        .cast("long")
    )


def approx_median_shelf_price(t: Tables, as_of: DateLike, offer_types=None, alpha: float = 0.005) -> DataFrame:
    """Approximate weighted median of yesterday's shelf price per offer type, dates and SKU."""
    w = promoted_shelf_prices(t, as_of, offer_types)
    groups = w.select(*MEDIAN_GROUP).distinct()
    priced = w.where(F.col("price").isNotNull()).withColumn("b", _bucket(F.col("price"), alpha))
    buckets = priced.groupBy(*MEDIAN_GROUP, "b").agg(F.sum("weight").alias("bw"))
    total = Window.partitionBy(*MEDIAN_GROUP)
    running = total.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = buckets.withColumn("n", F.sum("bw").over(total)).withColumn("before", F.sum("bw").over(running) - F.col("bw"))
    middle = ranked.where((F.col("before") * 2 < F.col("n")) & ((F.col("before") + F.col("bw")) * 2 >= F.col("n")))
    b = middle.select(*[F.col(c).alias(f"_b_{c}") for c in [*MEDIAN_GROUP, "b"]], "n", "before")
    inside = priced.join(b, [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in [*MEDIAN_GROUP, "b"]])
    prices = inside.groupBy(*MEDIAN_GROUP, "n", "before", "price").agg(F.sum("weight").alias("pw"))
    upto = F.col("before") + F.sum("pw").over(total.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    median = (
        prices.withColumn("upto", upto)
        .where(F.col("upto") * 2 >= F.col("n"))
        .groupBy(*MEDIAN_GROUP)
        .agg(F.min("price").alias("approx_median"))
    )
    m = median.select(*[F.col(c).alias(f"_m_{c}") for c in MEDIAN_GROUP], "approx_median")
    cond = [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in MEDIAN_GROUP]
    return groups.join(m, cond, "left").select(*MEDIAN_GROUP, "approx_median")
