"""Product profiling: promotion outlook, sales ranks, basket role, monthly metrics,
promotion frequency and the combined profile of a requested SKU list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.dates import DateLike, add_months, lit_date, month_bounds, shift_days, to_date
from promolens.operators.core import articles_in
from promolens.sources.tables import Tables

EVENT_SEPARATOR = " | "


def listed_skus(t: Tables, featured) -> DataFrame:
    """Distinct non-null SKUs of a list of article ids."""
    return articles_in(t, featured).where(F.col("sku").isNotNull()).select("sku").distinct()


def promo_outlook(t: Tables, featured, as_of: DateLike, year: int) -> DataFrame:
    """Per listed article with stock yesterday: units on hand, the names of its events that
    start after ``as_of`` and end in ``year`` (sorted, joined), and the year's forecast."""
    arts = articles_in(t, featured).select("article_id", "article_code")
    stock = (
        t.stock_days.where(F.col("stock_date") == lit_date(shift_days(as_of, -1)))
        .join(arts.select("article_id"), "article_id", "left_semi")
        .groupBy("article_id")
        .agg(F.sum("units").alias("stock_units"))
    )
    y0, y1 = to_date(f"{year}-01-01"), to_date(f"{year}-12-31")
    promos = t.promotions.join(arts.select("article_id"), "article_id", "left_semi")
    upcoming = (
        promos.where((F.col("start_date") > lit_date(as_of)) & F.col("end_date").between(lit_date(y0), lit_date(y1)))
        .groupBy("article_id")
        .agg(F.array_join(F.sort_array(F.collect_set("event_name")), EVENT_SEPARATOR).alias("upcoming_events"))
    )
    forecast = (
        promos.where(F.col("start_date").between(lit_date(y0), lit_date(y1)))
        .groupBy("article_id")
        .agg(F.sum("forecast_sales").alias("forecast"))
    )
    out = arts.join(stock, "article_id").join(upcoming, "article_id", "left").join(forecast, "article_id", "left")
    return out.select("article_id", "article_code", "stock_units", "upcoming_events", "forecast")


def _sku_hierarchy(t: Tables) -> DataFrame:
    """Each SKU's hierarchy and names, taken from its lowest article id."""
    a = t.articles.where(F.col("sku").isNotNull())
    best = a.groupBy("sku").agg(
        F.min(
            F.struct("article_id", "dept_id", "class_id", "subclass_id", "class_name", "subclass_name")
        ).alias("h")
    )
    return best.select("sku", "h.dept_id", "h.class_id", "h.subclass_id", "h.class_name", "h.subclass_name")


def sales_ranks(t: Tables, skus: DataFrame, as_of: DateLike) -> DataFrame:
    """Rank SKUs by last month's net sales within department, class and subclass, among
    the SKUs of every subclass that holds a listed SKU. Ties go to the smaller SKU."""
    first, last = month_bounds(add_months(as_of, -1))
    listed_subs = (
        t.articles.join(skus.select("sku"), "sku", "left_semi")
        .where(F.col("subclass_id").isNotNull())
        .select("subclass_id")
        .distinct()
    )
    competing = (
        t.articles.where(F.col("sku").isNotNull())
        .join(listed_subs, "subclass_id", "left_semi")
        .select("sku")
        .distinct()
    )
    sku_articles = t.articles.where(F.col("sku").isNotNull()).join(competing, "sku", "left_semi").select(
        "article_id", "sku"
    )
    sales = (
        t.ticket_lines.where(F.col("sale_date").between(lit_date(first), lit_date(last)))
        .groupBy("article_id")
        .agg(F.sum("net_amount").alias("s"))
        .join(sku_articles, "article_id")
        .groupBy("sku")
        .agg(F.sum("s").cast("decimal(28,4)").alias("sales"))
    )
    ranked = sales.join(_sku_hierarchy(t).drop("class_name", "subclass_name"), "sku")

    def rank(level: str) -> F.Column:
        w = Window.partitionBy(level).orderBy(F.col("sales").desc(), F.col("sku").asc())
        return F.row_number().over(w)

    return ranked.select(
        "sku",
        "dept_id",
        "class_id",
        "subclass_id",
        "sales",
        rank("dept_id").alias("rank_dept"),
        rank("class_id").alias("rank_class"),
        rank("subclass_id").alias("rank_subclass"),
    )


def latest_basket_class(t: Tables) -> DataFrame:
    """Distinct (SKU, basket label) in the product history's latest month (one month for the
    whole table), labels as stored."""
    pm = t.product_months
    latest = pm.agg(F.max("month")).scalar()
    return pm.where(F.col("month") == latest).select("sku", "basket").distinct()


def product_metrics(t: Tables, month: str) -> DataFrame:
    """Per SKU for one month: exact median tickets per thousand, summed units and net sales."""
    first, _ = month_bounds(month)
    pm = t.product_months.where(F.col("month") == lit_date(first))
    return pm.groupBy("sku").agg(
        F.median("tickets_per_1000").cast("double").alias("tickets_per_1000"),
        F.sum("units").alias("units"),
        F.sum("net_amount").alias("net_amount"),
    )


def promo_frequency(t: Tables, first_month: str, last_month: str, offer_types=(10, 11, 12)) -> DataFrame:
    """Distinct event names per SKU among promotions of the types starting in the months."""
    lo, _ = month_bounds(first_month)
    _, hi = month_bounds(last_month)
    p = t.promotions.where(F.col("start_date").between(lit_date(lo), lit_date(hi)))
    if offer_types is not None:
        p = p.where(F.col("offer_type_id").isin(list(offer_types)))
    return (
        p.join(t.articles.where(F.col("sku").isNotNull()).select("article_id", "sku"), "article_id")
        .groupBy("sku")
        .agg(F.count_distinct("event_name").alias("events"))
    )


def product_profile(t: Tables, featured, as_of: DateLike, offer_types=(10, 11, 12), months: int = 6) -> DataFrame:
    """One row per listed SKU: names, sales ranks, basket, last month's metrics, promotion
    frequency over the last ``months`` months and yesterday's active store count."""
    skus = listed_skus(t, featured)
    last_month = add_months(as_of, -1)
    first_month = add_months(as_of, -months)
    names = _sku_hierarchy(t).select("sku", "class_name", "subclass_name")
    ranks = sales_ranks(t, skus, as_of).select("sku", "rank_dept", "rank_class", "rank_subclass")
    basket = latest_basket_class(t).groupBy("sku").agg(F.min("basket").alias("basket"))
    metrics = product_metrics(t, f"{last_month.year:04d}-{last_month.month:02d}")
    freq = promo_frequency(
        t, f"{first_month.year:04d}-{first_month.month:02d}", f"{last_month.year:04d}-{last_month.month:02d}", offer_types
    )
    active = (
        t.stock_days.where((F.col("stock_date") == lit_date(shift_days(as_of, -1))) & F.col("is_active"))
        .join(t.articles.where(F.col("sku").isNotNull()).select("article_id", "sku"), "article_id")
        .join(skus, "sku", "left_semi")
        .groupBy("sku")
        .agg(F.count_distinct("store_id").alias("active_stores"))
    )
    out = (
        skus.join(names, "sku", "left")
        .join(ranks, "sku", "left")
        .join(basket, "sku", "left")
        .join(metrics, "sku", "left")
        .join(freq, "sku", "left")
        .join(active, "sku", "left")
    )
    return out.select(
        "sku",
        "class_name",
        "subclass_name",
        "rank_dept",
        "rank_class",
        "rank_subclass",
        "basket",
        "tickets_per_1000",
        "units",
        "net_amount",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("active_stores", F.lit(0)).cast("long").alias("active_stores"),
    )


_LISTED = "SELECT * FROM articles WHERE article_id BETWEEN 100001 AND 100020"

PROMO_OUTLOOK_SQL = f"""
WITH a AS ({_LISTED}),
st AS (SELECT article_id, sum(units) AS stock_units FROM stock_days WHERE stock_date = DATE '2025-06-30' GROUP BY ALL),
ev AS (SELECT article_id, string_agg(event_name, ' | ' ORDER BY event_name) AS upcoming_events
       FROM (SELECT DISTINCT article_id, event_name FROM promotions
             WHERE start_date > DATE '2025-07-01' AND end_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
       GROUP BY ALL),
fc AS (SELECT article_id, sum(forecast_sales) AS forecast FROM promotions
       WHERE start_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL)
SELECT a.article_id, a.article_code, st.stock_units, ev.upcoming_events, fc.forecast
FROM a JOIN st USING (article_id) LEFT JOIN ev USING (article_id) LEFT JOIN fc USING (article_id)
"""

_HIER = """
SELECT sku, arg_min(dept_id, article_id) AS dept_id, arg_min(class_id, article_id) AS class_id,
       arg_min(subclass_id, article_id) AS subclass_id, arg_min(class_name, article_id) AS class_name,
       arg_min(subclass_name, article_id) AS subclass_name
FROM articles WHERE sku IS NOT NULL GROUP BY sku
"""

SALES_RANKS_SQL = f"""
WITH subs AS (SELECT DISTINCT subclass_id FROM articles
              WHERE sku IN (SELECT sku FROM ({_LISTED}) WHERE sku IS NOT NULL) AND subclass_id IS NOT NULL),
comp AS (SELECT DISTINCT sku FROM articles WHERE sku IS NOT NULL AND subclass_id IN (SELECT subclass_id FROM subs)),
s AS (SELECT a.sku, sum(l.net_amount) AS sales FROM ticket_lines l JOIN articles a USING (article_id)
      WHERE a.sku IN (SELECT sku FROM comp) AND l.sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
      GROUP BY a.sku)
SELECT s.sku, h.dept_id, h.class_id, h.subclass_id, s.sales,
       CAST(row_number() OVER (PARTITION BY h.dept_id ORDER BY s.sales DESC, s.sku) AS INTEGER) AS rank_dept,
       CAST(row_number() OVER (PARTITION BY h.class_id ORDER BY s.sales DESC, s.sku) AS INTEGER) AS rank_class,
       CAST(row_number() OVER (PARTITION BY h.subclass_id ORDER BY s.sales DESC, s.sku) AS INTEGER) AS rank_subclass
FROM s JOIN ({_HIER}) h USING (sku)
"""

LATEST_BASKET_CLASS_SQL = """
SELECT DISTINCT sku, basket FROM product_months WHERE month = (SELECT max(month) FROM product_months)
"""

PRODUCT_METRICS_SQL = """
SELECT sku, median(tickets_per_1000) AS tickets_per_1000, sum(units) AS units, sum(net_amount) AS net_amount
FROM product_months WHERE month = DATE '2025-06-01' GROUP BY sku
"""

PROMO_FREQUENCY_SQL = """
SELECT a.sku, count(DISTINCT p.event_name) AS events
FROM promotions p JOIN articles a USING (article_id)
WHERE a.sku IS NOT NULL AND p.offer_type_id IN (10, 11, 12)
  AND p.start_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY a.sku
"""

PRODUCT_PROFILE_SQL = f"""
WITH k AS (SELECT DISTINCT sku FROM ({_LISTED}) WHERE sku IS NOT NULL),
h AS ({_HIER}),
r AS ({SALES_RANKS_SQL}),
b AS (SELECT sku, min(basket) AS basket FROM ({LATEST_BASKET_CLASS_SQL}) GROUP BY sku),
m AS ({PRODUCT_METRICS_SQL}),
f AS ({PROMO_FREQUENCY_SQL}),
act AS (SELECT a.sku, count(DISTINCT s.store_id) AS active_stores FROM stock_days s JOIN articles a USING (article_id)
        WHERE s.stock_date = DATE '2025-06-30' AND s.is_active AND a.sku IS NOT NULL GROUP BY a.sku)
SELECT k.sku, h.class_name, h.subclass_name, r.rank_dept, r.rank_class, r.rank_subclass, b.basket,
       m.tickets_per_1000, m.units, m.net_amount, coalesce(f.events, 0) AS events,
       coalesce(act.active_stores, 0) AS active_stores
FROM k LEFT JOIN h USING (sku) LEFT JOIN r USING (sku) LEFT JOIN b USING (sku) LEFT JOIN m USING (sku)
LEFT JOIN f USING (sku) LEFT JOIN act USING (sku)
"""
