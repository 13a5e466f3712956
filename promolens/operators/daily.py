"""Daily price and stock reports.

Days on hand per article and subclass, offer prices, the median shelf price of
promoted articles, competitor prices, active stores, and the offers before each
current calendar event. ``as_of`` is the report day; "yesterday" is ``as_of - 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.functions.dates import DateLike, add_months, lit_date, shift_days, to_date
from promolens.functions.numeric import half_up, quotient
from promolens.operators.core import stores_in_unit
from promolens.sources.tables import Tables

DAYS_CAP = 999999
SALES_DAYS = 30


def _article_stock(t: Tables, day) -> DataFrame:
    return (
        t.stock_days.where(F.col("stock_date") == lit_date(day))
        .groupBy("article_id")
        .agg(F.sum("units").alias("stock"))
    )


def _article_sales(t: Tables, first, last) -> DataFrame:
    return (
        t.ticket_lines.where((F.col("sale_date") >= lit_date(first)) & (F.col("sale_date") <= lit_date(last)))
        .groupBy("article_id")
        .agg(F.sum("units").alias("sold"))
    )


def _days_columns(cap: int, decimals: int) -> list:
    """stock_units, daily_units and days from ``stock`` and ``sold`` (units over 30 days)."""
    stock = F.col("stock")
    sold = F.coalesce(F.col("sold"), F.lit(0).cast("decimal(28,3)"))
    capped = F.when(sold == 0, F.signum(stock) * F.lit(cap)).otherwise(
        F.least(F.greatest(quotient(stock * F.lit(SALES_DAYS), sold, decimals), F.lit(-cap)), F.lit(cap))
    )
    rate = quotient(sold, F.lit(SALES_DAYS).cast("decimal(4,0)"), decimals)
    if decimals == 0:
        return [
            F.bround(stock, 0).cast("long").alias("stock_units"),
            rate.alias("daily_units"),
            capped.cast("long").alias("days"),
        ]
    return [
        F.bround(stock, decimals).cast("double").alias("stock_units"),
        rate.alias("daily_units"),
        capped.cast("double").alias("days"),
    ]


def days_on_hand_by_article(t: Tables, as_of: DateLike, cap: int = DAYS_CAP, decimals: int = 0) -> DataFrame:
    """Yesterday's chain-wide stock of each article over its average daily units of the last month.

    Stock is summed over all stores on ``as_of - 1``; articles with zero stock
    drop. The rate is the units sold from one month before that day to that day,
    divided by 30. Days are clamped to +-cap, or +-cap when nothing sold.
    """
    day = shift_days(as_of, -1)
    arts = t.articles.where(F.col("subclass_id").isNotNull()).select("article_id", "subclass_id", "sku")
    stock = _article_stock(t, day).join(arts, "article_id").where(F.col("stock") != 0)
    sales = _article_sales(t, add_months(day, -1), day)
    out = stock.join(sales, "article_id", "left").select("subclass_id", "article_id", "sku", *_days_columns(cap, decimals))
    return out.withColumnRenamed("days", "article_days")


def days_on_hand_by_subclass(t: Tables, as_of: DateLike, cap: int = DAYS_CAP, decimals: int = 0) -> DataFrame:
    """Days on hand from subclass totals; sales of articles without stock count too."""
    day = shift_days(as_of, -1)
    arts = t.articles.where(F.col("subclass_id").isNotNull()).select("article_id", "subclass_id", "subclass_name")
    names = arts.groupBy("subclass_id").agg(F.min("subclass_name").alias("subclass_name"))
    stock = (
        _article_stock(t, day)
        .join(arts, "article_id")
        .groupBy("subclass_id")
        .agg(F.sum("stock").alias("stock"))
        .where(F.col("stock") != 0)
    )
    sales = (
        _article_sales(t, add_months(day, -1), day)
        .join(arts, "article_id")
        .groupBy("subclass_id")
        .agg(F.sum("sold").alias("sold"))
    )
    out = stock.join(sales, "subclass_id", "left").join(names, "subclass_id")
    return out.select("subclass_id", "subclass_name", *_days_columns(cap, decimals)).withColumnRenamed(
        "days", "subclass_days"
    )


def days_on_hand_report(t: Tables, as_of: DateLike, cap: int = DAYS_CAP, decimals: int = 0) -> DataFrame:
    """The published table: each article's days beside its subclass's days, stamped with ``as_of``."""
    art = days_on_hand_by_article(t, as_of, cap, decimals)
    sub = days_on_hand_by_subclass(t, as_of, cap, decimals).select("subclass_id", "subclass_days")
    return art.join(sub, "subclass_id", "left").select(
        "subclass_id",
        "article_id",
        "sku",
        "stock_units",
        "daily_units",
        "article_days",
        "subclass_days",
        lit_date(as_of).alias("refreshed_on"),
    )


def offer_prices(t: Tables, as_of: DateLike, days: int = 30, collapse: bool = False) -> DataFrame:
    """Distinct offers per SKU and event for promotions ending on or after ``as_of - days``.

    ``min_offer_price`` equals the price, which is part of the group; with
    ``collapse`` the price leaves the group and the minimum is the true lowest.
    """
    p = t.promotions.where(F.col("end_date") >= lit_date(shift_days(as_of, -days)))
    a = t.articles.select("article_id", "sku", "article_code", "article_name")
    rows = p.join(a, "article_id").select(
        "start_date", "end_date", "sku", "article_code", "event_name", "article_name", "offer_price"
    )
    keys = ["start_date", "end_date", "sku", "article_code", "event_name", "article_name"]
    if collapse:
        rows = rows.groupBy(*keys).agg(F.min("offer_price").alias("min_offer_price"))
        rows = rows.withColumn("offer_price", F.col("min_offer_price"))
    else:
        rows = rows.distinct().withColumn("min_offer_price", F.col("offer_price"))
    return rows.select(
        *keys,
        "offer_price",
        F.date_add("end_date", days).alias("adjusted_end"),
        "min_offer_price",
        lit_date(as_of).alias("refreshed_on"),
    )


MEDIAN_GROUP = ["offer_type_id", "offer_type_name", "start_date", "end_date", "sku"]


def promoted_shelf_prices(t: Tables, as_of: DateLike, offer_types=None) -> DataFrame:
    """The weighted multiset behind the shelf-price median.

    Each promotion group keeps, per article, how many promotion rows it has; each
    of yesterday's stock rows of that article then counts that many times.
    Promotions and stock are reduced before they meet, so the join grows with
    distinct prices, not with promotion stores times stock stores.
    """
    p = t.promotions
    if offer_types is not None:
        p = p.where(F.col("offer_type_id").isin(list(offer_types)))
    promo_weights = (
        p.join(t.articles.select("article_id", "sku"), "article_id")
        .groupBy(*MEDIAN_GROUP, "article_id")
        .agg(F.count(F.lit(1)).alias("promo_rows"))
    )
    stock = (
        t.stock_days.where(F.col("stock_date") == lit_date(shift_days(as_of, -1)))
        .groupBy("article_id", "shelf_price")
        .agg(F.count(F.lit(1)).alias("stock_rows"))
    )
    return promo_weights.join(stock, "article_id").select(
        *MEDIAN_GROUP,
        F.col("shelf_price").cast("double").alias("price"),
        (F.col("promo_rows") * F.col("stock_rows")).alias("weight"),
    )


def median_shelf_price(t: Tables, as_of: DateLike, offer_types=None) -> DataFrame:
    """Exact median of yesterday's gross shelf price per offer type, promotion dates and SKU.

    Promotions are not filtered by date or matched by store; a stock row counts
    once per promotion row of the group for its article.
    """
    w = promoted_shelf_prices(t, as_of, offer_types)
    return w.groupBy(*MEDIAN_GROUP).agg(
        F.expr("percentile(price, 0.5, weight)").alias("median_shelf_price")
    )


def competitor_price(t: Tables, by: str = "sku") -> DataFrame:
    """Mean competitor price over all quotes of known articles and stores, to 1 decimal.

    ``by="sku"`` pools articles sharing a SKU; ``by="article"`` groups by article
    id, code and name.
    """
    q = t.competitor_quotes.join(t.shops.select("store_id"), "store_id", "left_semi")
    q = q.join(t.articles.select("article_id", "sku", "article_code", "article_name"), "article_id")
    keys = ["sku"] if by == "sku" else ["article_id", "article_code", "article_name"]
    return q.groupBy(*keys).agg(half_up(F.avg("price"), 1).alias("avg_competitor_price"))


def latest_quotes(t: Tables, day: DateLike) -> DataFrame:
    """The competitor price last seen for each store and article up to ``day``, the lowest of its date.

    Quotes are reduced within each task before the shuffle, so the length of the price
    history does not matter.
    """
    seen = t.competitor_quotes.where(F.col("price").isNotNull() & (F.col("quote_date") <= lit_date(day)))
    last = F.min(F.struct((-F.unix_date("quote_date")).alias("age"), "price", "quote_date"))
    return seen.groupBy("store_id", "article_id").agg(last.alias("q")).select(
        "store_id", "article_id", F.col("q.price").alias("competitor_price"), "q.quote_date"
    )


def local_price_gaps(t: Tables, as_of: DateLike) -> DataFrame:
    """Yesterday's shelf price of each article in each store beside the latest competitor price
    seen near that store. ``gap_pct`` is positive where the competitor is cheaper."""
    day = shift_days(as_of, -1)
    shelf = t.stock_days.where((F.col("stock_date") == lit_date(day)) & F.col("shelf_price").isNotNull())
    shelf = shelf.select("store_id", "article_id", "shelf_price").join(t.shops.select("store_id"), "store_id", "left_semi")
    gap = (F.col("shelf_price") - F.col("competitor_price")).cast("double") / F.nullif(F.col("competitor_price").cast("double"), F.lit(0.0))
    return (
        shelf.join(latest_quotes(t, day), ["store_id", "article_id"])
        .join(t.articles.select("article_id", "sku", "subclass_id"), "article_id")
        .select(
            "store_id", "article_id", "sku", "subclass_id", "shelf_price", "competitor_price", "quote_date",
            (gap * 100).alias("gap_pct"),
        )
    )


def stock_risk(t: Tables, as_of: DateLike) -> DataFrame:
    """Which stores will run out of a promoted article before its promotion ends.

    One row for each store and article with a promotion that runs on ``as_of``. The pace is the mean of
    daily units since the promotion began (returns count as negative); stock is yesterday's.
    ``runs_out`` compares exact decimals, not the doubles beside it.
    """
    day = shift_days(as_of, -1)
    keys = ["store_id", "article_id"]
    running = (
        t.promotions.where((F.col("start_date") <= lit_date(day)) & (F.col("end_date") >= lit_date(as_of)))
        .groupBy(keys)
        .agg(F.min("start_date").alias("first_day"), F.max("end_date").alias("last_day"))
    )
    # Only days since the first promotion began are read, one row for each store, article and day.
    since = running.agg(F.min("first_day")).scalar()
    daily = (
        t.ticket_lines.where((F.col("sale_date") <= lit_date(day)) & (F.col("sale_date") >= since))
        .groupBy(*keys, "sale_date")
        .agg(F.sum("units").alias("units"))
    )
    sold = (
        running.join(daily, keys)
        .where(F.col("sale_date") >= F.col("first_day"))
        .groupBy(keys)
        .agg(F.sum("units").cast("decimal(28,3)").alias("sold"))
    )
    stock = t.stock_days.where(F.col("stock_date") == lit_date(day)).groupBy(keys).agg(F.max("units").alias("stock_units"))
    none = F.lit(0).cast("decimal(18,3)")
    days = F.date_diff(lit_date(as_of), "first_day")
    left = F.date_diff("last_day", lit_date(day))
    daily_units = F.col("sold").cast("double") / days
    return (
        running.join(sold, keys, "left")
        .join(stock, keys, "left")
        .join(t.articles.select("article_id", "sku"), "article_id", "left")
        .withColumns({"sold": F.coalesce("sold", none), "stock_units": F.coalesce("stock_units", none)})
        .select(
            "store_id", "article_id", "sku", "first_day", "last_day", "stock_units",
            daily_units.alias("daily_units"),
            (daily_units * left).alias("needed_units"),
            (F.col("sold") * left > F.greatest("stock_units", none) * days).alias("runs_out"),
        )
    )


def active_stores(
    t: Tables,
    as_of: DateLike,
    business_unit: int = 2,
    include_codes=None,
    exclude_codes=None,
    active_status: int = 4,
) -> DataFrame:
    """Per active SKU, the distinct stores of the unit with a stock row yesterday (any units)."""
    shops = stores_in_unit(t, business_unit)
    if include_codes is not None:
        shops = shops.where(F.col("store_code").isin(list(include_codes)))
    if exclude_codes is not None:
        shops = shops.where(~F.col("store_code").isin(list(exclude_codes)))
    arts = t.articles.where((F.col("status_id") == active_status) & F.col("sku").isNotNull()).select(
        "article_id", "sku"
    )
    s = (
        t.stock_days.where(F.col("stock_date") == lit_date(shift_days(as_of, -1)))
        .select("store_id", "article_id")
        .join(shops.select("store_id"), "store_id", "left_semi")
        .join(arts, "article_id")
    )
    return s.groupBy("sku").agg(F.count_distinct("store_id").alias("active_stores"))


def event_calendar(t: Tables) -> DataFrame:
    """One calendar entry per promotion event: its name, first start and last end."""
    return t.promotions.groupBy("event_id").agg(
        F.min("event_name").alias("offer_name"),
        F.min("start_date").alias("from_date"),
        F.max("end_date").alias("to_date"),
    )


PRIOR_COLUMNS = [
    "offer_name",
    "from_date",
    "to_date",
    "sku",
    "article_code",
    "event_name",
    "offer_type_id",
    "start_date",
    "end_date",
    "offer_price",
]


def prior_offer_prices(
    t: Tables,
    as_of: DateLike,
    calendar: DataFrame | None = None,
    days: int = 30,
    offer_types=None,
    keep_expired: bool = False,
) -> DataFrame:
    """For each current calendar entry, the offers that ran in the ``days`` before it.

    An offer qualifies when it starts on or after ``from - days`` and ends before
    ``from``. The band join is an equi-join on start day: each calendar entry is
    spread over its ``days`` candidate start days. Offers that start on or after
    ``from`` can qualify only when they end before they start; those invalid rows
    are spread over the days after their end up to their start, and joined on ``from``.
    """
    cal = calendar if calendar is not None else event_calendar(t)
    cal = cal.select("offer_name", "from_date", "to_date")
    if not keep_expired:
        cal = cal.where(F.date_add("to_date", 1) >= lit_date(as_of))
    offers = t.promotions
    if offer_types is not None:
        offers = offers.where(F.col("offer_type_id").isin(list(offer_types)))
    offers = offers.join(t.articles.select("article_id", "sku", "article_code"), "article_id").select(
        "sku", "article_code", "event_name", "offer_type_id", "start_date", "end_date", "offer_price"
    )
    cal_days = cal.withColumn(
        "start_date", F.explode(F.sequence(F.date_sub("from_date", days), F.date_sub("from_date", 1)))
    )
    banded = offers.join(cal_days, "start_date").where(F.col("end_date") < F.col("from_date"))
    invalid = offers.where(F.col("end_date") < F.col("start_date"))
    late = invalid.withColumn("from_date", F.explode(F.sequence(F.date_add("end_date", 1), "start_date"))).join(cal, "from_date")
    return banded.select(PRIOR_COLUMNS).unionByName(late.select(PRIOR_COLUMNS)).distinct()


# A promotion calendar as buyers keep it: one line for each offer of an article.
OFFER_CALENDAR = T.StructType(
    [
        T.StructField("offer_name", T.StringType()),
        T.StructField("article_code", T.StringType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
        T.StructField("offer_price", T.DecimalType(18, 4)),
    ]
)


def price_claims(t: Tables, calendar: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Each current or planned offer of a calendar beside the lowest price really charged for
    its article code, in any store, in the ``days`` before it starts.

    Only sales before ``as_of`` with positive units and amount count. ``is_cut`` tells whether the offer is
    below that price; it is null where nothing was sold or the offer has no price.
    """
    offers = calendar.select(OFFER_CALENDAR.names).where(F.date_add("to_date", 1) >= lit_date(as_of)).distinct()
    keys = ["article_code", "from_date"]
    before = F.sequence(F.date_sub("from_date", days), F.date_sub("from_date", 1))
    windows = offers.select(keys).distinct().withColumn("sale_date", F.explode(before))
    since = windows.agg(F.min("sale_date")).scalar()
    sold = t.ticket_lines.where(
        (F.col("sale_date") < lit_date(as_of)) & (F.col("sale_date") >= since) & (F.col("units") > 0) & (F.col("gross_amount") > 0)
    )
    charged = (
        sold.groupBy("article_id", "sale_date")
        .agg(F.min(F.col("gross_amount") / F.col("units")).alias("price"))
        .join(t.articles.select("article_id", "article_code"), "article_id")
    )
    lowest = (
        windows.join(charged, ["article_code", "sale_date"])
        .groupBy(keys)
        .agg(F.round(F.min("price"), 4).cast("decimal(28,4)").alias("lowest_price"))
    )
    return offers.join(lowest, keys, "left").select(
        *OFFER_CALENDAR.names, "lowest_price", (F.col("offer_price") < F.col("lowest_price")).alias("is_cut")
    )


def latest_offer_price(prior: DataFrame, ties: str = "first") -> DataFrame:
    """Per SKU, the prior offer with the latest end date.

    ``ties="first"`` breaks ties by lowest price (nulls last), then start, offer
    type, calendar entry and names; ``ties="drop"`` drops SKUs whose latest end
    date is shared by two different rows.
    """
    p = prior.where(F.col("sku").isNotNull())
    w = Window.partitionBy("sku").orderBy(
        F.col("end_date").desc(),
        F.col("offer_price").asc_nulls_last(),
        F.col("start_date").asc(),
        F.col("offer_type_id").asc(),
        F.col("from_date").asc(),
        F.col("offer_name").asc(),
        F.col("article_code").asc(),
        F.col("event_name").asc(),
        F.col("to_date").asc(),
    )
    ranked = p.withColumn("_rn", F.row_number().over(w))
    if ties == "drop":
        latest = Window.partitionBy("sku", "end_date")
        ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(latest)).where(F.col("_n") == 1)
    elif ties != "first":
        raise ValueError(f"ties must be first or drop, not {ties!r}")
    cols = ["sku"] + [c for c in PRIOR_COLUMNS if c != "sku"]
    return ranked.where(F.col("_rn") == 1).select(cols)


DAYS_ON_HAND_BY_ARTICLE_SQL = """
WITH st AS (
  SELECT article_id, sum(units) AS stock FROM stock_days WHERE stock_date = DATE '2025-06-30' GROUP BY article_id),
sa AS (
  SELECT article_id, sum(units) AS sold FROM ticket_lines
  WHERE sale_date BETWEEN DATE '2025-05-30' AND DATE '2025-06-30' GROUP BY article_id),
j AS (
  SELECT a.subclass_id, a.article_id, a.sku, st.stock, coalesce(sa.sold, 0) AS sold
  FROM st JOIN articles a ON a.article_id = st.article_id AND a.subclass_id IS NOT NULL
  LEFT JOIN sa ON sa.article_id = st.article_id WHERE st.stock <> 0)
SELECT subclass_id, article_id, sku,
  CAST(round_even(stock, 0) AS BIGINT) AS stock_units,
  CAST(round_even(sold / 30, 0) AS BIGINT) AS daily_units,
  CAST(CASE WHEN sold = 0 THEN sign(stock) * 999999
       ELSE greatest(least(round_even(stock * 30 / sold, 0), 999999), -999999) END AS BIGINT) AS article_days
FROM j
"""

DAYS_ON_HAND_BY_SUBCLASS_SQL = """
WITH a AS (SELECT article_id, subclass_id, subclass_name FROM articles WHERE subclass_id IS NOT NULL),
st AS (
  SELECT a.subclass_id, sum(s.units) AS stock FROM stock_days s JOIN a USING (article_id)
  WHERE s.stock_date = DATE '2025-06-30' GROUP BY a.subclass_id),
sa AS (
  SELECT a.subclass_id, sum(l.units) AS sold FROM ticket_lines l JOIN a USING (article_id)
  WHERE l.sale_date BETWEEN DATE '2025-05-30' AND DATE '2025-06-30' GROUP BY a.subclass_id),
nm AS (SELECT subclass_id, min(subclass_name) AS subclass_name FROM a GROUP BY subclass_id),
j AS (SELECT st.subclass_id, st.stock, coalesce(sa.sold, 0) AS sold FROM st LEFT JOIN sa USING (subclass_id)
      WHERE st.stock <> 0)
SELECT j.subclass_id, nm.subclass_name,
  CAST(round_even(stock, 0) AS BIGINT) AS stock_units,
  CAST(round_even(sold / 30, 0) AS BIGINT) AS daily_units,
  CAST(CASE WHEN sold = 0 THEN sign(stock) * 999999
       ELSE greatest(least(round_even(stock * 30 / sold, 0), 999999), -999999) END AS BIGINT) AS subclass_days
FROM j JOIN nm USING (subclass_id)
"""

DAYS_ON_HAND_REPORT_SQL = f"""
WITH art AS ({DAYS_ON_HAND_BY_ARTICLE_SQL}), sub AS ({DAYS_ON_HAND_BY_SUBCLASS_SQL})
SELECT art.subclass_id, art.article_id, art.sku, art.stock_units, art.daily_units, art.article_days,
       sub.subclass_days, DATE '2025-07-01' AS refreshed_on
FROM art LEFT JOIN sub USING (subclass_id)
"""

OFFER_PRICES_SQL = """
SELECT DISTINCT p.start_date, p.end_date, a.sku, a.article_code, p.event_name, a.article_name, p.offer_price,
       CAST(p.end_date + INTERVAL 30 DAY AS DATE) AS adjusted_end, p.offer_price AS min_offer_price,
       DATE '2025-07-01' AS refreshed_on
FROM promotions p JOIN articles a USING (article_id)
WHERE p.end_date >= DATE '2025-06-01'
"""

MEDIAN_SHELF_PRICE_SQL = """
SELECT p.offer_type_id, p.offer_type_name, p.start_date, p.end_date, a.sku,
       median(CAST(s.shelf_price AS DOUBLE)) AS median_shelf_price
FROM promotions p JOIN articles a USING (article_id)
JOIN stock_days s ON s.article_id = p.article_id AND s.stock_date = DATE '2025-06-30'
GROUP BY ALL
"""

COMPETITOR_PRICE_SQL = """
SELECT a.sku, CAST(round(avg(q.price), 1) AS DOUBLE) AS avg_competitor_price
FROM competitor_quotes q JOIN articles a USING (article_id)
WHERE q.store_id IN (SELECT store_id FROM shops)
GROUP BY a.sku
"""

LOCAL_PRICE_GAPS_SQL = """
WITH q AS (SELECT store_id, article_id, price, quote_date,
                  row_number() OVER (PARTITION BY store_id, article_id ORDER BY quote_date DESC, price) AS place
           FROM competitor_quotes WHERE price IS NOT NULL AND quote_date <= DATE '2025-06-30')
SELECT s.store_id, s.article_id, a.sku, a.subclass_id, s.shelf_price, q.price AS competitor_price, q.quote_date,
       CAST(s.shelf_price - q.price AS DOUBLE) / NULLIF(CAST(q.price AS DOUBLE), 0) * 100 AS gap_pct
FROM stock_days s JOIN q ON q.store_id = s.store_id AND q.article_id = s.article_id AND q.place = 1
JOIN articles a ON a.article_id = s.article_id
WHERE s.stock_date = DATE '2025-06-30' AND s.shelf_price IS NOT NULL AND s.store_id IN (SELECT store_id FROM shops)
"""

ACTIVE_STORES_SQL = """
SELECT a.sku, count(DISTINCT s.store_id) AS active_stores
FROM stock_days s JOIN articles a USING (article_id) JOIN shops h ON h.store_id = s.store_id
WHERE s.stock_date = DATE '2025-06-30' AND a.status_id = 4 AND a.sku IS NOT NULL AND h.business_unit = 2
GROUP BY a.sku
"""

PRIOR_OFFER_PRICES_SQL = """
WITH cal AS (
  SELECT event_id, min(event_name) AS offer_name, min(start_date) AS from_date, max(end_date) AS to_date
  FROM promotions GROUP BY event_id)
SELECT DISTINCT c.offer_name, c.from_date, c.to_date, a.sku, a.article_code, p.event_name, p.offer_type_id,
       p.start_date, p.end_date, p.offer_price
FROM cal c JOIN promotions p ON p.start_date >= c.from_date - INTERVAL 30 DAY AND p.end_date < c.from_date
JOIN articles a ON a.article_id = p.article_id
WHERE c.to_date + INTERVAL 1 DAY >= DATE '2025-07-01'
"""

LATEST_OFFER_PRICE_SQL = f"""
WITH pr AS ({PRIOR_OFFER_PRICES_SQL}),
rk AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY end_date DESC, offer_price ASC NULLS LAST,
        start_date, offer_type_id, from_date, offer_name, article_code, event_name, to_date) AS rn
       FROM pr WHERE sku IS NOT NULL)
SELECT sku, offer_name, from_date, to_date, article_code, event_name, offer_type_id, start_date, end_date,
       offer_price
FROM rk WHERE rn = 1
"""

PROMO_STOCK_RISK_SQL = """
WITH p AS (
  SELECT store_id, article_id, min(start_date) AS first_day, max(end_date) AS last_day FROM promotions
  WHERE start_date <= DATE '2025-06-30' AND end_date >= DATE '2025-07-01' GROUP BY ALL),
q AS (
  SELECT p.*, DATE '2025-07-01' - first_day AS days, last_day - DATE '2025-06-30' AS days_left,
         coalesce((SELECT sum(units) FROM ticket_lines l WHERE l.store_id = p.store_id AND l.article_id = p.article_id
                   AND l.sale_date BETWEEN p.first_day AND DATE '2025-06-30'), 0) AS sold,
         coalesce((SELECT max(units) FROM stock_days s WHERE s.store_id = p.store_id AND s.article_id = p.article_id
                   AND s.stock_date = DATE '2025-06-30'), 0) AS stock_units
  FROM p)
SELECT store_id, article_id, a.sku, first_day, last_day, stock_units, sold::DOUBLE / days AS daily_units,
       sold::DOUBLE / days * days_left AS needed_units, sold * days_left > greatest(stock_units, 0) * days AS runs_out
FROM q LEFT JOIN articles a USING (article_id)
"""
