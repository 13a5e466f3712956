"""Audience building: who gets which offer.

The featured-article segments (1 to 5) target buyers and non-buyers of a
featured list; the weekly campaign builds a lapsed, an active and a regional
win-back audience from affinity scores and visit history. Opted-out members are
left out of every audience. Audience filters are semi and anti joins on the
cluster; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.dates import DateLike, add_months, lit_date, shift_days
from promolens.operators.core import (
    articles_in,
    contactable,
    customer_purchases,
    reachable_members,
    recent_visitors,
    valid_identity,
    visits_between,
)
from promolens.sources.tables import Tables


def _last_month_purchases(t: Tables, as_of: DateLike, business_unit: int | None = None) -> DataFrame:
    return customer_purchases(t, add_months(as_of, -1), shift_days(as_of, -1), business_unit=business_unit)


def _featured_brands(t: Tables, featured) -> DataFrame:
    return (
        articles_in(t, featured)
        .where(F.col("subclass_id").isNotNull())
        .select("brand_name", "subclass_id")
        .distinct()
    )


def article_buyers(t: Tables, featured, as_of: DateLike) -> DataFrame:
    """Segment 1: messaging-reachable customers who bought a featured article last month, anywhere."""
    bought = (
        _last_month_purchases(t, as_of)
        .select("customer_id", "article_id")
        .join(articles_in(t, featured).select("article_id", "sku"), "article_id")
        .distinct()
    )
    return bought.join(contactable(t, "messaging"), "customer_id").select(
        "customer_id", "article_id", "sku", "first_name", "masked_doc", "phone"
    )


def subclass_not_article(t: Tables, featured, as_of: DateLike, min_score: int | None = None) -> DataFrame:
    """Segments 2.1 and 2.2: bought a featured article's subclass but not the article itself.

    With ``min_score`` the customer also needs that affinity for the subclass.
    """
    p = _last_month_purchases(t, as_of)
    feat = (
        articles_in(t, featured)
        .where(F.col("subclass_id").isNotNull())
        .select(F.col("article_id").alias("featured_id"), "subclass_id")
    )
    pairs = p.select("customer_id", "subclass_id").distinct().join(feat, "subclass_id")
    bought_it = p.select("customer_id", F.col("article_id").alias("featured_id")).distinct()
    out = pairs.join(bought_it, ["customer_id", "featured_id"], "left_anti")
    if min_score is not None:
        liked = t.affinity_scores.where(F.col("score") >= min_score).select("customer_id", "subclass_id")
        out = out.join(liked, ["customer_id", "subclass_id"], "left_semi")
    out = out.join(contactable(t, "messaging").select("customer_id"), "customer_id", "left_semi")
    return out.select("customer_id", F.col("featured_id").alias("article_id"), "subclass_id")


def subclass_not_sku(t: Tables, featured, as_of: DateLike, min_score: int = 4) -> DataFrame:
    """Segment 2.2 for a list kept by SKU: bought a featured subclass last month but no article with
    the featured SKU, with high affinity for the subclass."""
    p = _last_month_purchases(t, as_of)
    feat = articles_in(t, featured).where(F.col("subclass_id").isNotNull()).select("sku", "subclass_id").distinct()
    bought = p.select("customer_id", "article_id").join(t.articles.select("article_id", "sku"), "article_id")
    liked = t.affinity_scores.where(F.col("score") >= min_score).select("customer_id", "subclass_id")
    return (
        p.select("customer_id", "subclass_id")
        .distinct()
        .join(feat, "subclass_id")
        .join(bought, ["customer_id", "sku"], "left_anti")
        .join(liked, ["customer_id", "subclass_id"], "left_semi")
        .join(contactable(t, "messaging").select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", "sku", "subclass_id")
    )


def featured_cross_sell(
    t: Tables, featured, as_of: DateLike, min_score: int = 5, channel: str = "either", business_unit: int = 2
) -> DataFrame:
    """Segments 3.1 and 3.2: high-affinity visitors of the last 3 months who did not buy
    the featured subclass last month, one row per featured brand."""
    liked = (
        t.affinity_scores.where(F.col("score") >= min_score)
        .select("customer_id", "subclass_id")
        .join(_featured_brands(t, featured), "subclass_id")
    )
    bought = _last_month_purchases(t, as_of).select("customer_id", "subclass_id").distinct()
    out = (
        liked.join(recent_visitors(t, as_of, 3, business_unit), "customer_id", "left_semi")
        .join(bought, ["customer_id", "subclass_id"], "left_anti")
        .join(contactable(t, channel).select("customer_id"), "customer_id", "left_semi")
    )
    return out.select("customer_id", "brand_name", "subclass_id").distinct()


def subclass_not_brand(t: Tables, featured, as_of: DateLike) -> DataFrame:
    """Segment 4: bought a featured subclass last month but nothing of the featured brand."""
    p = _last_month_purchases(t, as_of).join(t.articles.select("article_id", "brand_name"), "article_id")
    pairs = p.select("customer_id", "subclass_id").distinct().join(_featured_brands(t, featured), "subclass_id")
    brand_buyers = p.select("customer_id", "brand_name").distinct()
    out = pairs.join(brand_buyers, ["customer_id", "brand_name"], "left_anti").join(
        contactable(t, "messaging").select("customer_id"), "customer_id", "left_semi"
    )
    return out.select("customer_id", "brand_name", "subclass_id").distinct()


def featured_lapsed(t: Tables, featured, as_of: DateLike, business_unit: int = 2) -> DataFrame:
    """Segment 5: top-affinity customers without a visit last month, reachable and flagged for messaging."""
    members = t.members.where(
        ~F.coalesce(F.col("opted_out"), F.lit(False))
        & valid_identity()
        & (F.col("phone").isNotNull() | F.col("email").isNotNull())
        & F.coalesce(F.col("has_messaging"), F.lit(False))
    ).select("customer_id")
    top = (
        t.affinity_scores.where(F.col("score") == 5)
        .select("customer_id", "subclass_id")
        .join(_featured_brands(t, featured), "subclass_id")
    )
    out = top.join(recent_visitors(t, as_of, 1, business_unit), "customer_id", "left_anti").join(
        members, "customer_id", "left_semi"
    )
    return out.select("customer_id", "brand_name", "subclass_id").distinct()


# How each featured segment is split: by the featured article or by its subclass.
SEGMENT_SPLIT = {"1": "article_id", "2.1": "article_id", "3.1": "subclass_id", "4": "subclass_id", "5": "subclass_id"}


def featured_segments(t: Tables, featured, as_of: DateLike) -> dict[str, DataFrame]:
    """The five featured segments by name, in the order of ``SEGMENT_SPLIT``."""
    return {
        "1": article_buyers(t, featured, as_of),
        "2.1": subclass_not_article(t, featured, as_of),
        "3.1": featured_cross_sell(t, featured, as_of),
        "4": subclass_not_brand(t, featured, as_of),
        "5": featured_lapsed(t, featured, as_of),
    }


def audience_sizes(t: Tables, featured, as_of: DateLike, segments: dict[str, DataFrame] | None = None) -> DataFrame:
    """Distinct customers per featured segment, beside the article or subclass it targets.

    ``segments`` may pass already built (for example checkpointed) segments.
    """
    segments = segments or featured_segments(t, featured, as_of)
    subs = articles_in(t, featured).select("article_id", "subclass_id")

    def by_article(df: DataFrame, segment: str) -> DataFrame:
        g = df.groupBy("article_id").agg(F.count_distinct("customer_id").alias("customers"))
        return g.join(subs, "article_id", "left").select(
            F.lit(segment).alias("segment"), "article_id", "subclass_id", "customers"
        )

    def by_subclass(df: DataFrame, segment: str) -> DataFrame:
        g = df.groupBy("subclass_id").agg(F.count_distinct("customer_id").alias("customers"))
        return g.select(F.lit(segment).alias("segment"), F.lit(None).cast("long").alias("article_id"), "subclass_id", "customers")

    parts = [
        (by_article if SEGMENT_SPLIT[name] == "article_id" else by_subclass)(df, name)
        for name, df in segments.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_per_customer(pairs: DataFrame, order_cols: list) -> DataFrame:
    """Keep one (customer, subclass) pair per customer: the smallest by ``order_cols``.

    An aggregation rather than a window, so partial aggregation absorbs customers
    with many candidate pairs.
    """
    best = pairs.groupBy("customer_id").agg(F.min(F.struct(*order_cols)).alias("_b"))
    return best.select("customer_id", "_b.*")


def lapsed_audience(
    t: Tables, subclasses: DataFrame, as_of: DateLike, min_score: int = 4, months: int = 1, business_unit: int = 2
) -> DataFrame:
    """Reachable customers with high affinity for a featured subclass and no visit in the
    last ``months``: one subclass each, the highest score, then the lowest subclass id."""
    pairs = (
        t.affinity_scores.where(F.col("score") >= min_score)
        .join(subclasses.select("subclass_id", "subclass_name"), "subclass_id")
        .groupBy("customer_id", "subclass_id", "subclass_name")
        .agg(F.max("score").alias("score"))
    )
    members = reachable_members(t)
    pairs = pairs.join(members.select("customer_id"), "customer_id", "left_semi").join(
        recent_visitors(t, as_of, months, business_unit), "customer_id", "left_anti"
    )
    best = _one_per_customer(
        pairs.withColumn("neg_score", -F.col("score")), ["neg_score", "subclass_id", "subclass_name", "score"]
    )
    return best.join(members, "customer_id").select(
        "customer_id", "subclass_id", "subclass_name", "score", "email", "phone"
    )


def active_audience(
    t: Tables,
    subclasses: DataFrame,
    as_of: DateLike,
    active_months: int = 1,
    purchase_months: int = 3,
    business_unit: int = 2,
) -> DataFrame:
    """Top-affinity recent visitors who have not bought a featured subclass in the unit
    lately: one subclass each, the lowest id."""
    pairs = (
        t.affinity_scores.where(F.col("score") == 5)
        .select("customer_id", "subclass_id")
        .distinct()
        .join(subclasses.select("subclass_id", "subclass_name"), "subclass_id")
    )
    bought = (
        customer_purchases(t, add_months(as_of, -purchase_months), shift_days(as_of, -1), business_unit=business_unit)
        .select("customer_id", "subclass_id")
        .distinct()
    )
    members = reachable_members(t)
    pairs = (
        pairs.join(recent_visitors(t, as_of, active_months, business_unit), "customer_id", "left_semi")
        .join(bought, ["customer_id", "subclass_id"], "left_anti")
        .join(members.select("customer_id"), "customer_id", "left_semi")
    )
    best = _one_per_customer(pairs, ["subclass_id", "subclass_name"])
    return best.join(members, "customer_id").select(
        "customer_id", "subclass_id", "subclass_name", F.lit(5).alias("score"), "email", "phone"
    )


def spend_lines(t: Tables, business_unit: int = 2, excluded_section: int | None = 42) -> DataFrame:
    """Ticket lines that count towards a customer's spend in a store: sold in the unit's
    stores, without the excluded section."""
    arts = t.articles
    if excluded_section is not None:
        arts = arts.where(F.col("section_id") != excluded_section)
    shops = t.shops.where(F.col("business_unit") == business_unit)
    return t.ticket_lines.join(arts.select("article_id"), "article_id", "left_semi").join(
        shops.select("store_id"), "store_id", "left_semi"
    )


def earning_moves(t: Tables, movement_pattern: str = "RP") -> DataFrame:
    """Movements that tie a ticket to its customer: the type contains the pattern (case-sensitive)."""
    return t.loyalty_moves.where(F.col("customer_id").isNotNull() & F.col("movement_type").contains(movement_pattern))


def best_store(spend: DataFrame, shops: DataFrame) -> DataFrame:
    """Of each customer's stores (``customer_id``, ``store_id``, ``spend``), the one with the
    highest spend; ties go to the lowest store code."""
    coded = spend.join(shops.select("store_id", "store_code"), "store_id").withColumn("neg_spend", -F.col("spend"))
    best = _one_per_customer(coded, ["neg_spend", "store_code", "store_id", "spend"])
    return best.select("customer_id", "store_id", "store_code", "spend")


def dominant_store(
    t: Tables,
    as_of: DateLike,
    months: int = 24,
    business_unit: int = 2,
    excluded_section: int | None = 42,
    movement_pattern: str = "RP",
) -> DataFrame:
    """Each loyalty customer's store with the highest net spend over the look-back.

    Spend sums the lines of tickets with a movement whose type contains the
    pattern (case-sensitive), in the unit's stores (the line's store), without the
    excluded section. Ties go to the lowest store code. ``plans.stores`` keeps the same
    result up to date without reading the whole look-back again.
    """
    first, last = add_months(as_of, -months), shift_days(as_of, -1)
    lines = spend_lines(t, business_unit, excluded_section).where(F.col("sale_date").between(lit_date(first), lit_date(last)))
    spend = (
        lines.select("ticket_id", "store_id", "net_amount")
        .join(earning_moves(t, movement_pattern).select("ticket_id", "customer_id"), "ticket_id")
        .groupBy("customer_id", "store_id")
        .agg(F.sum("net_amount").alias("spend"))
    )
    return best_store(spend, t.shops)


def region_stores(t: Tables, region_id: int) -> DataFrame:
    return t.shops.where(F.col("region_id") == region_id).select("store_id")


def _attach_all(customers: DataFrame, subclasses: DataFrame) -> DataFrame:
    """Give every customer every featured subclass.

    The featured list is a bounded parameter: it is folded into one array by a
    scalar subquery and exploded per customer, so no join is planned.
    """
    subs = subclasses.agg(F.sort_array(F.collect_list(F.struct("subclass_id", "subclass_name"))).alias("s"))
    return customers.withColumn("_s", F.explode(subs.scalar())).select("*", "_s.*").drop("_s")


def regional_winback(
    t: Tables,
    subclasses: DataFrame,
    stores: DataFrame,
    as_of: DateLike,
    lapsed_months: int = 6,
    exclude: tuple[DataFrame, ...] = (),
    business_unit: int = 2,
) -> DataFrame:
    """Reachable customers whose dominant store is one of ``stores``, with no visit for
    ``lapsed_months``, minus the ``exclude`` audiences; each gets every featured subclass."""
    dom = dominant_store(t, as_of, business_unit=business_unit).join(stores.select("store_id"), "store_id", "left_semi")
    members = reachable_members(t)
    customers = (
        dom.select("customer_id")
        .join(members.select("customer_id"), "customer_id", "left_semi")
        .join(recent_visitors(t, as_of, lapsed_months, business_unit), "customer_id", "left_anti")
    )
    for other in exclude:
        customers = customers.join(other.select("customer_id"), "customer_id", "left_anti")
    out = _attach_all(customers.join(members, "customer_id"), subclasses)
    return out.select("customer_id", "subclass_id", "subclass_name", "email", "phone")


def winback_tiers(t: Tables, winback: DataFrame, as_of: DateLike, tiers=(6, 12), business_unit: int = 2) -> DataFrame:
    """Split win-back customers into disjoint tiers: the longest tier whose cut-off the
    last visit (in the unit, or none) falls before."""
    customers = winback.select("customer_id").distinct()
    moves = t.loyalty_moves.where(F.col("customer_id").isNotNull()).join(
        t.shops.where(F.col("business_unit") == business_unit).select("store_id"), "store_id", "left_semi"
    )
    last = moves.join(customers, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.max("visit_date").alias("last_visit")
    )
    out = customers.join(last, "customer_id", "left")
    tier = None
    for months in sorted(tiers):
        cond = F.col("last_visit").isNull() | (F.col("last_visit") < lit_date(add_months(as_of, -months)))
        tier = F.when(cond, F.lit(months)) if tier is None else F.when(cond, F.lit(months)).otherwise(tier)
    longest = sorted(tiers)[-1]
    tier = F.when(F.col("last_visit").isNull(), F.lit(longest)).otherwise(tier)
    return out.select("customer_id", "last_visit", tier.cast("int").alias("tier"))


LEDGER_COLUMNS = [
    "campaign",
    "send_date",
    "profile",
    "customer_id",
    "subclass_id",
    "doc_type",
    "doc_number",
    "email",
    "phone",
]


def campaign_rows(
    t: Tables, audiences: list[tuple[str, DataFrame]], campaign: str, send_date: DateLike
) -> DataFrame:
    """Ledger rows of one campaign: each (profile, audience) with the upper-cased campaign
    name, the send date and the member's identity document."""
    parts = [
        a.select("customer_id", "subclass_id", "email", "phone").withColumn("profile", F.lit(profile))
        for profile, a in audiences
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    docs = t.members.select("customer_id", "doc_type", "doc_number")
    return rows.join(docs, "customer_id", "left").select(
        F.upper(F.lit(campaign)).alias("campaign"),
        lit_date(send_date).alias("send_date"),
        "profile",
        "customer_id",
        "subclass_id",
        "doc_type",
        "doc_number",
        "email",
        "phone",
    )


def promoted_skus(t: Tables, first: DateLike, last: DateLike) -> DataFrame:
    """Non-null SKUs of articles with a promotion starting between two days."""
    p = t.promotions.where(F.col("start_date").between(lit_date(first), lit_date(last))).select("article_id")
    return (
        t.articles.where(F.col("sku").isNotNull())
        .join(p, "article_id", "left_semi")
        .select("sku")
        .distinct()
    )


def retrospective_audience(
    t: Tables, skus: DataFrame, first: DateLike, last: DateLike, as_of: DateLike, business_unit: int = 2
) -> DataFrame:
    """Who a campaign without an audience would have targeted.

    Subclasses: those of the campaign SKUs' articles bought by members in the
    window. Score-5 pairs are 'lapsed' without a visit in the month before
    ``as_of``, or 'active' with a visit but no purchase of the subclass then.
    """
    arts = t.articles.join(skus.select("sku"), "sku", "left_semi").select("article_id")
    subs = (
        customer_purchases(t, first, last, business_unit=business_unit)
        .join(arts, "article_id", "left_semi")
        .select("subclass_id")
        .distinct()
    )
    pairs = (
        t.affinity_scores.where(F.col("score") == 5)
        .select("customer_id", "subclass_id")
        .join(subs, "subclass_id", "left_semi")
        .distinct()
    )
    look_first, look_last = add_months(as_of, -1), shift_days(as_of, -1)
    visitors = visits_between(t, look_first, look_last, business_unit).select("customer_id").distinct()
    bought = (
        customer_purchases(t, look_first, look_last, business_unit=business_unit)
        .select("customer_id", "subclass_id")
        .distinct()
    )
    lapsed = pairs.join(visitors, "customer_id", "left_anti").withColumn("profile", F.lit("lapsed"))
    active = (
        pairs.join(visitors, "customer_id", "left_semi")
        .join(bought, ["customer_id", "subclass_id"], "left_anti")
        .withColumn("profile", F.lit("active"))
    )
    return lapsed.unionByName(active).distinct()


_P1 = """
SELECT DISTINCT m.customer_id, l.article_id, a.subclass_id, a.brand_name
FROM ticket_lines l JOIN loyalty_moves m ON l.ticket_id = m.ticket_id
JOIN articles a ON a.article_id = l.article_id AND a.subclass_id IS NOT NULL
WHERE m.customer_id IS NOT NULL AND m.visit_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""

_CONTACT_MSG = """
SELECT customer_id, first_name,
       (CASE WHEN doc_type = 'C' THEN 'CI:' ELSE 'Doc.' END) || right(doc_number, 4) AS masked_doc,
       CASE WHEN has_messaging THEN phone END AS phone
FROM members
WHERE NOT opted_out AND phone IS NOT NULL AND has_messaging
  AND (first_name NOT IN ('No Disponible', 'No disponible', 'N A')
       OR (first_name = 'No Disponible' AND birth_date = DATE '1919-01-01'))
"""

_CONTACT_EITHER = """
SELECT customer_id FROM members
WHERE NOT opted_out AND (phone IS NOT NULL OR email IS NOT NULL)
  AND (first_name NOT IN ('No Disponible', 'No disponible', 'N A')
       OR (first_name = 'No Disponible' AND birth_date = DATE '1919-01-01'))
"""

_FEAT = "SELECT * FROM articles WHERE article_id BETWEEN 100001 AND 100020"

_VISIT_1M = """
SELECT DISTINCT m.customer_id FROM loyalty_moves m JOIN shops s ON s.store_id = m.store_id AND s.business_unit = 2
WHERE m.customer_id IS NOT NULL AND m.visit_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""

ARTICLE_BUYERS_SQL = f"""
SELECT DISTINCT p.customer_id, p.article_id, f.sku, c.first_name, c.masked_doc, c.phone
FROM ({_P1}) p JOIN ({_FEAT}) f ON f.article_id = p.article_id JOIN ({_CONTACT_MSG}) c ON c.customer_id = p.customer_id
"""

SUBCLASS_NOT_ARTICLE_SQL = f"""
SELECT DISTINCT p.customer_id, f.article_id, f.subclass_id
FROM ({_P1}) p JOIN ({_FEAT}) f ON f.subclass_id = p.subclass_id
WHERE p.customer_id IN (SELECT customer_id FROM ({_CONTACT_MSG}))
  AND NOT EXISTS (SELECT 1 FROM ({_P1}) q WHERE q.customer_id = p.customer_id AND q.article_id = f.article_id)
"""

FEATURED_CROSS_SELL_SQL = f"""
SELECT DISTINCT s.customer_id, f.brand_name, f.subclass_id
FROM affinity_scores s JOIN ({_FEAT}) f ON f.subclass_id = s.subclass_id
WHERE s.score >= 5
  AND s.customer_id IN (SELECT m.customer_id FROM loyalty_moves m JOIN shops h ON h.store_id = m.store_id
                        WHERE h.business_unit = 2 AND m.visit_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30')
  AND NOT EXISTS (SELECT 1 FROM ({_P1}) p WHERE p.customer_id = s.customer_id AND p.subclass_id = f.subclass_id)
  AND s.customer_id IN (SELECT customer_id FROM ({_CONTACT_EITHER}))
"""

SUBCLASS_NOT_BRAND_SQL = f"""
SELECT DISTINCT p.customer_id, f.brand_name, f.subclass_id
FROM ({_P1}) p JOIN ({_FEAT}) f ON f.subclass_id = p.subclass_id
WHERE p.customer_id IN (SELECT customer_id FROM ({_CONTACT_MSG}))
  AND NOT EXISTS (SELECT 1 FROM ({_P1}) q WHERE q.customer_id = p.customer_id AND q.brand_name = f.brand_name)
"""

FEATURED_LAPSED_SQL = f"""
SELECT DISTINCT s.customer_id, f.brand_name, f.subclass_id
FROM affinity_scores s JOIN ({_FEAT}) f ON f.subclass_id = s.subclass_id
WHERE s.score = 5
  AND s.customer_id NOT IN ({_VISIT_1M})
  AND s.customer_id IN (SELECT customer_id FROM ({_CONTACT_EITHER}) WHERE customer_id IN
                        (SELECT customer_id FROM members WHERE has_messaging))
"""

AUDIENCE_SIZES_SQL = f"""
SELECT '1' AS segment, b.article_id, f.subclass_id, count(DISTINCT b.customer_id) AS customers
FROM ({ARTICLE_BUYERS_SQL}) b JOIN articles f ON f.article_id = b.article_id GROUP BY ALL
UNION ALL
SELECT '2.1', article_id, subclass_id, count(DISTINCT customer_id) FROM ({SUBCLASS_NOT_ARTICLE_SQL}) GROUP BY ALL
UNION ALL
SELECT '3.1', NULL, subclass_id, count(DISTINCT customer_id) FROM ({FEATURED_CROSS_SELL_SQL}) GROUP BY ALL
UNION ALL
SELECT '4', NULL, subclass_id, count(DISTINCT customer_id) FROM ({SUBCLASS_NOT_BRAND_SQL}) GROUP BY ALL
UNION ALL
SELECT '5', NULL, subclass_id, count(DISTINCT customer_id) FROM ({FEATURED_LAPSED_SQL}) GROUP BY ALL
"""

_SKUS = "SELECT * FROM articles WHERE sku IN (SELECT sku FROM articles WHERE article_id BETWEEN 100001 AND 100020)"

AFFINITY_SEGMENTS_BUILD_SQL = f"""
WITH bought AS (SELECT p.customer_id, p.subclass_id, a.sku FROM ({_P1}) p JOIN articles a ON a.article_id = p.article_id),
liked AS (SELECT * FROM affinity_scores WHERE score >= 4),
featured AS ({_SKUS}),
chosen AS (
  SELECT DISTINCT '2.2' AS segment, p.customer_id, f.subclass_id, f.sku, NULL AS brand_name
  FROM bought p JOIN featured f USING (subclass_id) JOIN liked USING (customer_id, subclass_id)
  WHERE NOT EXISTS (SELECT 1 FROM bought q WHERE q.customer_id = p.customer_id AND q.sku = f.sku)
  UNION ALL
  SELECT DISTINCT '3.2', s.customer_id, f.subclass_id, NULL, f.brand_name
  FROM liked s JOIN featured f USING (subclass_id)
  WHERE s.customer_id IN (SELECT m.customer_id FROM loyalty_moves m JOIN shops h ON h.store_id = m.store_id
                          WHERE h.business_unit = 2 AND m.visit_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30')
    AND NOT EXISTS (SELECT 1 FROM bought p WHERE p.customer_id = s.customer_id AND p.subclass_id = f.subclass_id))
SELECT segment, customer_id, subclass_id, sku, brand_name, c.masked_doc, c.phone
FROM chosen JOIN ({_CONTACT_MSG}) c USING (customer_id)
"""

_FSUB = """
SELECT subclass_id, min(subclass_name) AS subclass_name FROM articles
WHERE article_id BETWEEN 100001 AND 100020 AND subclass_id IS NOT NULL
  AND coalesce(NOT (subclass_name ILIKE '%NO%ESPECIFICADO%'), true)
GROUP BY subclass_id
"""

_REACH = "SELECT customer_id, email, phone FROM members WHERE NOT opted_out AND (phone IS NOT NULL OR email IS NOT NULL)"

LAPSED_AUDIENCE_SQL = f"""
WITH pairs AS (
  SELECT s.customer_id, s.subclass_id, f.subclass_name, max(s.score) AS score
  FROM affinity_scores s JOIN ({_FSUB}) f USING (subclass_id)
  WHERE s.score >= 4 GROUP BY ALL),
ok AS (SELECT * FROM pairs WHERE customer_id IN (SELECT customer_id FROM ({_REACH}))
       AND customer_id NOT IN ({_VISIT_1M})),
rk AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, subclass_id) AS rn FROM ok)
SELECT rk.customer_id, rk.subclass_id, rk.subclass_name, rk.score, r.email, r.phone
FROM rk JOIN ({_REACH}) r USING (customer_id) WHERE rn = 1
"""

ACTIVE_AUDIENCE_SQL = f"""
WITH bought AS (
  SELECT DISTINCT m.customer_id, a.subclass_id
  FROM ticket_lines l JOIN loyalty_moves m ON l.ticket_id = m.ticket_id
  JOIN shops h ON h.store_id = m.store_id AND h.business_unit = 2
  JOIN articles a ON a.article_id = l.article_id AND a.subclass_id IS NOT NULL
  WHERE m.customer_id IS NOT NULL AND m.visit_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'),
pairs AS (
  SELECT DISTINCT s.customer_id, s.subclass_id, f.subclass_name
  FROM affinity_scores s JOIN ({_FSUB}) f USING (subclass_id)
  WHERE s.score = 5 AND s.customer_id IN ({_VISIT_1M})
    AND s.customer_id IN (SELECT customer_id FROM ({_REACH}))
    AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.subclass_id = s.subclass_id)),
rk AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY subclass_id) AS rn FROM pairs)
SELECT rk.customer_id, rk.subclass_id, rk.subclass_name, 5 AS score, r.email, r.phone
FROM rk JOIN ({_REACH}) r USING (customer_id) WHERE rn = 1
"""

DOMINANT_STORE_SQL = """
WITH sp AS (
  SELECT m.customer_id, l.store_id, h.store_code, sum(l.net_amount) AS spend
  FROM ticket_lines l JOIN loyalty_moves m ON l.ticket_id = m.ticket_id
  JOIN shops h ON h.store_id = l.store_id AND h.business_unit = 2
  JOIN articles a ON a.article_id = l.article_id AND a.section_id <> 42
  WHERE m.customer_id IS NOT NULL AND contains(m.movement_type, 'RP')
    AND l.sale_date BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
  GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, store_code) AS rn FROM sp)
SELECT customer_id, store_id, store_code, spend FROM rk WHERE rn = 1
"""

REGIONAL_WINBACK_SQL = f"""
WITH dom AS ({DOMINANT_STORE_SQL}),
c AS (SELECT customer_id FROM dom
      WHERE store_id IN (SELECT store_id FROM shops WHERE region_id = 3)
        AND customer_id IN (SELECT customer_id FROM ({_REACH}))
        AND customer_id NOT IN (SELECT m.customer_id FROM loyalty_moves m JOIN shops h ON h.store_id = m.store_id
                                WHERE h.business_unit = 2 AND m.customer_id IS NOT NULL
                                  AND m.visit_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30')
        AND customer_id NOT IN (SELECT customer_id FROM ({LAPSED_AUDIENCE_SQL}))
        AND customer_id NOT IN (SELECT customer_id FROM ({ACTIVE_AUDIENCE_SQL})))
SELECT c.customer_id, f.subclass_id, f.subclass_name, r.email, r.phone
FROM c JOIN ({_REACH}) r USING (customer_id) CROSS JOIN ({_FSUB}) f
"""

WINBACK_TIERS_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id FROM ({REGIONAL_WINBACK_SQL})),
lv AS (SELECT m.customer_id, max(m.visit_date) AS last_visit FROM loyalty_moves m
       JOIN shops h ON h.store_id = m.store_id AND h.business_unit = 2 GROUP BY ALL)
SELECT c.customer_id, lv.last_visit,
       CAST(CASE WHEN lv.last_visit IS NULL OR lv.last_visit < DATE '2024-07-01' THEN 12 ELSE 6 END AS INTEGER) AS tier
FROM c LEFT JOIN lv USING (customer_id)
"""

CAMPAIGN_ROWS_SQL = f"""
WITH u AS (
  SELECT 'lapsed' AS profile, customer_id, subclass_id, email, phone FROM ({LAPSED_AUDIENCE_SQL})
  UNION ALL SELECT 'active', customer_id, subclass_id, email, phone FROM ({ACTIVE_AUDIENCE_SQL})
  UNION ALL SELECT 'lapsed', customer_id, subclass_id, email, phone FROM ({REGIONAL_WINBACK_SQL}))
SELECT 'FLASH 27' AS campaign, DATE '2025-07-02' AS send_date, u.profile, u.customer_id, u.subclass_id,
       m.doc_type, m.doc_number, u.email, u.phone
FROM u LEFT JOIN members m USING (customer_id)
"""

RETROSPECTIVE_AUDIENCE_SQL = """
WITH skus AS (SELECT DISTINCT a.sku FROM promotions p JOIN articles a USING (article_id)
              WHERE a.sku IS NOT NULL AND p.start_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'),
subs AS (SELECT DISTINCT a.subclass_id
         FROM ticket_lines l JOIN loyalty_moves m ON l.ticket_id = m.ticket_id
         JOIN shops h ON h.store_id = m.store_id AND h.business_unit = 2
         JOIN articles a ON a.article_id = l.article_id AND a.subclass_id IS NOT NULL
         WHERE m.customer_id IS NOT NULL AND m.visit_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
           AND a.sku IN (SELECT sku FROM skus)),
pairs AS (SELECT DISTINCT customer_id, subclass_id FROM affinity_scores
          WHERE score = 5 AND subclass_id IN (SELECT subclass_id FROM subs)),
vis AS (SELECT DISTINCT m.customer_id FROM loyalty_moves m JOIN shops h ON h.store_id = m.store_id
        WHERE h.business_unit = 2 AND m.customer_id IS NOT NULL
          AND m.visit_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'),
bought AS (SELECT DISTINCT m.customer_id, a.subclass_id
           FROM ticket_lines l JOIN loyalty_moves m ON l.ticket_id = m.ticket_id
           JOIN shops h ON h.store_id = m.store_id AND h.business_unit = 2
           JOIN articles a ON a.article_id = l.article_id AND a.subclass_id IS NOT NULL
           WHERE m.customer_id IS NOT NULL AND m.visit_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30')
SELECT customer_id, subclass_id, 'lapsed' AS profile FROM pairs WHERE customer_id NOT IN (SELECT customer_id FROM vis)
UNION
SELECT customer_id, subclass_id, 'active' FROM pairs p WHERE customer_id IN (SELECT customer_id FROM vis)
  AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = p.customer_id AND b.subclass_id = p.subclass_id)
"""
