"""Shared building blocks: catalog, featured subclasses, customer purchases,
recent visitors and contactable members.

Every operator takes the ``Tables`` of one folder plus explicit parameters and
returns a lazy DataFrame; nothing here runs an action.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.dates import DateLike, add_months, between_days, lit_date, shift_days, to_date
from promolens.sources.tables import Tables

CATALOG_COLUMNS = [
    "article_id",
    "article_code",
    "sku",
    "article_name",
    "brand_id",
    "brand_name",
    "subclass_id",
    "subclass_name",
    "class_id",
    "class_name",
    "dept_id",
    "dept_name",
    "group_id",
    "group_name",
]

# Placeholder first names that mark a member without a real identity.
PLACEHOLDER_NAMES = ["No Disponible", "No disponible", "N A"]
# The birth date that, together with the first placeholder name, still counts as a valid identity.
PLACEHOLDER_BIRTH_DATE = "1919-01-01"
# Subclasses whose name matches this pattern (case-insensitive) are "not specified".
UNSPECIFIED_SUBCLASS = "%NO%ESPECIFICADO%"


def articles_in(t: Tables, featured) -> DataFrame:
    """Article rows of a featured list: article ids, or a frame that names the articles by
    ``article_id``, ``article_code`` or ``sku`` (the first of these that it has)."""
    if isinstance(featured, DataFrame):
        key = next(c for c in ("article_id", "article_code", "sku") if c in featured.columns)
        return t.articles.join(featured.select(key).distinct(), key, "left_semi")
    return t.articles.where(F.col("article_id").isin(list(featured)))


def stores_in_unit(t: Tables, business_unit: int | None) -> DataFrame:
    shops = t.shops
    if business_unit is not None:
        shops = shops.where(F.col("business_unit") == business_unit)
    return shops


def subclass_names(t: Tables) -> DataFrame:
    """One name per subclass id: the smallest name articles give it."""
    return (
        t.articles.where(F.col("subclass_id").isNotNull())
        .groupBy("subclass_id")
        .agg(F.min("subclass_name").alias("subclass_name"))
    )


def article_catalog(t: Tables, skus: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Articles with brand and hierarchy names; articles without a hierarchy drop out."""
    a = t.articles.where(F.col("subclass_id").isNotNull())
    if skus is not None:
        if isinstance(skus, DataFrame):
            a = a.join(skus.select("sku").distinct(), "sku", "left_semi")
        else:
            a = a.where(F.col("sku").isin(list(skus)))
    return a.select(CATALOG_COLUMNS)


def featured_subclasses(
    t: Tables,
    featured,
    exclude_names: Iterable[str] = (),
    exclude_pattern: str | None = UNSPECIFIED_SUBCLASS,
) -> DataFrame:
    """Distinct subclasses of the featured articles, minus unspecified ones."""
    a = articles_in(t, featured).where(F.col("subclass_id").isNotNull())
    names = list(exclude_names)
    if names:
        a = a.where(~F.col("article_name").isin(names))
    if exclude_pattern:
        a = a.where(F.coalesce(~F.col("subclass_name").ilike(exclude_pattern), F.lit(True)))
    return a.groupBy("subclass_id").agg(F.min("subclass_name").alias("subclass_name"))


def customer_purchases(
    t: Tables,
    start: DateLike | None,
    end: DateLike | None,
    date_column: str = "visit_date",
    business_unit: int | None = 2,
    movement_like: str | None = None,
    movement_ilike: str | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Sale lines attributed to loyalty customers through the ticket.

    One row per (line, movement) pair, so a ticket with two movements repeats its
    lines unless ``dedupe`` first reduces movements to distinct (ticket, customer).
    ``store_id`` is the movement's store; the business-unit test applies to it.
    """
    moves = t.loyalty_moves.where(F.col("customer_id").isNotNull())
    lines = t.ticket_lines
    if date_column == "visit_date":
        if start is not None:
            moves = moves.where(F.col("visit_date") >= lit_date(start))
        if end is not None:
            moves = moves.where(F.col("visit_date") <= lit_date(end))
    elif date_column == "sale_date":
        if start is not None:
            lines = lines.where(F.col("sale_date") >= lit_date(start))
        if end is not None:
            lines = lines.where(F.col("sale_date") <= lit_date(end))
    else:
        raise ValueError(f"date_column must be visit_date or sale_date, not {date_column!r}")
    if movement_like is not None:
        moves = moves.where(F.col("movement_type").like(movement_like))
    if movement_ilike is not None:
        moves = moves.where(F.col("movement_type").ilike(movement_ilike))
    if business_unit is not None:
        moves = moves.join(stores_in_unit(t, business_unit).select("store_id"), "store_id", "left_semi")
    moves = moves.select("ticket_id", "customer_id", "store_id", "visit_date")
    if dedupe:
        moves = moves.groupBy("ticket_id", "customer_id").agg(
            F.min("store_id").alias("store_id"), F.min("visit_date").alias("visit_date")
        )
    arts = t.articles.where(F.col("subclass_id").isNotNull()).select("article_id", "subclass_id")
    joined = (
        lines.select("ticket_id", "article_id", "sale_date", "units", "net_amount", "unit_cost")
        .join(moves, "ticket_id")
        .join(arts, "article_id")
    )
    return joined.select(
        "customer_id",
        "ticket_id",
        "store_id",
        "visit_date",
        "sale_date",
        "article_id",
        "subclass_id",
        "units",
        "net_amount",
        (F.col("net_amount") - F.col("units") * F.col("unit_cost")).alias("margin"),
    )


def visits_between(t: Tables, first: DateLike, last: DateLike, business_unit: int | None = 2) -> DataFrame:
    """Distinct (customer, day) with a loyalty movement in the unit between two days."""
    moves = t.loyalty_moves.where(F.col("customer_id").isNotNull() & between_days("visit_date", first, last))
    if business_unit is not None:
        moves = moves.join(stores_in_unit(t, business_unit).select("store_id"), "store_id", "left_semi")
    return moves.select("customer_id", "visit_date").distinct()


def recent_visitors(t: Tables, as_of: DateLike, months: int = 1, business_unit: int | None = 2) -> DataFrame:
    """Distinct customers with a movement in the unit from ``as_of - months`` to the day before ``as_of``."""
    first = add_months(as_of, -months)
    last = shift_days(as_of, -1)
    return visits_between(t, first, last, business_unit).select("customer_id").distinct()


def valid_identity() -> Column:
    name = F.col("first_name")
    placeholder = name.isin(PLACEHOLDER_NAMES)
    excused = (name == PLACEHOLDER_NAMES[0]) & (F.col("birth_date") == F.lit(to_date(PLACEHOLDER_BIRTH_DATE)))
    return ~placeholder | F.coalesce(excused, F.lit(False))


def reachable(channel: str) -> Column:
    """Channel test: ``messaging`` (phone and flag), ``either`` (phone or email) or ``any``."""
    if channel == "messaging":
        return F.col("phone").isNotNull() & F.coalesce(F.col("has_messaging"), F.lit(False))
    if channel == "either":
        return F.col("phone").isNotNull() | F.col("email").isNotNull()
    if channel == "any":
        return F.lit(True)
    raise ValueError(f"unknown channel {channel!r}")


def masked_document() -> Column:
    prefix = F.when(F.col("doc_type") == "C", F.lit("CI:")).otherwise(F.lit("Doc."))
    return F.concat(prefix, F.expr("right(doc_number, 4)"))


def contactable(t: Tables, channel: str = "messaging", valid_identity_only: bool = True) -> DataFrame:
    """Members who may be contacted on a channel, with a masked document.

    Opted-out members are never contactable. Phones of members without the
    messaging flag are blanked.
    """
    m = t.members.where(~F.coalesce(F.col("opted_out"), F.lit(False)) & reachable(channel))
    if valid_identity_only:
        m = m.where(valid_identity())
    return m.select(
        "customer_id",
        "first_name",
        masked_document().alias("masked_doc"),
        F.when(F.coalesce(F.col("has_messaging"), F.lit(False)), F.col("phone")).alias("phone"),
        "email",
    )


def reachable_members(t: Tables) -> DataFrame:
    """Members not opted out with a phone or an email: the weekly audiences' contact rule."""
    return t.members.where(
        ~F.coalesce(F.col("opted_out"), F.lit(False)) & (F.col("phone").isNotNull() | F.col("email").isNotNull())
    ).select("customer_id", "email", "phone")


ARTICLE_CATALOG_SQL = """
SELECT article_id, article_code, sku, article_name, brand_id, brand_name, subclass_id, subclass_name,
       class_id, class_name, dept_id, dept_name, group_id, group_name
FROM articles WHERE subclass_id IS NOT NULL
"""

FEATURED_SUBCLASSES_SQL = """
SELECT subclass_id, min(subclass_name) AS subclass_name
FROM articles
WHERE article_id BETWEEN 100001 AND 100020 AND subclass_id IS NOT NULL
  AND coalesce(NOT (subclass_name ILIKE '%NO%ESPECIFICADO%'), true)
GROUP BY subclass_id
"""

CUSTOMER_PURCHASES_SQL = """
SELECT m.customer_id, m.ticket_id, m.store_id, m.visit_date, l.sale_date, l.article_id, a.subclass_id,
       l.units, l.net_amount, l.net_amount - l.units * l.unit_cost AS margin
FROM ticket_lines l
JOIN loyalty_moves m ON l.ticket_id = m.ticket_id
JOIN shops s ON s.store_id = m.store_id AND s.business_unit = 2
JOIN articles a ON a.article_id = l.article_id AND a.subclass_id IS NOT NULL
WHERE m.customer_id IS NOT NULL AND m.visit_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""

RECENT_VISITORS_SQL = """
SELECT DISTINCT m.customer_id
FROM loyalty_moves m JOIN shops s ON s.store_id = m.store_id AND s.business_unit = 2
WHERE m.customer_id IS NOT NULL AND m.visit_date >= DATE '2025-06-01' AND m.visit_date < DATE '2025-07-01'
"""

CONTACTABLE_SQL = """
SELECT customer_id, first_name,
       (CASE WHEN doc_type = 'C' THEN 'CI:' ELSE 'Doc.' END) || right(doc_number, 4) AS masked_doc,
       CASE WHEN has_messaging THEN phone END AS phone, email
FROM members
WHERE NOT opted_out AND phone IS NOT NULL AND has_messaging
  AND (first_name NOT IN ('No Disponible', 'No disponible', 'N A')
       OR (first_name = 'No Disponible' AND birth_date = DATE '1919-01-01'))
"""
