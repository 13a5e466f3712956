"""Campaign measurement: reach, return, conversion, attributed sales and basket size.

Audiences come from the campaign ledger (``campaign_audience``), so one job
measures every campaign at once, keyed by (campaign, send_date, profile). The
campaign window is ``send_date`` to ``send_date + window_days - 1``.

Activity is matched to an audience through (customer, day) keys: each audience
row is spread over its window days and joined on customer and day. Loyalty
movements are first cut to those keys, so the join with the ticket lines only
carries movements inside some campaign window, and no customer's whole history
(such as a shared card's) ever lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.dates import DateLike, lit_date
from promolens.functions.median import exact_median
from promolens.functions.numeric import half_even, int_pct, round_pct, scaled
from promolens.operators.audiences import DOMINANT_STORE_SQL, dominant_store
from promolens.operators.core import subclass_names
from promolens.sources.tables import Tables

CAMPAIGN_KEYS = ["campaign", "send_date", "profile"]
AUDIENCE_KEYS = ["campaign", "send_date", "profile", "customer_id", "subclass_id"]


def campaign_audience(t: Tables, campaigns: Sequence[str] | None = None) -> DataFrame:
    """Distinct ledger rows of every campaign, or of those named (exactly), with the subclass name."""
    aud = t.campaign_ledger.select(*AUDIENCE_KEYS).distinct()
    if campaigns is not None:
        aud = aud.where(F.col("campaign").isin(list(campaigns)))
    return aud.join(subclass_names(t), "subclass_id", "left").select(*AUDIENCE_KEYS, "subclass_name")


def campaign_reach(audience: DataFrame) -> DataFrame:
    """Audience rows and distinct customers per campaign and profile, plus profile 'all'."""
    aud = audience.select(*AUDIENCE_KEYS).distinct()
    per = aud.groupBy(*CAMPAIGN_KEYS).agg(
        F.count(F.lit(1)).alias("audience_rows"), F.count_distinct("customer_id").alias("customers")
    )
    overall = aud.groupBy("campaign", "send_date").agg(
        F.lit("all").alias("profile"),
        F.count(F.lit(1)).alias("audience_rows"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return per.unionByName(overall)


def _window_days(df: DataFrame, window_days: int, column: str = "day") -> DataFrame:
    return df.withColumn(column, F.explode(F.sequence("send_date", F.date_add("send_date", window_days - 1))))


def _movements_on(t: Tables, keys: DataFrame, business_unit: int | None) -> DataFrame:
    """Loyalty movements whose (customer, visit day) is one of ``keys`` (customer_id, day)."""
    moves = t.loyalty_moves.where(F.col("customer_id").isNotNull())
    if business_unit is not None:
        moves = moves.join(
            t.shops.where(F.col("business_unit") == business_unit).select("store_id"), "store_id", "left_semi"
        )
    k = keys.select("customer_id", F.col("day").alias("visit_date")).distinct()
    return moves.join(k, ["customer_id", "visit_date"], "left_semi").select("ticket_id", "customer_id", "visit_date")


def _purchases_on(t: Tables, keys: DataFrame, business_unit: int | None) -> DataFrame:
    """Customer purchase lines (as in customer_purchases) on the given (customer, day) keys."""
    moves = _movements_on(t, keys, business_unit)
    arts = t.articles.where(F.col("subclass_id").isNotNull()).select("article_id", "subclass_id")
    lines = t.ticket_lines.select("ticket_id", "article_id", "units", "net_amount", "unit_cost")
    return (
        lines.join(moves, "ticket_id")
        .join(arts, "article_id")
        .select(
            "customer_id",
            F.col("visit_date").alias("day"),
            "ticket_id",
            "subclass_id",
            "net_amount",
            (F.col("net_amount") - F.col("units") * F.col("unit_cost")).alias("margin"),
        )
    )


def _contacted(audience: DataFrame) -> DataFrame:
    return audience.groupBy(*CAMPAIGN_KEYS).agg(F.count_distinct("customer_id").alias("contacted"))


def _customer_days(audience: DataFrame, window_days: int) -> DataFrame:
    return _window_days(audience.select(*CAMPAIGN_KEYS, "customer_id").distinct(), window_days)


def return_rate(t: Tables, audience: DataFrame, window_days: int = 7, business_unit: int = 2) -> DataFrame:
    """Contacted customers with any movement in the unit within the window, and their share."""
    days = _customer_days(audience, window_days)
    visits = _movements_on(t, days, business_unit).select("customer_id", F.col("visit_date").alias("day")).distinct()
    returned = (
        days.join(visits, ["customer_id", "day"], "left_semi")
        .groupBy(*CAMPAIGN_KEYS)
        .agg(F.count_distinct("customer_id").alias("returned"))
    )
    out = _contacted(audience).join(returned, CAMPAIGN_KEYS, "left").withColumn(
        "returned", F.coalesce("returned", F.lit(0)).cast("long")
    )
    return out.select(*CAMPAIGN_KEYS, "contacted", "returned", int_pct("returned", "contacted").alias("return_pct"))


def _bought_subclasses(t: Tables, audience: DataFrame, window_days: int, match: str) -> DataFrame:
    """(campaign keys, customer, subclass) bought by contacted customers in the window, any store.

    ``match="any"`` keeps any subclass of the campaign profile; ``"pair"`` only the
    subclass the customer was contacted for.
    """
    days = _customer_days(audience, window_days)
    bought = _purchases_on(t, days, None).select("customer_id", "day", "subclass_id").distinct()
    hits = days.join(bought, ["customer_id", "day"]).select(*CAMPAIGN_KEYS, "customer_id", "subclass_id").distinct()
    if match == "any":
        subs = audience.select(*CAMPAIGN_KEYS, "subclass_id").distinct()
        return hits.join(subs, [*CAMPAIGN_KEYS, "subclass_id"], "left_semi")
    if match == "pair":
        return hits.join(audience.select(*AUDIENCE_KEYS), AUDIENCE_KEYS, "left_semi")
    raise ValueError(f"match must be any or pair, not {match!r}")


def conversion_rate(t: Tables, audience: DataFrame, window_days: int = 7, match: str = "any") -> DataFrame:
    """Contacted customers who bought a subclass of their campaign profile (``any``) or
    their own contacted subclass (``pair``) in the window, in any store."""
    buyers = (
        _bought_subclasses(t, audience, window_days, match)
        .groupBy(*CAMPAIGN_KEYS)
        .agg(F.count_distinct("customer_id").alias("buyers"))
    )
    out = _contacted(audience).join(buyers, CAMPAIGN_KEYS, "left").withColumn(
        "buyers", F.coalesce("buyers", F.lit(0)).cast("long")
    )
    return out.select(*CAMPAIGN_KEYS, "contacted", "buyers", int_pct("buyers", "contacted").alias("conversion_pct"))


def conversion_by_subclass(
    t: Tables, audience: DataFrame, window_days: int = 7, match: str = "any", top: int | None = None
) -> DataFrame:
    """Per campaign, profile and subclass: buyers of the subclass among the contacted
    against customers contacted for it. Subclasses without buyers drop out."""
    contacted = audience.groupBy(*CAMPAIGN_KEYS, "subclass_id").agg(
        F.count_distinct("customer_id").alias("contacted")
    )
    buyers = (
        _bought_subclasses(t, audience, window_days, match)
        .groupBy(*CAMPAIGN_KEYS, "subclass_id")
        .agg(F.count_distinct("customer_id").alias("buyers"))
    )
    out = buyers.join(contacted, [*CAMPAIGN_KEYS, "subclass_id"]).select(
        *CAMPAIGN_KEYS, "subclass_id", "buyers", "contacted", int_pct("buyers", "contacted").alias("conversion_pct")
    )
    if top is not None:
        w = Window.partitionBy(*CAMPAIGN_KEYS).orderBy(
            F.col("conversion_pct").desc(), F.col("buyers").desc(), F.col("subclass_id").asc()
        )
        out = out.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top).drop("_rn")
    return out


def attributed_sales(
    t: Tables,
    audience: DataFrame,
    window_days: int = 7,
    match: str = "pair",
    scale: int = 1000,
    business_unit: int = 2,
) -> DataFrame:
    """Net sales and margin (in thousands) bought in the unit within the window on the
    contacted (customer, subclass) pairs, compared as two columns."""
    days = _customer_days(audience, window_days)
    lines = days.join(_purchases_on(t, days, business_unit), ["customer_id", "day"])
    if match == "pair":
        lines = lines.join(audience.select(*AUDIENCE_KEYS).distinct(), AUDIENCE_KEYS, "left_semi")
    elif match == "any":
        subs = audience.select(*CAMPAIGN_KEYS, "subclass_id").distinct()
        lines = lines.join(subs, [*CAMPAIGN_KEYS, "subclass_id"], "left_semi")
    else:
        raise ValueError(f"match must be any or pair, not {match!r}")
    sums = lines.groupBy(*CAMPAIGN_KEYS).agg(F.sum("net_amount").alias("n"), F.sum("margin").alias("m"))
    out = audience.select(*CAMPAIGN_KEYS).distinct().join(sums, CAMPAIGN_KEYS, "left")
    return out.select(
        *CAMPAIGN_KEYS,
        F.coalesce(scaled("n", scale), F.lit(0)).cast("long").alias("net_k"),
        F.coalesce(scaled("m", scale), F.lit(0)).cast("long").alias("margin_k"),
    )


def customer_results(t: Tables, audience: DataFrame, window_days: int = 7, business_unit: int = 2) -> DataFrame:
    """What each contacted customer did within the window, one row per campaign, profile and customer.

    ``returned``: any movement in the unit. ``bought``: any subclass of the campaign profile, in
    any store. ``net`` and ``margin``: purchases in the unit of the subclasses that the customer was
    contacted for. Movements and ticket lines are matched once for all four, so that
    results can then be split in any way.
    """
    days = _customer_days(audience, window_days)
    unit = t.shops.where(F.col("business_unit") == business_unit).select("store_id", F.lit(True).alias("in_unit"))
    moves = (
        t.loyalty_moves.select("ticket_id", "customer_id", "store_id", F.col("visit_date").alias("day"))
        .join(days.select("customer_id", "day").distinct(), ["customer_id", "day"], "left_semi")
        .join(unit, "store_id", "left")
        .select("ticket_id", "customer_id", "day", F.coalesce("in_unit", F.lit(False)).alias("in_unit"))
    )
    visits = moves.where("in_unit").select("customer_id", "day").distinct()
    returned = days.join(visits, ["customer_id", "day"]).select(*CAMPAIGN_KEYS, "customer_id").distinct()

    articles = t.articles.where(F.col("subclass_id").isNotNull()).select("article_id", "subclass_id")
    lines = t.ticket_lines.select("ticket_id", "article_id", "units", "net_amount", "unit_cost")
    margin = F.col("net_amount") - F.col("units") * F.col("unit_cost")
    bought = lines.join(moves, "ticket_id").join(articles, "article_id")
    bought = bought.groupBy("customer_id", "day", "subclass_id").agg(
        F.sum(F.when(F.col("in_unit"), F.col("net_amount"))).alias("net"), F.sum(F.when(F.col("in_unit"), margin)).alias("margin")
    )
    offered = audience.select(*CAMPAIGN_KEYS, "subclass_id").distinct()
    contacted_for = audience.select(*AUDIENCE_KEYS).distinct().withColumn("own", F.lit(True))
    sales = (
        days.join(bought, ["customer_id", "day"])
        .join(offered, [*CAMPAIGN_KEYS, "subclass_id"], "left_semi")
        .join(contacted_for, AUDIENCE_KEYS, "left")
        .groupBy(*CAMPAIGN_KEYS, "customer_id")
        .agg(F.sum(F.when(F.col("own"), F.col("net"))).alias("net"), F.sum(F.when(F.col("own"), F.col("margin"))).alias("margin"))
    )
    keys = [*CAMPAIGN_KEYS, "customer_id"]
    return (
        audience.select(*keys)
        .distinct()
        .join(returned.withColumn("returned", F.lit(True)), keys, "left")
        .join(sales.withColumn("bought", F.lit(True)), keys, "left")
        .select(*keys, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("returned", "bought")], "net", "margin")
    )


def campaign_results_by_region(
    t: Tables, audience: DataFrame, as_of: DateLike, window_days: int = 7, business_unit: int = 2
) -> DataFrame:
    """Campaign results split by the region of each customer's dominant store.

    Customers without a dominant store have a null region. Customers count in one region
    each, so contacted, returned and buyers add up to the campaign's own results.
    """
    regions = dominant_store(t, as_of).join(t.shops.select("store_id", "region_id"), "store_id").select("customer_id", "region_id")
    names = t.shops.groupBy("region_id").agg(F.min("region_name").alias("region_name"))
    split = (
        customer_results(t, audience, window_days, business_unit)
        .join(regions, "customer_id", "left")
        .groupBy(*CAMPAIGN_KEYS, "region_id")
        .agg(
            F.count(F.lit(1)).alias("contacted"),
            F.count_if("returned").alias("returned"),
            F.count_if("bought").alias("buyers"),
            F.coalesce(scaled(F.sum("net"), 1000), F.lit(0)).cast("long").alias("net_k"),
            F.coalesce(scaled(F.sum("margin"), 1000), F.lit(0)).cast("long").alias("margin_k"),
        )
    )
    return split.join(names, "region_id", "left").select(
        *CAMPAIGN_KEYS,
        "region_id",
        "region_name",
        "contacted",
        "returned",
        int_pct("returned", "contacted").alias("return_pct"),
        "buyers",
        int_pct("buyers", "contacted").alias("conversion_pct"),
        "net_k",
        "margin_k",
    )


def campaign_scorecard(t: Tables, audience: DataFrame, window_days: int = 7, business_unit: int = 2) -> DataFrame:
    """One scorecard per campaign: sales and margin (millions), tickets and customers
    (thousands) and subclasses bought by its contacted customers in its subclasses,
    dated by the sale day, through movements in the unit."""
    keys = ["campaign", "send_date"]
    days = _window_days(audience.select(*keys, "customer_id").distinct(), window_days)
    customers = days.select("customer_id").distinct()
    moves = t.loyalty_moves.join(customers, "customer_id", "left_semi").join(
        t.shops.where(F.col("business_unit") == business_unit).select("store_id"), "store_id", "left_semi"
    )
    arts = t.articles.where(F.col("subclass_id").isNotNull()).select("article_id", "subclass_id")
    lines = (
        t.ticket_lines.select("ticket_id", "article_id", "sale_date", "units", "net_amount", "unit_cost")
        .join(days.select(F.col("day").alias("sale_date")).distinct(), "sale_date", "left_semi")
        .join(moves.select("ticket_id", "customer_id"), "ticket_id")
        .join(arts, "article_id")
    )
    matched = lines.join(
        days.withColumnRenamed("day", "sale_date"), ["customer_id", "sale_date"]
    ).join(audience.select(*keys, "subclass_id").distinct(), [*keys, "subclass_id"], "left_semi")
    g = matched.groupBy(*keys).agg(
        F.sum("net_amount").alias("n"),
        F.sum(F.col("net_amount") - F.col("units") * F.col("unit_cost")).alias("m"),
        F.count_distinct("ticket_id").alias("tk"),
        F.count_distinct("customer_id").alias("cu"),
        F.count_distinct("subclass_id").alias("subclasses"),
    )
    out = audience.select(*keys).distinct().join(g, keys, "left")
    return out.select(
        *keys,
        F.coalesce(scaled("n", 1_000_000, 2), F.lit(0.0)).alias("sales_m"),
        F.coalesce(scaled("m", 1_000_000, 2), F.lit(0.0)).alias("margin_m"),
        F.coalesce(F.bround(F.col("tk") / 1000.0, 1), F.lit(0.0)).alias("tickets_k"),
        F.coalesce(F.bround(F.col("cu") / 1000.0, 1), F.lit(0.0)).alias("customers_k"),
        F.coalesce("subclasses", F.lit(0)).cast("long").alias("subclasses"),
    )


def sku_campaigns(t: Tables, first_start_from: DateLike, first_start_to: DateLike) -> tuple[DataFrame, DataFrame]:
    """Promotion events taken as SKU campaigns.

    Returns (campaigns, campaign_skus): one campaign per event whose earliest start
    lies in the range, labelled with its name and dated from its earliest start
    to its latest end, and the non-null SKUs of its articles.
    """
    events = (
        t.promotions.groupBy("event_id")
        .agg(
            F.min("event_name").alias("label"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
        )
        .where(F.col("start_date").between(lit_date(first_start_from), lit_date(first_start_to)))
    )
    skus = (
        t.promotions.select("event_id", "article_id")
        .join(events.select("event_id"), "event_id", "left_semi")
        .join(t.articles.where(F.col("sku").isNotNull()).select("article_id", "sku"), "article_id")
        .select("event_id", "sku")
        .distinct()
    )
    return events, skus


def _campaign_lines(t: Tables, campaigns: DataFrame, campaign_skus: DataFrame) -> DataFrame:
    """(event, line) pairs: lines of a campaign SKU's article sold within the campaign dates."""
    arts = (
        campaign_skus.join(t.articles.select("article_id", "sku"), "sku")
        .select("event_id", "article_id")
        .distinct()
        .join(campaigns.select("event_id", "start_date", "end_date"), "event_id")
    )
    return (
        t.ticket_lines.select("ticket_id", "article_id", "sale_date", "units", "net_amount", "unit_cost")
        .join(arts, "article_id")
        .where(F.col("sale_date").between(F.col("start_date"), F.col("end_date")))
    )


def _loyalty_tickets(t: Tables) -> DataFrame:
    return t.loyalty_moves.where(F.col("customer_id").isNotNull()).select("ticket_id", "customer_id")


def _median_baskets(t: Tables, qualifying: DataFrame, name: str) -> DataFrame:
    """Per event: qualifying tickets and the rounded exact median of their whole-ticket net value.

    Ticket totals are summed over every line of the ticket; the median then runs
    on (event, total) counts, so its state grows with distinct totals.
    """
    q = qualifying.select("event_id", "ticket_id").distinct()
    totals = (
        t.ticket_lines.select("ticket_id", "net_amount")
        .join(q.select("ticket_id").distinct(), "ticket_id", "left_semi")
        .groupBy("ticket_id")
        .agg(F.sum("net_amount").alias("basket"))
    )
    per = q.join(totals, "ticket_id").groupBy("event_id", "basket").agg(F.count(F.lit(1)).alias("n"))
    tickets = per.groupBy("event_id").agg(F.sum("n").alias("tickets"))
    median = exact_median(per, ["event_id"], "basket", weight="n", name="_m")
    return tickets.join(median, "event_id").select(
        "event_id", "tickets", F.bround("_m", 0).cast("long").alias(name)
    )


def median_basket(t: Tables, campaigns: DataFrame, campaign_skus: DataFrame, loyalty_only: bool = False) -> DataFrame:
    """Median value of whole tickets that contained a campaign SKU during the campaign."""
    q = _campaign_lines(t, campaigns, campaign_skus).select("event_id", "ticket_id")
    if loyalty_only:
        q = q.join(_loyalty_tickets(t).select("ticket_id"), "ticket_id", "left_semi")
    m = _median_baskets(t, q, "median_basket")
    return campaigns.select("event_id", "label").join(m, "event_id").select(
        "event_id", "label", F.col("tickets").cast("long").alias("tickets"), "median_basket"
    )


def compare_campaigns(t: Tables, campaigns: DataFrame, campaign_skus: DataFrame) -> DataFrame:
    """Side-by-side campaign results for all shoppers and for loyalty members."""
    lines = _campaign_lines(t, campaigns, campaign_skus).withColumn(
        "margin", F.col("net_amount") - F.col("units") * F.col("unit_cost")
    )
    loyal = _loyalty_tickets(t)
    all_ = lines.groupBy("event_id").agg(
        F.sum("net_amount").alias("sales"),
        F.sum("margin").alias("margin"),
        F.count_distinct("ticket_id").alias("tickets"),
    )
    loyal_lines = lines.join(loyal.select("ticket_id"), "ticket_id", "left_semi")
    lo = loyal_lines.groupBy("event_id").agg(
        F.sum("net_amount").alias("loyalty_sales"),
        F.sum("margin").alias("loyalty_margin"),
        F.count_distinct("ticket_id").alias("loyalty_tickets"),
    )
    members = (
        loyal_lines.select("event_id", "ticket_id")
        .distinct()
        .join(loyal, "ticket_id")
        .groupBy("event_id")
        .agg(F.count_distinct("customer_id").alias("members"))
    )
    q = lines.select("event_id", "ticket_id")
    med = _median_baskets(t, q, "median_basket").drop("tickets")
    lmed = _median_baskets(t, q.join(loyal.select("ticket_id"), "ticket_id", "left_semi"), "loyalty_median_basket").drop(
        "tickets"
    )
    out = (
        campaigns.select("event_id", "label")
        .join(all_, "event_id", "left")
        .join(lo, "event_id", "left")
        .join(members, "event_id", "left")
        .join(med, "event_id", "left")
        .join(lmed, "event_id", "left")
    )
    return out.select(
        "event_id",
        "label",
        "sales",
        "margin",
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        "loyalty_sales",
        "loyalty_margin",
        F.coalesce("loyalty_tickets", F.lit(0)).cast("long").alias("loyalty_tickets"),
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        "median_basket",
        "loyalty_median_basket",
    )


def regional_cohort(t: Tables, stores: DataFrame, as_of: DateLike, months: int = 6, business_unit: int = 2) -> DataFrame:
    """Ledger rows (distinct) of customers whose dominant store over ``months`` is in ``stores``."""
    dom = dominant_store(t, as_of, months, business_unit).join(stores.select("store_id"), "store_id", "left_semi")
    aud = t.campaign_ledger.select(*AUDIENCE_KEYS).distinct()
    return aud.join(dom.select("customer_id"), "customer_id", "left_semi").select(*AUDIENCE_KEYS)


def _cohort_lines(
    t: Tables, customers: DataFrame, business_unit: int, pattern: str, first=None, last=None
) -> DataFrame:
    moves = t.loyalty_moves.where(F.col("movement_type").ilike(f"%{pattern}%")).join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    if first is not None:
        moves = moves.where(F.col("visit_date").between(lit_date(first), lit_date(last)))
    moves = moves.join(
        t.shops.where(F.col("business_unit") == business_unit).select("store_id"), "store_id", "left_semi"
    ).select("ticket_id", "customer_id", "visit_date")
    return t.ticket_lines.select("ticket_id", "article_id", "units", "net_amount", "gross_amount", "unit_cost").join(
        moves, "ticket_id"
    )


def cohort_behaviour(
    t: Tables, cohort: DataFrame, year: int, business_unit: int = 2, pattern: str = "rp"
) -> DataFrame:
    """Monthly spending of a customer cohort: exact medians of spend and tickets per
    customer-month (idle months are not zeros), the median of those monthly medians and
    the truncated overall margin percentage."""
    lines = _cohort_lines(t, cohort, business_unit, pattern, f"{year}-01-01", f"{year}-12-31")
    cm = lines.groupBy("customer_id", F.date_format("visit_date", "yyyy-MM").alias("month")).agg(
        F.sum("gross_amount").cast("double").alias("spend"), F.count_distinct("ticket_id").alias("tickets")
    )
    # Tickets per customer-month take few distinct values, so percentile's value
    # map stays small even for a month of every customer; spend needs two passes.
    monthly = (
        cm.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.median(F.col("tickets").cast("double")).alias("median_tickets"),
        )
        .join(exact_median(cm, ["month"], "spend", name="median_spend"), "month")
        .select("month", "customers", "median_spend", "median_tickets")
    )
    overall = monthly.agg(F.median("median_spend")).scalar()
    costed = lines.where(F.col("unit_cost").isNotNull())
    margin = costed.agg(
        F.try_divide(
            (F.sum("net_amount") - F.sum(F.col("units") * F.col("unit_cost"))) * F.lit(100),
            F.sum("net_amount"),
        ).cast("long")
    ).scalar()
    return monthly.select(
        "month",
        "customers",
        "median_spend",
        "median_tickets",
        overall.cast("double").alias("overall_median_spend"),
        margin.alias("margin_pct"),
    )


def post_contact_response(
    t: Tables, contacts: DataFrame, since: DateLike, business_unit: int = 2, pattern: str = "rp"
) -> DataFrame:
    """Per profile: contacts, customers, days on which a contacted customer bought the
    contacted subclass strictly after the contact, buyers, and customers with any purchase
    since ``since``, with rounded percentages."""
    lines = _cohort_lines(t, contacts, business_unit, pattern)
    arts = t.articles.where(F.col("subclass_id").isNotNull()).select("article_id", "subclass_id")
    sub_days = lines.join(arts, "article_id").select("customer_id", "subclass_id", "visit_date").distinct()
    c = contacts.select(*AUDIENCE_KEYS)
    days = (
        c.join(sub_days, ["customer_id", "subclass_id"])
        .where(F.col("visit_date") > F.col("send_date"))
        .groupBy(*AUDIENCE_KEYS)
        .agg(F.count(F.lit(1)).alias("d"))
    )
    since_buyers = lines.where(F.col("visit_date") >= lit_date(since)).select("customer_id").distinct()
    base = c.groupBy("profile").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_distinct("customer_id").alias("customers")
    )
    resp = days.groupBy("profile").agg(
        F.sum("d").alias("purchase_days"), F.count_distinct("customer_id").alias("buyers")
    )
    sinc = (
        c.select("profile", "customer_id")
        .distinct()
        .join(since_buyers, "customer_id", "left_semi")
        .groupBy("profile")
        .agg(F.count(F.lit(1)).alias("since_buyers"))
    )
    out = base.join(resp, "profile", "left").join(sinc, "profile", "left")
    z = F.lit(0)
    out = out.select(
        "profile",
        "contacts",
        "customers",
        F.coalesce("purchase_days", z).cast("long").alias("purchase_days"),
        F.coalesce("buyers", z).cast("long").alias("buyers"),
        F.coalesce("since_buyers", z).cast("long").alias("since_buyers"),
    )
    return out.select(
        "*",
        round_pct("purchase_days", "contacts").alias("days_pct"),
        round_pct("buyers", "customers").alias("buyers_pct"),
        round_pct("since_buyers", "customers").alias("since_pct"),
    )


_AUD = """
SELECT DISTINCT campaign, send_date, profile, customer_id, subclass_id FROM campaign_ledger
"""

CAMPAIGN_AUDIENCE_SQL = f"""
SELECT a.*, n.subclass_name FROM ({_AUD}) a
LEFT JOIN (SELECT subclass_id, min(subclass_name) AS subclass_name FROM articles
           WHERE subclass_id IS NOT NULL GROUP BY ALL) n USING (subclass_id)
"""

CAMPAIGN_REACH_SQL = f"""
SELECT campaign, send_date, profile, count(*) AS audience_rows, count(DISTINCT customer_id) AS customers
FROM ({_AUD}) GROUP BY ALL
UNION ALL
SELECT campaign, send_date, 'all', count(*), count(DISTINCT customer_id) FROM ({_AUD}) GROUP BY ALL
"""

RETURN_RATE_SQL = f"""
WITH c AS (SELECT campaign, send_date, profile, count(DISTINCT customer_id) AS contacted FROM ({_AUD}) GROUP BY ALL),
r AS (SELECT a.campaign, a.send_date, a.profile, count(DISTINCT a.customer_id) AS returned
      FROM ({_AUD}) a WHERE EXISTS (
        SELECT 1 FROM loyalty_moves m JOIN shops h ON h.store_id = m.store_id AND h.business_unit = 2
        WHERE m.customer_id = a.customer_id AND m.visit_date BETWEEN a.send_date AND a.send_date + 6)
      GROUP BY ALL)
SELECT c.campaign, c.send_date, c.profile, c.contacted, coalesce(r.returned, 0) AS returned,
       coalesce(r.returned, 0) * 100 // c.contacted AS return_pct
FROM c LEFT JOIN r USING (campaign, send_date, profile)
"""

_BUY = """
SELECT DISTINCT m.customer_id, m.visit_date, a.subclass_id
FROM ticket_lines l JOIN loyalty_moves m ON l.ticket_id = m.ticket_id
JOIN articles a ON a.article_id = l.article_id AND a.subclass_id IS NOT NULL
WHERE m.customer_id IS NOT NULL
"""

CONVERSION_RATE_SQL = f"""
WITH c AS (SELECT campaign, send_date, profile, count(DISTINCT customer_id) AS contacted FROM ({_AUD}) GROUP BY ALL),
subs AS (SELECT DISTINCT campaign, send_date, profile, subclass_id FROM ({_AUD})),
b AS (SELECT a.campaign, a.send_date, a.profile, count(DISTINCT a.customer_id) AS buyers
      FROM (SELECT DISTINCT campaign, send_date, profile, customer_id FROM ({_AUD})) a
      JOIN ({_BUY}) p ON p.customer_id = a.customer_id AND p.visit_date BETWEEN a.send_date AND a.send_date + 6
      JOIN subs s ON s.campaign = a.campaign AND s.send_date = a.send_date AND s.profile = a.profile
        AND s.subclass_id = p.subclass_id
      GROUP BY ALL)
SELECT c.campaign, c.send_date, c.profile, c.contacted, coalesce(b.buyers, 0) AS buyers,
       coalesce(b.buyers, 0) * 100 // c.contacted AS conversion_pct
FROM c LEFT JOIN b USING (campaign, send_date, profile)
"""

CONVERSION_BY_SUBCLASS_SQL = f"""
WITH c AS (SELECT campaign, send_date, profile, subclass_id, count(DISTINCT customer_id) AS contacted
           FROM ({_AUD}) GROUP BY ALL),
b AS (SELECT a.campaign, a.send_date, a.profile, p.subclass_id, count(DISTINCT a.customer_id) AS buyers
      FROM (SELECT DISTINCT campaign, send_date, profile, customer_id FROM ({_AUD})) a
      JOIN ({_BUY}) p ON p.customer_id = a.customer_id AND p.visit_date BETWEEN a.send_date AND a.send_date + 6
      GROUP BY ALL)
SELECT b.campaign, b.send_date, b.profile, b.subclass_id, b.buyers, c.contacted,
       b.buyers * 100 // c.contacted AS conversion_pct
FROM b JOIN c USING (campaign, send_date, profile, subclass_id)
"""

ATTRIBUTED_SALES_SQL = f"""
WITH s AS (
  SELECT a.campaign, a.send_date, a.profile, sum(l.net_amount) AS n,
         sum(l.net_amount - l.units * l.unit_cost) AS mg
  FROM ({_AUD}) a
  JOIN loyalty_moves m ON m.customer_id = a.customer_id AND m.visit_date BETWEEN a.send_date AND a.send_date + 6
  JOIN shops h ON h.store_id = m.store_id AND h.business_unit = 2
  JOIN ticket_lines l ON l.ticket_id = m.ticket_id
  JOIN articles r ON r.article_id = l.article_id AND r.subclass_id = a.subclass_id
  GROUP BY ALL)
SELECT k.campaign, k.send_date, k.profile,
       CAST(coalesce(round_even(s.n / 1000, 0), 0) AS BIGINT) AS net_k,
       CAST(coalesce(round_even(s.mg / 1000, 0), 0) AS BIGINT) AS margin_k
FROM (SELECT DISTINCT campaign, send_date, profile FROM ({_AUD})) k LEFT JOIN s USING (campaign, send_date, profile)
"""

CAMPAIGN_RESULTS_BY_REGION_SQL = f"""
WITH region AS (SELECT d.customer_id, h.region_id FROM ({DOMINANT_STORE_SQL}) d JOIN shops h USING (store_id)),
aud AS (SELECT a.*, r.region_id FROM ({_AUD}) a LEFT JOIN region r USING (customer_id)),
visits AS (SELECT a.*, m.ticket_id, m.store_id IN (SELECT store_id FROM shops WHERE business_unit = 2) AS in_unit
           FROM (SELECT DISTINCT campaign, send_date, profile, customer_id, region_id FROM aud) a
           JOIN loyalty_moves m ON m.customer_id = a.customer_id AND m.visit_date BETWEEN a.send_date AND a.send_date + 6),
lines AS (SELECT v.*, r.subclass_id, l.net_amount, l.net_amount - l.units * l.unit_cost AS margin
          FROM visits v JOIN ticket_lines l USING (ticket_id) JOIN articles r ON r.article_id = l.article_id),
c AS (SELECT campaign, send_date, profile, region_id, count(DISTINCT customer_id) AS contacted FROM aud GROUP BY ALL),
v AS (SELECT campaign, send_date, profile, region_id, count(DISTINCT customer_id) AS returned
      FROM visits WHERE in_unit GROUP BY ALL),
b AS (SELECT campaign, send_date, profile, region_id, count(DISTINCT customer_id) AS buyers
      FROM lines SEMI JOIN (SELECT DISTINCT campaign, send_date, profile, subclass_id FROM aud) s
        USING (campaign, send_date, profile, subclass_id) GROUP BY ALL),
s AS (SELECT campaign, send_date, profile, region_id, sum(net_amount) AS n, sum(margin) AS m
      FROM lines SEMI JOIN aud USING (campaign, send_date, profile, customer_id, subclass_id) WHERE in_unit GROUP BY ALL)
SELECT c.campaign, c.send_date, c.profile, c.region_id,
       (SELECT min(region_name) FROM shops h WHERE h.region_id = c.region_id) AS region_name, c.contacted,
       coalesce(v.returned, 0) AS returned, coalesce(v.returned, 0) * 100 // c.contacted AS return_pct,
       coalesce(b.buyers, 0) AS buyers, coalesce(b.buyers, 0) * 100 // c.contacted AS conversion_pct,
       CAST(coalesce(round_even(s.n / 1000, 0), 0) AS BIGINT) AS net_k,
       CAST(coalesce(round_even(s.m / 1000, 0), 0) AS BIGINT) AS margin_k
FROM c
LEFT JOIN v ON (v.campaign, v.send_date, v.profile) = (c.campaign, c.send_date, c.profile) AND v.region_id IS NOT DISTINCT FROM c.region_id
LEFT JOIN b ON (b.campaign, b.send_date, b.profile) = (c.campaign, c.send_date, c.profile) AND b.region_id IS NOT DISTINCT FROM c.region_id
LEFT JOIN s ON (s.campaign, s.send_date, s.profile) = (c.campaign, c.send_date, c.profile) AND s.region_id IS NOT DISTINCT FROM c.region_id
"""

CAMPAIGN_SCORECARD_SQL = f"""
WITH cust AS (SELECT DISTINCT campaign, send_date, customer_id FROM ({_AUD})),
subs AS (SELECT DISTINCT campaign, send_date, subclass_id FROM ({_AUD})),
ln AS (
  SELECT c.campaign, c.send_date, l.ticket_id, m.customer_id, a.subclass_id, l.net_amount,
         l.net_amount - l.units * l.unit_cost AS mg
  FROM cust c
  JOIN loyalty_moves m ON m.customer_id = c.customer_id
  JOIN shops h ON h.store_id = m.store_id AND h.business_unit = 2
  JOIN ticket_lines l ON l.ticket_id = m.ticket_id AND l.sale_date BETWEEN c.send_date AND c.send_date + 6
  JOIN articles a ON a.article_id = l.article_id AND a.subclass_id IS NOT NULL
  JOIN subs s ON s.campaign = c.campaign AND s.send_date = c.send_date AND s.subclass_id = a.subclass_id),
g AS (SELECT campaign, send_date, sum(net_amount) AS n, sum(mg) AS m, count(DISTINCT ticket_id) AS tk,
             count(DISTINCT customer_id) AS cu, count(DISTINCT subclass_id) AS sc FROM ln GROUP BY ALL)
SELECT k.campaign, k.send_date,
       coalesce(CAST(round_even(g.n / 1000000, 2) AS DOUBLE), 0) AS sales_m,
       coalesce(CAST(round_even(g.m / 1000000, 2) AS DOUBLE), 0) AS margin_m,
       coalesce(round_even(g.tk / 1000, 1), 0) AS tickets_k,
       coalesce(round_even(g.cu / 1000, 1), 0) AS customers_k,
       coalesce(g.sc, 0) AS subclasses
FROM (SELECT DISTINCT campaign, send_date FROM ({_AUD})) k LEFT JOIN g USING (campaign, send_date)
"""

_CAMPAIGNS = """
SELECT event_id, min(event_name) AS label, min(start_date) AS start_date, max(end_date) AS end_date
FROM promotions GROUP BY event_id
HAVING min(start_date) BETWEEN DATE '2025-05-01' AND DATE '2025-06-23'
"""

_CAMPAIGN_LINES = f"""
SELECT DISTINCT c.event_id, l.ticket_id
FROM ({_CAMPAIGNS}) c
JOIN (SELECT DISTINCT p.event_id, a.sku FROM promotions p JOIN articles a USING (article_id) WHERE a.sku IS NOT NULL) s
  ON s.event_id = c.event_id
JOIN articles a2 ON a2.sku = s.sku
JOIN ticket_lines l ON l.article_id = a2.article_id AND l.sale_date BETWEEN c.start_date AND c.end_date
"""

MEDIAN_BASKET_SQL = f"""
WITH q AS ({_CAMPAIGN_LINES}),
tot AS (SELECT ticket_id, sum(net_amount) AS basket FROM ticket_lines
        WHERE ticket_id IN (SELECT ticket_id FROM q) GROUP BY ALL)
SELECT c.event_id, c.label, count(*) AS tickets, CAST(round_even(median(CAST(tot.basket AS DOUBLE)), 0) AS BIGINT) AS median_basket
FROM ({_CAMPAIGNS}) c JOIN q USING (event_id) JOIN tot USING (ticket_id)
GROUP BY ALL
"""

_DOM6 = """
WITH sp AS (
  SELECT m.customer_id, l.store_id, h.store_code, sum(l.net_amount) AS spend
  FROM ticket_lines l JOIN loyalty_moves m ON l.ticket_id = m.ticket_id
  JOIN shops h ON h.store_id = l.store_id AND h.business_unit = 2
  JOIN articles a ON a.article_id = l.article_id AND a.section_id <> 42
  WHERE m.customer_id IS NOT NULL AND contains(m.movement_type, 'RP')
    AND l.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, store_code) AS rn FROM sp)
SELECT customer_id, store_id FROM rk WHERE rn = 1
"""

REGIONAL_COHORT_SQL = f"""
SELECT * FROM ({_AUD}) WHERE customer_id IN (
  SELECT customer_id FROM ({_DOM6}) WHERE store_id IN (SELECT store_id FROM shops WHERE region_id = 3))
"""

_COHORT_LINES = f"""
SELECT m.customer_id, m.visit_date, l.ticket_id, l.article_id, l.units, l.net_amount, l.gross_amount, l.unit_cost
FROM ticket_lines l JOIN loyalty_moves m ON l.ticket_id = m.ticket_id
JOIN shops h ON h.store_id = m.store_id AND h.business_unit = 2
WHERE m.movement_type ILIKE '%rp%'
  AND m.customer_id IN (SELECT customer_id FROM ({REGIONAL_COHORT_SQL}))
"""

COHORT_BEHAVIOUR_SQL = f"""
WITH ln AS (SELECT * FROM ({_COHORT_LINES}) WHERE visit_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
cm AS (SELECT customer_id, strftime(visit_date, '%Y-%m') AS month, CAST(sum(gross_amount) AS DOUBLE) AS spend,
              count(DISTINCT ticket_id) AS tickets FROM ln GROUP BY ALL),
mo AS (SELECT month, count(*) AS customers, median(spend) AS median_spend,
              median(CAST(tickets AS DOUBLE)) AS median_tickets FROM cm GROUP BY month),
mg AS (SELECT CAST(trunc((sum(net_amount) - sum(units * unit_cost)) * 100 / sum(net_amount)) AS BIGINT) AS margin_pct
       FROM ln WHERE unit_cost IS NOT NULL)
SELECT month, customers, median_spend, median_tickets,
       (SELECT median(median_spend) FROM mo) AS overall_median_spend, (SELECT margin_pct FROM mg) AS margin_pct
FROM mo
"""

POST_CONTACT_RESPONSE_SQL = f"""
WITH c AS ({REGIONAL_COHORT_SQL}),
ln AS ({_COHORT_LINES}),
sd AS (SELECT DISTINCT ln.customer_id, a.subclass_id, ln.visit_date FROM ln
       JOIN articles a ON a.article_id = ln.article_id AND a.subclass_id IS NOT NULL),
d AS (SELECT c.profile, c.customer_id, count(*) AS n FROM c
      JOIN sd ON sd.customer_id = c.customer_id AND sd.subclass_id = c.subclass_id AND sd.visit_date > c.send_date
      GROUP BY c.campaign, c.send_date, c.profile, c.customer_id, c.subclass_id),
base AS (SELECT profile, count(*) AS contacts, count(DISTINCT customer_id) AS customers FROM c GROUP BY profile),
resp AS (SELECT profile, sum(n) AS purchase_days, count(DISTINCT customer_id) AS buyers FROM d GROUP BY profile),
sinc AS (SELECT profile, count(DISTINCT customer_id) AS since_buyers FROM c
         WHERE customer_id IN (SELECT customer_id FROM ln WHERE visit_date >= DATE '2025-01-06') GROUP BY profile),
o AS (SELECT base.profile, contacts, customers, CAST(coalesce(purchase_days, 0) AS BIGINT) AS purchase_days,
             coalesce(buyers, 0) AS buyers, coalesce(since_buyers, 0) AS since_buyers
      FROM base LEFT JOIN resp USING (profile) LEFT JOIN sinc USING (profile))
SELECT *, CAST(round_even(purchase_days * 100.0 / contacts, 0) AS BIGINT) AS days_pct,
       CAST(round_even(buyers * 100.0 / customers, 0) AS BIGINT) AS buyers_pct,
       CAST(round_even(since_buyers * 100.0 / customers, 0) AS BIGINT) AS since_pct
FROM o
"""

COMPARE_CAMPAIGNS_SQL = f"""
WITH ca AS (
  SELECT DISTINCT c.event_id, c.start_date, c.end_date, a2.article_id
  FROM ({_CAMPAIGNS}) c
  JOIN (SELECT DISTINCT p.event_id, a.sku FROM promotions p JOIN articles a USING (article_id) WHERE a.sku IS NOT NULL) s
    ON s.event_id = c.event_id
  JOIN articles a2 ON a2.sku = s.sku),
lines AS (
  SELECT ca.event_id, l.ticket_id, l.net_amount, l.net_amount - l.units * l.unit_cost AS margin
  FROM ca JOIN ticket_lines l ON l.article_id = ca.article_id AND l.sale_date BETWEEN ca.start_date AND ca.end_date),
loyal AS (SELECT ticket_id, customer_id FROM loyalty_moves WHERE customer_id IS NOT NULL),
q AS (SELECT DISTINCT event_id, ticket_id FROM lines),
tot AS (SELECT ticket_id, sum(net_amount) AS basket FROM ticket_lines
        WHERE ticket_id IN (SELECT ticket_id FROM q) GROUP BY ticket_id),
med AS (SELECT q.event_id, CAST(round_even(median(CAST(tot.basket AS DOUBLE)), 0) AS BIGINT) AS m
        FROM q JOIN tot USING (ticket_id) GROUP BY q.event_id),
lmed AS (SELECT q.event_id, CAST(round_even(median(CAST(tot.basket AS DOUBLE)), 0) AS BIGINT) AS m
         FROM q JOIN tot USING (ticket_id) WHERE q.ticket_id IN (SELECT ticket_id FROM loyal) GROUP BY q.event_id),
a AS (SELECT event_id, sum(net_amount) AS sales, sum(margin) AS margin, count(DISTINCT ticket_id) AS tickets
      FROM lines GROUP BY event_id),
lo AS (SELECT event_id, sum(net_amount) AS loyalty_sales, sum(margin) AS loyalty_margin,
              count(DISTINCT ticket_id) AS loyalty_tickets
       FROM lines WHERE ticket_id IN (SELECT ticket_id FROM loyal) GROUP BY event_id),
mem AS (SELECT q.event_id, count(DISTINCT l.customer_id) AS members FROM q JOIN loyal l USING (ticket_id)
        GROUP BY q.event_id)
SELECT c.event_id, c.label, a.sales, a.margin, coalesce(a.tickets, 0) AS tickets,
       lo.loyalty_sales, lo.loyalty_margin, coalesce(lo.loyalty_tickets, 0) AS loyalty_tickets,
       coalesce(mem.members, 0) AS members, med.m AS median_basket, lmed.m AS loyalty_median_basket
FROM ({_CAMPAIGNS}) c
LEFT JOIN a USING (event_id) LEFT JOIN lo USING (event_id) LEFT JOIN mem USING (event_id)
LEFT JOIN med USING (event_id) LEFT JOIN lmed USING (event_id)
"""
