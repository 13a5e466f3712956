"""Monthly promotion KPIs.

Everything starts from the promotions of a month (``promos_in_month``) and the
month's sale lines matched to them on store, article (or subclass or class) and
a day inside the promotion (``promo_sales``). By default a line matched by two
promotion rows counts twice (``overlap="per_promo"``), as the published KPI
workbook always did; ``overlap="once"`` counts it once.

Line-level pairs are only built where a report needs lines. Subclass and class
denominators pair pre-aggregated (store, day, key) sales with promotion rows
collapsed to weighted windows, so the join grows with promotion windows, not with
lines times promoted articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.dates import DateLike, add_months, lit_date, month_bounds, shift_days, to_date
from promolens.functions.numeric import half_even, pct, truncate
from promolens.sources.tables import Tables

KPI_OFFER_TYPES = (10, 11, 12)
BASELINE_EXCLUDED_STORE_CODE = 198

PROMO_COLUMNS = [
    "event_id",
    "event_name",
    "offer_type_id",
    "offer_type_name",
    "article_id",
    "sku",
    "store_id",
    "start_date",
    "end_date",
    "subclass_id",
    "class_id",
]

SALES_COLUMNS = [
    "ticket_id",
    "store_id",
    "article_id",
    "sale_date",
    "units",
    "net_amount",
    "cost",
    "margin",
    "event_id",
    "offer_type_id",
    "subclass_id",
    "class_id",
]

LEVEL_KEYS = {"article": "article_id", "subclass": "subclass_id", "class": "class_id"}


def _month_filter(month: str, rule: str) -> Column:
    m0, m1 = month_bounds(month)
    start, end = F.col("start_date"), F.col("end_date")
    if rule == "endpoints":
        return start.between(lit_date(m0), lit_date(m1)) | end.between(lit_date(m0), lit_date(m1))
    if rule == "overlap":
        return (start <= lit_date(m1)) & (end >= lit_date(m0))
    raise ValueError(f"month_rule must be endpoints or overlap, not {rule!r}")


def _hierarchy(t: Tables) -> DataFrame:
    return t.articles.where(F.col("subclass_id").isNotNull()).select(
        "article_id", "sku", "subclass_id", "class_id", "dept_id", "group_id"
    )


def _promos(t: Tables, offer_types, rule_filter: Column | None) -> DataFrame:
    p = t.promotions
    if offer_types is not None:
        p = p.where(F.col("offer_type_id").isin(list(offer_types)))
    if rule_filter is not None:
        p = p.where(rule_filter)
    return p.join(_hierarchy(t), "article_id").join(t.shops.select("store_id"), "store_id", "left_semi")


def promos_in_month(
    t: Tables, month: str, offer_types=KPI_OFFER_TYPES, month_rule: str = "endpoints", extra=()
) -> DataFrame:
    """Promotion rows of the offer types that start or end in ``month``, with hierarchy.

    With ``month_rule="overlap"`` a promotion spanning the whole month is in too.
    Unknown articles, articles without hierarchy and unknown stores drop.
    """
    return _promos(t, offer_types, _month_filter(month, month_rule)).select(*PROMO_COLUMNS, *extra)


def month_lines(t: Tables, month: str) -> DataFrame:
    m0, m1 = month_bounds(month)
    return t.ticket_lines.where(F.col("sale_date").between(lit_date(m0), lit_date(m1))).select(
        "ticket_id", "store_id", "article_id", "sale_date", "units", "net_amount", "unit_cost"
    )


def _with_cost(df: DataFrame) -> DataFrame:
    cost = F.col("units") * F.col("unit_cost")
    return df.withColumn("cost", cost).withColumn("margin", F.col("net_amount") - cost)


def promo_sales(
    t: Tables,
    month: str,
    level: str = "article",
    overlap: str = "per_promo",
    offer_types=KPI_OFFER_TYPES,
    month_rule: str = "endpoints",
    keep_window: bool = False,
) -> DataFrame:
    """The month's sale lines sold under a matching promotion row, with cost and margin.

    One row per (line, matching promotion row). ``level`` compares the article, or
    the article's subclass or class. With ``overlap="once"`` each line keeps only
    its lowest (offer type, event, promotion) match.
    """
    key = LEVEL_KEYS[level]
    promos = promos_in_month(t, month, offer_types, month_rule).select(
        "store_id",
        F.col(key).alias("_key"),
        "start_date",
        "end_date",
        "event_id",
        "offer_type_id",
        "subclass_id",
        "class_id",
    )
    lines = month_lines(t, month)
    if level == "article":
        lines = lines.withColumn("_key", F.col("article_id"))
    else:
        lines = lines.join(_hierarchy(t).select("article_id", F.col(key).alias("_key")), "article_id")
    if overlap == "once":
        cover = (
            lines.select("store_id", "_key", "sale_date")
            .distinct()
            .join(promos, ["store_id", "_key"])
            .where(F.col("sale_date").between(F.col("start_date"), F.col("end_date")))
            .groupBy("store_id", "_key", "sale_date")
            .agg(
                F.min(F.struct("offer_type_id", "event_id", "start_date", "end_date", "subclass_id", "class_id")).alias(
                    "p"
                )
            )
            .select("store_id", "_key", "sale_date", "p.*")
        )
        pairs = lines.join(cover, ["store_id", "_key", "sale_date"])
    elif overlap == "per_promo":
        pairs = lines.join(promos, ["store_id", "_key"]).where(
            F.col("sale_date").between(F.col("start_date"), F.col("end_date"))
        )
    else:
        raise ValueError(f"overlap must be per_promo or once, not {overlap!r}")
    extra = ["start_date", "end_date"] if keep_window else []
    return _with_cost(pairs).select(*SALES_COLUMNS, *extra)


def published_articles(t: Tables, month: str, offer_types=KPI_OFFER_TYPES, month_rule: str = "endpoints") -> DataFrame:
    """Distinct SKUs per offer type, event, dates, store and subclass among the month's promotions."""
    p = promos_in_month(t, month, offer_types, month_rule)
    return p.groupBy("offer_type_id", "event_name", "start_date", "end_date", "store_id", "subclass_id").agg(
        F.count_distinct("sku").alias("skus")
    )


def promo_margin(t: Tables, month: str, overlap: str = "per_promo", offer_types=KPI_OFFER_TYPES) -> DataFrame:
    """Truncated promoted net sales and margin per offer type and subclass, with margin %."""
    s = promo_sales(t, month, "article", overlap, offer_types)
    g = s.groupBy("offer_type_id", "subclass_id", "class_id").agg(
        truncate(F.sum("net_amount")).alias("net_sales"),
        truncate(F.coalesce(F.sum("margin"), F.lit(0))).alias("margin"),
    )
    return g.withColumn("margin_pct", pct("margin", "net_sales"))


def promo_store_lists(t: Tables, month: str, overlap: str = "per_promo", offer_types=KPI_OFFER_TYPES) -> DataFrame:
    """Per offer type and promotion dates, the ascending list of stores that sold under promotion."""
    s = promo_sales(t, month, "article", overlap, offer_types, keep_window=True)
    return (
        s.groupBy("offer_type_id", "start_date", "end_date")
        .agg(F.sort_array(F.collect_set("store_id")).alias("stores"))
        .withColumn("store_count", F.size("stores").cast("long"))
    )


def _window_days(windows: DataFrame) -> DataFrame:
    """Spread (start, end) windows over their days; windows that end before they start are empty."""
    return windows.where(F.col("start_date") <= F.col("end_date")).withColumn(
        "sale_date", F.explode(F.sequence("start_date", "end_date"))
    )


def subclass_coverage(t: Tables, month: str, overlap: str = "per_promo", offer_types=KPI_OFFER_TYPES) -> DataFrame:
    """Per offer type: subclasses sold under promotion against subclasses sold at all
    in the promoted stores and windows (any day of the window, not clipped to the month)."""
    s = promo_sales(t, month, "article", overlap, offer_types, keep_window=True)
    promoted = s.groupBy("offer_type_id").agg(F.count_distinct("subclass_id").alias("promoted_subclasses"))
    windows = s.select("offer_type_id", "start_date", "end_date", "store_id").distinct()
    store_days = _window_days(windows).select("offer_type_id", "store_id", "sale_date").distinct()
    # Lines are cut to the promoted store-days before the distinct, so only those
    # days are shuffled (and a date-partitioned table is pruned to them).
    sold = (
        t.ticket_lines.select("store_id", "sale_date", "article_id")
        .join(store_days.select("store_id", "sale_date").distinct(), ["store_id", "sale_date"], "left_semi")
        .join(_hierarchy(t).select("article_id", "subclass_id"), "article_id")
        .select("store_id", "sale_date", "subclass_id")
        .distinct()
    )
    all_sub = (
        sold.join(store_days, ["store_id", "sale_date"])
        .groupBy("offer_type_id")
        .agg(F.count_distinct("subclass_id").alias("all_subclasses"))
    )
    return (
        promoted.join(all_sub, "offer_type_id", "left")
        .select(
            "offer_type_id",
            "promoted_subclasses",
            F.coalesce("all_subclasses", F.lit(0)).alias("all_subclasses"),
        )
        .withColumn("coverage_pct", pct("promoted_subclasses", "all_subclasses"))
    )


def _level_pair_sums(t: Tables, month: str, level: str, offer_types, month_rule: str = "endpoints") -> DataFrame:
    """Sums over (month line, promotion row) pairs at subclass or class level, per subclass.

    Lines are first reduced to (store, day, key) sums and promotion rows to
    (store, key, window) counts; each day's sums then count once per covering row.
    """
    key = LEVEL_KEYS[level]
    lines = _with_cost(month_lines(t, month)).join(_hierarchy(t).select("article_id", key), "article_id")
    daily = lines.groupBy("store_id", "sale_date", key).agg(
        F.sum("units").alias("u"),
        F.sum("net_amount").alias("n"),
        F.sum("margin").cast("decimal(30,7)").alias("mg"),
    )
    windows = (
        promos_in_month(t, month, offer_types, month_rule)
        .groupBy("store_id", key, "start_date", "end_date")
        .agg(F.count(F.lit(1)).cast("decimal(18,0)").alias("w"))
    )
    return daily.join(windows, ["store_id", key]).where(
        F.col("sale_date").between(F.col("start_date"), F.col("end_date"))
    )


def promo_sales_share(t: Tables, month: str, overlap: str = "per_promo", offer_types=KPI_OFFER_TYPES) -> DataFrame:
    """Per subclass: promoted sales and margin against the subclass's sales and margin
    in the same stores and dates (subclass-level pairs, truncated)."""
    num = (
        promo_margin(t, month, overlap, offer_types)
        .groupBy("subclass_id")
        .agg(
            F.min("class_id").alias("class_id"),
            F.sum("net_sales").alias("promo_net"),
            F.sum("margin").alias("promo_margin"),
        )
    )
    if overlap == "once":
        s = promo_sales(t, month, "subclass", "once", offer_types)
        den = s.groupBy("subclass_id").agg(
            truncate(F.sum("net_amount")).alias("subclass_net"),
            truncate(F.coalesce(F.sum("margin"), F.lit(0))).alias("subclass_margin"),
        )
    else:
        den = (
            _level_pair_sums(t, month, "subclass", offer_types)
            .groupBy("subclass_id")
            .agg(
                truncate(F.sum(F.col("n") * F.col("w"))).alias("subclass_net"),
                truncate(F.coalesce(F.sum(F.col("mg") * F.col("w")), F.lit(0))).alias("subclass_margin"),
            )
        )
    return num.join(den, "subclass_id").select(
        "subclass_id",
        "class_id",
        "promo_net",
        "promo_margin",
        "subclass_net",
        "subclass_margin",
        pct("promo_net", "subclass_net").alias("net_share_pct"),
        pct("promo_margin", "subclass_margin").alias("margin_share_pct"),
    )


def promo_sales_totals(
    t: Tables, month: str, overlap: str = "per_promo", scale: float = 1e6, offer_types=KPI_OFFER_TYPES
) -> DataFrame:
    """One headline row: promoted and subclass sales and margin in whole millions, with shares."""
    s = promo_sales_share(t, month, overlap, offer_types)
    d = F.lit(int(scale)).cast("decimal(20,0)")

    def m(c: str) -> Column:
        return F.bround(F.try_divide(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)"), d), 0).cast("long")

    g = s.agg(
        m("promo_net").alias("promo_net_m"),
        m("promo_margin").alias("promo_margin_m"),
        m("subclass_net").alias("subclass_net_m"),
        m("subclass_margin").alias("subclass_margin_m"),
    )
    return g.withColumn("net_share_pct", pct("promo_net_m", "subclass_net_m")).withColumn(
        "margin_share_pct", pct("promo_margin_m", "subclass_margin_m")
    )


def promo_unit_share(t: Tables, month: str, overlap: str = "per_promo", offer_types=KPI_OFFER_TYPES) -> DataFrame:
    """Per subclass: promoted units against all units of the subclass in the same stores and dates."""
    num = (
        promo_sales(t, month, "article", overlap, offer_types)
        .groupBy("subclass_id")
        .agg(F.sum("units").alias("pu"))
    )
    if overlap == "once":
        den = (
            promo_sales(t, month, "subclass", "once", offer_types)
            .groupBy("subclass_id")
            .agg(F.sum("units").alias("su"))
        )
    else:
        den = (
            _level_pair_sums(t, month, "subclass", offer_types)
            .groupBy("subclass_id")
            .agg(F.sum(F.col("u") * F.col("w")).alias("su"))
        )
    return num.join(den, "subclass_id").select(
        "subclass_id",
        truncate("pu").alias("promo_units"),
        truncate("su").alias("subclass_units"),
        pct("pu", "su").alias("unit_share_pct"),
    )


def _baseline_in_scope(t: Tables, as_of: DateLike, business_unit: int, excluded_code: int) -> DataFrame:
    """Baseline rows after ``as_of - 1 year`` in the unit's stores, minus the excluded store."""
    since = add_months(as_of, -12)
    shops = t.shops.where((F.col("business_unit") == business_unit) & (F.col("store_code") != excluded_code))
    return (
        t.baselines.withColumn("sale_date", F.to_date("baseline_ts"))
        .where(F.col("baseline_ts") >= F.lit(shift_days(since, 1)).cast("timestamp_ntz"))
        .join(shops.select("store_id"), "store_id", "left_semi")
        .select("store_id", "article_id", "sale_date", "baseline_units")
    )


def _promoted_units(t: Tables, month: str, overlap: str, offer_types) -> DataFrame:
    return (
        promo_sales(t, month, "article", overlap, offer_types)
        .groupBy("sale_date", "store_id", "article_id")
        .agg(F.min("subclass_id").alias("subclass_id"), F.sum("units").alias("units"))
    )


def promo_uplift(
    t: Tables,
    month: str,
    as_of: DateLike,
    overlap: str = "per_promo",
    offer_types=KPI_OFFER_TYPES,
    business_unit: int = 2,
    excluded_code: int = BASELINE_EXCLUDED_STORE_CODE,
) -> DataFrame:
    """Per promoted day, store and article: units sold against the baseline.

    The baseline counts once per promotion row of any offer type covering the
    day. Keys without sales or baseline drop; the ratio is null on a zero
    baseline; units, baseline and difference are then truncated.
    """
    units = _promoted_units(t, month, overlap, offer_types)
    base = _baseline_in_scope(t, as_of, business_unit, excluded_code).join(
        units.select("sale_date", "store_id", "article_id"), ["sale_date", "store_id", "article_id"], "left_semi"
    )
    covering = (
        t.promotions.select("store_id", "article_id", "start_date", "end_date")
        .join(base.select("store_id", "article_id").distinct(), ["store_id", "article_id"], "left_semi")
        .groupBy("store_id", "article_id", "start_date", "end_date")
        .agg(F.count(F.lit(1)).cast("decimal(18,0)").alias("w"))
    )
    weighted = (
        base.join(covering, ["store_id", "article_id"])
        .where(F.col("sale_date").between(F.col("start_date"), F.col("end_date")))
        .groupBy("sale_date", "store_id", "article_id")
        .agg(F.sum(F.col("baseline_units") * F.col("w")).alias("baseline_units"))
    )
    j = units.join(weighted, ["sale_date", "store_id", "article_id"])
    return j.select(
        "sale_date",
        "store_id",
        "article_id",
        "subclass_id",
        truncate("units").alias("units"),
        truncate("baseline_units").alias("baseline_units"),
        truncate(F.col("units") - F.col("baseline_units")).alias("diff"),
        F.bround(F.try_divide(F.col("units"), F.col("baseline_units")), 1).cast("double").alias("ratio"),
    )


def uplift_summary(
    t: Tables, month: str, as_of: DateLike, by=("subclass_id",), overlap: str = "per_promo", offer_types=KPI_OFFER_TYPES
) -> DataFrame:
    """Sums of the truncated per-day uplift rows, per subclass (or overall with ``by=()``)."""
    u = promo_uplift(t, month, as_of, overlap, offer_types=offer_types)
    g = u.groupBy(*by).agg(F.sum("units").alias("units"), F.sum("baseline_units").alias("baseline_units"))
    return g.select(
        *by,
        "units",
        "baseline_units",
        (F.col("units") - F.col("baseline_units")).alias("diff"),
        F.bround(F.try_divide(F.col("units").cast("double"), F.col("baseline_units").cast("double")), 1).alias(
            "ratio"
        ),
    )


def baseline_coverage(
    t: Tables,
    month: str,
    as_of: DateLike,
    overlap: str = "per_promo",
    business_unit: int = 2,
    excluded_code: int = BASELINE_EXCLUDED_STORE_CODE,
    offer_types=KPI_OFFER_TYPES,
) -> DataFrame:
    """How many promoted day-store-article keys with sales lack a baseline."""
    keys = promo_sales(t, month, "article", overlap, offer_types).select("sale_date", "store_id", "article_id").distinct()
    base = _baseline_in_scope(t, as_of, business_unit, excluded_code).select(
        "sale_date", "store_id", "article_id"
    ).distinct()
    flagged = keys.join(base.withColumn("_has", F.lit(True)), ["sale_date", "store_id", "article_id"], "left")
    g = flagged.agg(
        F.count(F.lit(1)).alias("promoted_keys"),
        F.count_if(F.col("_has").isNull()).alias("missing_keys"),
    )
    return g.withColumn("missing_pct", pct("missing_keys", "promoted_keys"))


def ticket_share(
    t: Tables, month: str, distinct_at: str = "article", overlap: str = "per_promo", offer_types=KPI_OFFER_TYPES
) -> DataFrame:
    """Per subclass: tickets with promoted articles against tickets with any of its articles
    in the promoted stores and dates. By default tickets are counted per day, article and
    store and summed, so a ticket with two promoted articles counts twice."""
    promos = promos_in_month(t, month, offer_types)
    subclasses = promos.select("subclass_id").distinct()
    sales = promo_sales(t, month, "article", overlap, offer_types)
    windows = promos.select("store_id", "subclass_id", "start_date", "end_date").distinct()
    lines = month_lines(t, month).join(_hierarchy(t).select("article_id", "subclass_id"), "article_id")
    in_window = lines.join(
        windows.withColumnRenamed("store_id", "w_store").withColumnRenamed("subclass_id", "w_sub"),
        (F.col("store_id") == F.col("w_store"))
        & (F.col("subclass_id") == F.col("w_sub"))
        & F.col("sale_date").between(F.col("start_date"), F.col("end_date")),
        "left_semi",
    )

    def count(df: DataFrame, name: str) -> DataFrame:
        if distinct_at == "subclass":
            return df.groupBy("subclass_id").agg(F.count_distinct("ticket_id").alias(name))
        if distinct_at != "article":
            raise ValueError(f"distinct_at must be article or subclass, not {distinct_at!r}")
        per = df.groupBy("subclass_id", "sale_date", "article_id", "store_id").agg(
            F.count_distinct("ticket_id").alias("n")
        )
        return per.groupBy("subclass_id").agg(F.sum("n").alias(name))

    out = subclasses.join(count(sales, "promo_tickets"), "subclass_id", "left").join(
        count(in_window, "all_tickets"), "subclass_id", "left"
    )
    return out.select(
        "subclass_id",
        F.coalesce("promo_tickets", F.lit(0)).cast("long").alias("promo_tickets"),
        F.coalesce("all_tickets", F.lit(0)).cast("long").alias("all_tickets"),
    ).withColumn("ticket_pct", pct("promo_tickets", "all_tickets"))


def event_count(t: Tables, month: str, offer_types=KPI_OFFER_TYPES, month_rule: str = "endpoints") -> DataFrame:
    """Distinct promotion events per offer type that start or end in the month."""
    p = t.promotions.where(_month_filter(month, month_rule))
    if offer_types is not None:
        p = p.where(F.col("offer_type_id").isin(list(offer_types)))
    return p.groupBy("offer_type_id").agg(
        F.min("offer_type_name").alias("offer_type_name"), F.count_distinct("event_id").alias("events")
    )


HISTORY_KEYS = ["month", "offer_type_id", "start_date", "end_date", "group_id", "dept_id", "class_id"]


def _months_filter(first_month: str, last_month: str) -> tuple:
    lo, _ = month_bounds(first_month)
    _, hi = month_bounds(last_month)
    return lo, hi


def _history_promos(t: Tables, first_month: str, last_month: str, offer_types) -> DataFrame:
    """Promotion rows that start or end in some month of the range, tagged with that month.

    A row that starts in one month and ends in another belongs to both.
    """
    lo, hi = _months_filter(first_month, last_month)
    p = _promos(t, offer_types, None)
    start_m = F.trunc("start_date", "month")
    end_m = F.trunc("end_date", "month")
    months = F.array_distinct(F.array(start_m, end_m))
    return (
        p.withColumn("month_start", F.explode(months))
        .where(F.col("month_start").between(lit_date(lo), lit_date(hi)))
        .withColumn("month", F.date_format("month_start", "yyyy-MM"))
    )


def _history_lines(t: Tables, first_month: str, last_month: str, extra=()) -> DataFrame:
    lo, hi = _months_filter(first_month, last_month)
    return (
        t.ticket_lines.where(F.col("sale_date").between(lit_date(lo), lit_date(hi)))
        .select("ticket_id", "store_id", "article_id", "sale_date", "units", "net_amount", "unit_cost", *extra)
        .withColumn("month_start", F.trunc("sale_date", "month"))
    )


def _history_promo_sales(t: Tables, first_month: str, last_month: str, offer_types, extra=()) -> DataFrame:
    promos = _history_promos(t, first_month, last_month, offer_types)
    lines = _history_lines(t, first_month, last_month, extra)
    pairs = lines.join(
        promos.select(
            "store_id", "article_id", "month_start", "month", "start_date", "end_date", "offer_type_id",
            "group_id", "dept_id", "class_id",
        ),
        ["store_id", "article_id", "month_start"],
    ).where(F.col("sale_date").between(F.col("start_date"), F.col("end_date")))
    return _with_cost(pairs)


def monthly_promo_margin(
    t: Tables, first_month: str, last_month: str, offer_types=KPI_OFFER_TYPES
) -> DataFrame:
    """Promoted net sales and margin per month, offer type, promotion dates, group, department and class.

    One pass over the range: each line is matched with the promotion rows that
    start or end in the line's own month, as if each month were run alone.
    """
    s = _history_promo_sales(t, first_month, last_month, offer_types)
    g = s.groupBy(*HISTORY_KEYS).agg(
        truncate(F.sum("net_amount")).alias("net_sales"),
        truncate(F.coalesce(F.sum("margin"), F.lit(0))).alias("margin"),
    )
    return g.withColumn("margin_pct", pct("margin", "net_sales"))


def promo_restatement(t: Tables, first_month: str, last_month: str, offer_types=KPI_OFFER_TYPES) -> DataFrame:
    """Promoted sales and margin of each month as published and as known now.

    A month's figures are published when the second day of the next month begins (UTC), from
    the ticket lines loaded by then. Lines of stores whose link was down (``backlog_lines``)
    count like all others. Both figures come from one pass over the lines: the sale
    day places a line in its month, the load time tells whether it was there in time.
    """
    lines = t.ticket_lines.unionByName(t.backlog_lines)
    sales = _history_promo_sales(t.with_table("ticket_lines", lines), first_month, last_month, offer_types, ["loaded_at"])
    published_at = F.timestamp_seconds(F.unix_date(F.date_add(F.last_day("month_start"), 2)) * F.lit(86400).cast("long"))
    in_time = F.col("loaded_at") < published_at

    def total(amount: str, kind: str, which: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(amount))), F.lit(0)).cast(kind)

    return sales.groupBy("month", "offer_type_id").agg(
        total("net_amount", "decimal(28,4)", in_time).alias("net_published"),
        total("net_amount", "decimal(28,4)").alias("net_now"),
        total("margin", "decimal(38,7)", in_time).alias("margin_published"),
        total("margin", "decimal(38,7)").alias("margin_now"),
    )


def window_totals(daily: DataFrame, windows: DataFrame, keys: list[str]) -> DataFrame:
    """Each window with ``u``, the units that ``daily`` holds from its ``start_date`` to its ``end_date``.

    Both frames share ``keys``; rows without one of them match nothing. Days and windows are sorted once for each key with a running total of the
    units; a window's total is the difference between the values at its two ends. So the cost does not grow with
    the length of the windows. Windows without a day in ``daily`` are left out.
    """
    others = [c for c in windows.columns if c not in keys]
    window = F.struct(*others)
    before_start = F.struct(F.date_sub("start_date", 1).alias("day"), F.lit(-1).alias("sign"))
    at_end = F.struct(F.col("end_date").alias("day"), F.lit(1).alias("sign"))
    # A window that ends before it starts covers nothing.
    ends = (
        windows.dropna(subset=keys)
        .where(F.col("start_date") <= F.col("end_date"))
        .select(*keys, window.alias("window"), F.explode(F.array(before_start, at_end)).alias("end"))
        .select(*keys, "window", "end.*")
    )
    sold = daily.select(*keys, F.col("sale_date").alias("day"), "u", F.lit(1).alias("n"))
    by_day = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = (
        sold.unionByName(ends, allowMissingColumns=True)
        .withColumns({"units": F.coalesce(F.sum("u").over(by_day), F.lit(0)), "days": F.coalesce(F.sum("n").over(by_day), F.lit(0))})
        .where(F.col("sign").isNotNull())
    )
    return (
        running.groupBy(*keys, "window")
        .agg(F.sum(F.col("units") * F.col("sign")).cast("decimal(28,3)").alias("u"), F.sum(F.col("days") * F.col("sign")).alias("days"))
        .where(F.col("days") > 0)
        .select(*keys, "window.*", "u")
    )


def monthly_class_units(
    t: Tables, first_month: str, last_month: str, offer_types=KPI_OFFER_TYPES
) -> DataFrame:
    """Per month and promotion group: promoted units against all units of the promoted
    class in the promotion's stores and dates (per promotion row)."""
    promos = _history_promos(t, first_month, last_month, offer_types)
    promo_units = (
        _history_promo_sales(t, first_month, last_month, offer_types)
        .groupBy(*HISTORY_KEYS)
        .agg(F.sum("units").alias("promo_units"))
    )
    lines = _history_lines(t, first_month, last_month).join(
        _hierarchy(t).select("article_id", "class_id"), "article_id"
    )
    daily = lines.groupBy("store_id", "sale_date", "month_start", "class_id").agg(F.sum("units").alias("u"))
    windows = promos.groupBy("store_id", "class_id", "month_start", *HISTORY_KEYS[:-1]).agg(
        F.count(F.lit(1)).cast("decimal(18,0)").alias("w")
    )
    class_units = (
        window_totals(daily, windows, ["store_id", "class_id", "month_start"])
        .groupBy(*HISTORY_KEYS)
        .agg(F.sum(F.col("u") * F.col("w")).cast("decimal(28,3)").alias("class_units"))
    )
    keys = [F.col(k).alias(f"_p_{k}") for k in HISTORY_KEYS]
    promo_units = promo_units.select(*keys, "promo_units")
    # Group, department or class may be null; a null key still matches its own row.
    same_key = [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in HISTORY_KEYS]
    out = class_units.join(promo_units, same_key, "left")
    return out.select(
        *HISTORY_KEYS,
        F.coalesce("promo_units", F.lit(0).cast("decimal(28,3)")).cast("decimal(28,3)").alias("promo_units"),
        "class_units",
        pct(F.coalesce("promo_units", F.lit(0)), "class_units").alias("unit_share_pct"),
    )


def margin_history(t: Tables, first_month: str, last_month: str, offer_types=KPI_OFFER_TYPES) -> DataFrame:
    """Monthly promoted margin with the class unit share of the same key beside it."""
    m = monthly_promo_margin(t, first_month, last_month, offer_types)
    u = monthly_class_units(t, first_month, last_month, offer_types).select(
        *[F.col(k).alias(f"_u_{k}") for k in HISTORY_KEYS], "promo_units", "class_units", "unit_share_pct"
    )
    # Group, department or class may be null; a null key still matches its own row.
    same_key = [m[k].eqNullSafe(u[f"_u_{k}"]) for k in HISTORY_KEYS]
    return m.join(u, same_key, "left").select(
        *HISTORY_KEYS, "net_sales", "margin", "margin_pct", "promo_units", "class_units", "unit_share_pct"
    )


_PIM = """
SELECT p.event_id, p.event_name, p.offer_type_id, p.offer_type_name, p.article_id, a.sku, p.store_id,
       p.start_date, p.end_date, a.subclass_id, a.class_id
FROM promotions p JOIN articles a ON a.article_id = p.article_id AND a.subclass_id IS NOT NULL
WHERE p.offer_type_id IN (10, 11, 12)
  AND (p.start_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
       OR p.end_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31')
  AND p.store_id IN (SELECT store_id FROM shops)
"""

PROMOS_IN_MONTH_SQL = _PIM

_ML = """
SELECT * FROM ticket_lines WHERE sale_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
"""

_PSW = f"""
SELECT l.ticket_id, l.store_id, l.article_id, l.sale_date, l.units, l.net_amount,
       l.units * l.unit_cost AS cost, l.net_amount - l.units * l.unit_cost AS margin,
       p.event_id, p.offer_type_id, p.subclass_id, p.class_id, p.start_date, p.end_date
FROM ({_ML}) l JOIN ({_PIM}) p
  ON l.store_id = p.store_id AND l.article_id = p.article_id AND l.sale_date BETWEEN p.start_date AND p.end_date
"""

PROMO_SALES_SQL = f"""
SELECT ticket_id, store_id, article_id, sale_date, units, net_amount, cost, margin, event_id, offer_type_id,
       subclass_id, class_id
FROM ({_PSW})
"""

PUBLISHED_ARTICLES_SQL = f"""
SELECT offer_type_id, event_name, start_date, end_date, store_id, subclass_id, count(DISTINCT sku) AS skus
FROM ({_PIM}) GROUP BY ALL
"""

PROMO_MARGIN_SQL = f"""
WITH g AS (SELECT offer_type_id, subclass_id, class_id, CAST(trunc(sum(net_amount)) AS BIGINT) AS net_sales,
                  CAST(trunc(coalesce(sum(margin), 0)) AS BIGINT) AS margin
           FROM ({PROMO_SALES_SQL}) GROUP BY ALL)
SELECT *, round_even(margin * 100.0 / NULLIF(net_sales, 0), 1) AS margin_pct FROM g
"""

PROMO_STORE_LISTS_SQL = f"""
SELECT offer_type_id, start_date, end_date, list_sort(list_distinct(list(store_id))) AS stores,
       CAST(count(DISTINCT store_id) AS BIGINT) AS store_count
FROM ({_PSW}) GROUP BY ALL
"""

SUBCLASS_COVERAGE_SQL = f"""
WITH s AS ({_PSW}),
pr AS (SELECT offer_type_id, count(DISTINCT subclass_id) AS promoted_subclasses FROM s GROUP BY ALL),
w AS (SELECT DISTINCT offer_type_id, start_date, end_date, store_id FROM s),
al AS (SELECT w.offer_type_id, count(DISTINCT a.subclass_id) AS all_subclasses
       FROM w JOIN ticket_lines l ON l.store_id = w.store_id AND l.sale_date BETWEEN w.start_date AND w.end_date
       JOIN articles a ON a.article_id = l.article_id AND a.subclass_id IS NOT NULL GROUP BY ALL)
SELECT pr.offer_type_id, pr.promoted_subclasses, coalesce(al.all_subclasses, 0) AS all_subclasses,
       round_even(pr.promoted_subclasses * 100.0 / NULLIF(al.all_subclasses, 0), 1) AS coverage_pct
FROM pr LEFT JOIN al USING (offer_type_id)
"""

_SUBCLASS_PAIRS = f"""
SELECT l.units, l.net_amount, l.net_amount - l.units * l.unit_cost AS margin, a.subclass_id
FROM ({_ML}) l JOIN articles a ON a.article_id = l.article_id AND a.subclass_id IS NOT NULL
JOIN ({_PIM}) p ON p.store_id = l.store_id AND p.subclass_id = a.subclass_id
  AND l.sale_date BETWEEN p.start_date AND p.end_date
"""

PROMO_SALES_SHARE_SQL = f"""
WITH num AS (SELECT subclass_id, min(class_id) AS class_id, sum(net_sales) AS promo_net, sum(margin) AS promo_margin
             FROM ({PROMO_MARGIN_SQL}) GROUP BY subclass_id),
den AS (SELECT subclass_id, CAST(trunc(sum(net_amount)) AS BIGINT) AS subclass_net,
               CAST(trunc(coalesce(sum(margin), 0)) AS BIGINT) AS subclass_margin
        FROM ({_SUBCLASS_PAIRS}) GROUP BY subclass_id)
SELECT num.subclass_id, class_id, CAST(promo_net AS BIGINT) AS promo_net, CAST(promo_margin AS BIGINT) AS promo_margin,
       subclass_net, subclass_margin,
       round_even(promo_net * 100.0 / NULLIF(subclass_net, 0), 1) AS net_share_pct,
       round_even(promo_margin * 100.0 / NULLIF(subclass_margin, 0), 1) AS margin_share_pct
FROM num JOIN den USING (subclass_id)
"""

PROMO_SALES_TOTALS_SQL = f"""
WITH s AS (SELECT CAST(round_even(coalesce(sum(promo_net), 0) / 1000000.0, 0) AS BIGINT) AS promo_net_m,
                  CAST(round_even(coalesce(sum(promo_margin), 0) / 1000000.0, 0) AS BIGINT) AS promo_margin_m,
                  CAST(round_even(coalesce(sum(subclass_net), 0) / 1000000.0, 0) AS BIGINT) AS subclass_net_m,
                  CAST(round_even(coalesce(sum(subclass_margin), 0) / 1000000.0, 0) AS BIGINT) AS subclass_margin_m
           FROM ({PROMO_SALES_SHARE_SQL}))
SELECT *, round_even(promo_net_m * 100.0 / NULLIF(subclass_net_m, 0), 1) AS net_share_pct,
       round_even(promo_margin_m * 100.0 / NULLIF(subclass_margin_m, 0), 1) AS margin_share_pct FROM s
"""

PROMO_UNIT_SHARE_SQL = f"""
WITH num AS (SELECT subclass_id, sum(units) AS pu FROM ({PROMO_SALES_SQL}) GROUP BY ALL),
den AS (SELECT subclass_id, sum(units) AS su FROM ({_SUBCLASS_PAIRS}) GROUP BY ALL)
SELECT subclass_id, CAST(trunc(pu) AS BIGINT) AS promo_units, CAST(trunc(su) AS BIGINT) AS subclass_units,
       round_even(CAST(pu AS DOUBLE) * 100 / NULLIF(CAST(su AS DOUBLE), 0), 1) AS unit_share_pct
FROM num JOIN den USING (subclass_id)
"""

PROMO_UPLIFT_SQL = f"""
WITH u AS (SELECT sale_date, store_id, article_id, min(subclass_id) AS subclass_id, sum(units) AS units
           FROM ({PROMO_SALES_SQL}) GROUP BY ALL),
b AS (SELECT CAST(b.baseline_ts AS DATE) AS sale_date, b.store_id, b.article_id, sum(b.baseline_units) AS baseline_units
      FROM baselines b JOIN shops s ON s.store_id = b.store_id AND s.business_unit = 2 AND s.store_code <> 198
      JOIN promotions p ON p.store_id = b.store_id AND p.article_id = b.article_id
        AND CAST(b.baseline_ts AS DATE) BETWEEN p.start_date AND p.end_date
      WHERE CAST(b.baseline_ts AS DATE) > DATE '2024-07-01'
      GROUP BY ALL)
SELECT u.sale_date, u.store_id, u.article_id, u.subclass_id, CAST(trunc(u.units) AS BIGINT) AS units,
       CAST(trunc(b.baseline_units) AS BIGINT) AS baseline_units,
       CAST(trunc(u.units - b.baseline_units) AS BIGINT) AS diff,
       round_even(CAST(u.units AS DOUBLE) / NULLIF(CAST(b.baseline_units AS DOUBLE), 0), 1) AS ratio
FROM u JOIN b USING (sale_date, store_id, article_id)
"""

UPLIFT_SUMMARY_SQL = f"""
SELECT subclass_id, sum(units) AS units, sum(baseline_units) AS baseline_units,
       sum(units) - sum(baseline_units) AS diff,
       round_even(sum(units) / NULLIF(CAST(sum(baseline_units) AS DOUBLE), 0), 1) AS ratio
FROM ({PROMO_UPLIFT_SQL}) GROUP BY subclass_id
"""

BASELINE_COVERAGE_SQL = f"""
WITH k AS (SELECT DISTINCT sale_date, store_id, article_id FROM ({PROMO_SALES_SQL})),
b AS (SELECT DISTINCT CAST(b.baseline_ts AS DATE) AS sale_date, b.store_id, b.article_id
      FROM baselines b JOIN shops s ON s.store_id = b.store_id AND s.business_unit = 2 AND s.store_code <> 198
      WHERE CAST(b.baseline_ts AS DATE) > DATE '2024-07-01'),
c AS (SELECT count(*) AS promoted_keys,
             count(*) FILTER (WHERE b.sale_date IS NULL) AS missing_keys
      FROM k LEFT JOIN b USING (sale_date, store_id, article_id))
SELECT promoted_keys, missing_keys, round_even(missing_keys * 100.0 / NULLIF(promoted_keys, 0), 1) AS missing_pct FROM c
"""

TICKET_SHARE_SQL = f"""
WITH p AS ({_PIM}),
subs AS (SELECT DISTINCT subclass_id FROM p),
pt AS (SELECT subclass_id, sum(n) AS promo_tickets FROM (
         SELECT subclass_id, sale_date, article_id, store_id, count(DISTINCT ticket_id) AS n
         FROM ({PROMO_SALES_SQL}) GROUP BY ALL) GROUP BY subclass_id),
lw AS (SELECT l.ticket_id, l.sale_date, l.article_id, l.store_id, a.subclass_id
       FROM ({_ML}) l JOIN articles a ON a.article_id = l.article_id AND a.subclass_id IS NOT NULL
       WHERE EXISTS (SELECT 1 FROM p WHERE p.store_id = l.store_id AND p.subclass_id = a.subclass_id
                     AND l.sale_date BETWEEN p.start_date AND p.end_date)),
alt AS (SELECT subclass_id, sum(n) AS all_tickets FROM (
         SELECT subclass_id, sale_date, article_id, store_id, count(DISTINCT ticket_id) AS n FROM lw GROUP BY ALL)
       GROUP BY subclass_id)
SELECT subs.subclass_id, CAST(coalesce(promo_tickets, 0) AS BIGINT) AS promo_tickets,
       CAST(coalesce(all_tickets, 0) AS BIGINT) AS all_tickets,
       round_even(coalesce(promo_tickets, 0) * 100.0 / NULLIF(coalesce(all_tickets, 0), 0), 1) AS ticket_pct
FROM subs LEFT JOIN pt USING (subclass_id) LEFT JOIN alt USING (subclass_id)
"""

EVENT_COUNT_SQL = """
SELECT offer_type_id, min(offer_type_name) AS offer_type_name, count(DISTINCT event_id) AS events
FROM promotions
WHERE offer_type_id IN (10, 11, 12)
  AND (start_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' OR end_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31')
GROUP BY offer_type_id
"""

_HISTORY_PAIRS = """
SELECT strftime(date_trunc('month', l.sale_date), '%Y-%m') AS month, p.offer_type_id, p.start_date, p.end_date,
       a.group_id, a.dept_id, a.class_id, l.units, l.net_amount, l.net_amount - l.units * l.unit_cost AS margin
FROM ticket_lines l
JOIN promotions p ON p.store_id = l.store_id AND p.article_id = l.article_id
  AND l.sale_date BETWEEN p.start_date AND p.end_date
  AND (date_trunc('month', p.start_date) = date_trunc('month', l.sale_date)
       OR date_trunc('month', p.end_date) = date_trunc('month', l.sale_date))
JOIN articles a ON a.article_id = p.article_id AND a.subclass_id IS NOT NULL
WHERE p.offer_type_id IN (10, 11, 12) AND p.store_id IN (SELECT store_id FROM shops)
  AND l.sale_date BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
"""

MONTHLY_PROMO_MARGIN_SQL = f"""
WITH g AS (SELECT month, offer_type_id, start_date, end_date, group_id, dept_id, class_id,
                  CAST(trunc(sum(net_amount)) AS BIGINT) AS net_sales,
                  CAST(trunc(coalesce(sum(margin), 0)) AS BIGINT) AS margin
           FROM ({_HISTORY_PAIRS}) GROUP BY ALL)
SELECT *, round_even(margin * 100.0 / NULLIF(net_sales, 0), 1) AS margin_pct FROM g
"""

PROMO_RESTATEMENT_SQL = """
WITH s AS (
  SELECT date_trunc('month', l.sale_date) AS m, p.offer_type_id, l.net_amount AS net,
         l.net_amount - l.units * l.unit_cost AS margin,
         l.loaded_at < date_trunc('month', l.sale_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS in_time
  FROM (SELECT * FROM ticket_lines UNION ALL BY NAME SELECT * FROM backlog_lines) l
  JOIN promotions p ON p.store_id = l.store_id AND p.article_id = l.article_id
    AND l.sale_date BETWEEN p.start_date AND p.end_date
    AND date_trunc('month', l.sale_date) IN (date_trunc('month', p.start_date), date_trunc('month', p.end_date))
  JOIN articles a ON a.article_id = p.article_id AND a.subclass_id IS NOT NULL
  WHERE p.offer_type_id IN (10, 11, 12) AND p.store_id IN (SELECT store_id FROM shops)
    AND l.sale_date BETWEEN DATE '2023-07-01' AND DATE '2025-06-30')
SELECT strftime(m, '%Y-%m') AS month, offer_type_id, coalesce(sum(net) FILTER (in_time), 0) AS net_published,
       sum(net) AS net_now, coalesce(sum(margin) FILTER (in_time), 0) AS margin_published,
       coalesce(sum(margin), 0) AS margin_now
FROM s GROUP BY ALL
"""

MONTHLY_CLASS_UNITS_SQL = f"""
WITH pu AS (SELECT month, offer_type_id, start_date, end_date, group_id, dept_id, class_id, sum(units) AS promo_units
            FROM ({_HISTORY_PAIRS}) GROUP BY ALL),
cu AS (SELECT strftime(date_trunc('month', l.sale_date), '%Y-%m') AS month, p.offer_type_id, p.start_date,
              p.end_date, pa.group_id, pa.dept_id, pa.class_id, sum(l.units) AS class_units
       FROM ticket_lines l JOIN articles la ON la.article_id = l.article_id AND la.subclass_id IS NOT NULL
       JOIN promotions p ON p.store_id = l.store_id AND l.sale_date BETWEEN p.start_date AND p.end_date
         AND (date_trunc('month', p.start_date) = date_trunc('month', l.sale_date)
              OR date_trunc('month', p.end_date) = date_trunc('month', l.sale_date))
       JOIN articles pa ON pa.article_id = p.article_id AND pa.subclass_id IS NOT NULL AND pa.class_id = la.class_id
       WHERE p.offer_type_id IN (10, 11, 12) AND p.store_id IN (SELECT store_id FROM shops)
         AND l.sale_date BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
       GROUP BY ALL)
SELECT cu.month, cu.offer_type_id, cu.start_date, cu.end_date, cu.group_id, cu.dept_id, cu.class_id,
       coalesce(pu.promo_units, 0) AS promo_units, cu.class_units,
       round_even(CAST(coalesce(pu.promo_units, 0) AS DOUBLE) * 100 / NULLIF(CAST(cu.class_units AS DOUBLE), 0), 1)
         AS unit_share_pct
FROM cu LEFT JOIN pu ON cu.month = pu.month AND cu.offer_type_id = pu.offer_type_id
  AND cu.start_date = pu.start_date AND cu.end_date = pu.end_date AND cu.group_id IS NOT DISTINCT FROM pu.group_id
  AND cu.dept_id IS NOT DISTINCT FROM pu.dept_id AND cu.class_id IS NOT DISTINCT FROM pu.class_id
"""
