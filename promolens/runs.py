"""Standard runs: one function per report, taking a session and the folder of raw tables.

Each function loads the tables of ``path`` with their declared schemas and runs
one report with the chain's standard parameters (``promolens.params.STANDARD``).
They are the entry points a scheduler calls; the operators they wrap take every
parameter explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.dates import add_months, month_bounds, month_text, shift_days
from promolens.operators import approx, audiences, checks, core, daily, kpis, measurement, products
from promolens.plans import jobs, ledger, stores
from promolens.params import STANDARD
from promolens.sources.files import run_folder
from promolens.sources.tables import Tables

P = STANDARD


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


# Shared building blocks


def article_catalog(spark: SparkSession, path: str) -> DataFrame:
    return core.article_catalog(_t(spark, path))


def featured_subclasses(spark: SparkSession, path: str) -> DataFrame:
    return core.featured_subclasses(_t(spark, path), P.featured_articles)


def customer_purchases(spark: SparkSession, path: str) -> DataFrame:
    return core.customer_purchases(
        _t(spark, path), add_months(P.as_of, -1), shift_days(P.as_of, -1), business_unit=P.business_unit
    )


def recent_visitors(spark: SparkSession, path: str) -> DataFrame:
    return core.recent_visitors(_t(spark, path), P.as_of, 1, P.business_unit)


def contactable(spark: SparkSession, path: str) -> DataFrame:
    return core.contactable(_t(spark, path), "messaging", True)


# Daily price and stock reports


def days_on_hand_by_article(spark: SparkSession, path: str) -> DataFrame:
    return daily.days_on_hand_by_article(_t(spark, path), P.as_of)


def days_on_hand_by_subclass(spark: SparkSession, path: str) -> DataFrame:
    return daily.days_on_hand_by_subclass(_t(spark, path), P.as_of)


def days_on_hand_report(spark: SparkSession, path: str) -> DataFrame:
    return daily.days_on_hand_report(_t(spark, path), P.as_of)


def offer_prices(spark: SparkSession, path: str) -> DataFrame:
    return daily.offer_prices(_t(spark, path), P.as_of)


def median_shelf_price(spark: SparkSession, path: str) -> DataFrame:
    return daily.median_shelf_price(_t(spark, path), P.as_of)


def competitor_price(spark: SparkSession, path: str) -> DataFrame:
    return daily.competitor_price(_t(spark, path), "sku")


def local_price_gaps(spark: SparkSession, path: str) -> DataFrame:
    return daily.local_price_gaps(_t(spark, path), P.as_of)


def promo_stock_risk(spark: SparkSession, path: str) -> DataFrame:
    return daily.stock_risk(_t(spark, path), P.as_of)


def active_stores(spark: SparkSession, path: str) -> DataFrame:
    return daily.active_stores(_t(spark, path), P.as_of, P.business_unit)


def prior_offer_prices(spark: SparkSession, path: str) -> DataFrame:
    return daily.prior_offer_prices(_t(spark, path), P.as_of)


def latest_offer_price(spark: SparkSession, path: str) -> DataFrame:
    return daily.latest_offer_price(daily.prior_offer_prices(_t(spark, path), P.as_of), "first")


# Monthly promotion KPIs


def promos_in_month(spark: SparkSession, path: str) -> DataFrame:
    return kpis.promos_in_month(_t(spark, path), P.kpi_month, P.offer_types)


def promo_sales(spark: SparkSession, path: str) -> DataFrame:
    return kpis.promo_sales(_t(spark, path), P.kpi_month, "article", "per_promo", P.offer_types)


def published_articles(spark: SparkSession, path: str) -> DataFrame:
    return kpis.published_articles(_t(spark, path), P.kpi_month, P.offer_types)


def promo_margin(spark: SparkSession, path: str) -> DataFrame:
    return kpis.promo_margin(_t(spark, path), P.kpi_month)


def subclass_coverage(spark: SparkSession, path: str) -> DataFrame:
    return kpis.subclass_coverage(_t(spark, path), P.kpi_month)


def promo_sales_share(spark: SparkSession, path: str) -> DataFrame:
    return kpis.promo_sales_share(_t(spark, path), P.kpi_month)


def promo_sales_totals(spark: SparkSession, path: str) -> DataFrame:
    return kpis.promo_sales_totals(_t(spark, path), P.kpi_month)


def promo_unit_share(spark: SparkSession, path: str) -> DataFrame:
    return kpis.promo_unit_share(_t(spark, path), P.kpi_month)


def promo_uplift(spark: SparkSession, path: str) -> DataFrame:
    return kpis.promo_uplift(_t(spark, path), P.kpi_month, P.as_of)


def uplift_summary(spark: SparkSession, path: str) -> DataFrame:
    return kpis.uplift_summary(_t(spark, path), P.kpi_month, P.as_of)


def baseline_coverage(spark: SparkSession, path: str) -> DataFrame:
    return kpis.baseline_coverage(_t(spark, path), P.kpi_month, P.as_of)


def ticket_share(spark: SparkSession, path: str) -> DataFrame:
    return kpis.ticket_share(_t(spark, path), P.kpi_month)


def event_count(spark: SparkSession, path: str) -> DataFrame:
    return kpis.event_count(_t(spark, path), P.kpi_month, P.offer_types)


def promo_store_lists(spark: SparkSession, path: str) -> DataFrame:
    return kpis.promo_store_lists(_t(spark, path), P.kpi_month)


def monthly_promo_margin(spark: SparkSession, path: str) -> DataFrame:
    return kpis.monthly_promo_margin(_t(spark, path), P.history_first_month, P.history_last_month, P.offer_types)


def promo_restatement(spark: SparkSession, path: str) -> DataFrame:
    return kpis.promo_restatement(_t(spark, path), P.history_first_month, P.history_last_month, P.offer_types)


def monthly_class_units(spark: SparkSession, path: str) -> DataFrame:
    return kpis.monthly_class_units(_t(spark, path), P.history_first_month, P.history_last_month, P.offer_types)


# Audiences


def _featured(t: Tables) -> DataFrame:
    return core.featured_subclasses(t, P.featured_articles)


def _weekly_audiences(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    subs = _featured(t)
    lapsed = audiences.lapsed_audience(t, subs, P.as_of)
    active = audiences.active_audience(t, subs, P.as_of)
    winback = audiences.regional_winback(
        t, subs, audiences.region_stores(t, P.region_id), P.as_of, exclude=(lapsed, active)
    )
    return lapsed, active, winback


def article_buyers(spark: SparkSession, path: str) -> DataFrame:
    return audiences.article_buyers(_t(spark, path), P.featured_articles, P.as_of)


def subclass_not_article(spark: SparkSession, path: str) -> DataFrame:
    return audiences.subclass_not_article(_t(spark, path), P.featured_articles, P.as_of)


def featured_cross_sell(spark: SparkSession, path: str) -> DataFrame:
    return audiences.featured_cross_sell(_t(spark, path), P.featured_articles, P.as_of)


def subclass_not_brand(spark: SparkSession, path: str) -> DataFrame:
    return audiences.subclass_not_brand(_t(spark, path), P.featured_articles, P.as_of)


def featured_lapsed(spark: SparkSession, path: str) -> DataFrame:
    return audiences.featured_lapsed(_t(spark, path), P.featured_articles, P.as_of)


def audience_sizes(spark: SparkSession, path: str) -> DataFrame:
    return audiences.audience_sizes(_t(spark, path), P.featured_articles, P.as_of)


def lapsed_audience(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return audiences.lapsed_audience(t, _featured(t), P.as_of)


def active_audience(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return audiences.active_audience(t, _featured(t), P.as_of)


def dominant_store(spark: SparkSession, path: str) -> DataFrame:
    return audiences.dominant_store(_t(spark, path), P.as_of)


def regional_winback(spark: SparkSession, path: str) -> DataFrame:
    return _weekly_audiences(_t(spark, path))[2]


def winback_tiers(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return audiences.winback_tiers(t, _weekly_audiences(t)[2], P.as_of)


def campaign_rows(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    lapsed, active, winback = _weekly_audiences(t)
    return audiences.campaign_rows(
        t, [("lapsed", lapsed), ("active", active), ("lapsed", winback)], P.campaign, shift_days(P.as_of, 1)
    )


def retrospective_audience(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    first, last = month_bounds(P.retrospective_month)
    return audiences.retrospective_audience(t, audiences.promoted_skus(t, first, last), first, last, first)


# Campaign measurement


def _audience(t: Tables) -> DataFrame:
    return measurement.campaign_audience(t)


def _sku_campaigns(t: Tables) -> tuple[DataFrame, DataFrame]:
    return measurement.sku_campaigns(t, P.campaign_events_from, P.campaign_events_to)


def _cohort(t: Tables) -> DataFrame:
    return measurement.regional_cohort(t, audiences.region_stores(t, P.region_id), P.as_of, 6, P.business_unit)


def campaign_audience(spark: SparkSession, path: str) -> DataFrame:
    return _audience(_t(spark, path))


def campaign_reach(spark: SparkSession, path: str) -> DataFrame:
    return measurement.campaign_reach(_audience(_t(spark, path)))


def return_rate(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return measurement.return_rate(t, _audience(t))


def conversion_rate(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return measurement.conversion_rate(t, _audience(t), match="any")


def conversion_by_subclass(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return measurement.conversion_by_subclass(t, _audience(t), match="any")


def attributed_sales(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return measurement.attributed_sales(t, _audience(t), match="pair")


def campaign_results_by_region(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return measurement.campaign_results_by_region(t, measurement.campaign_audience(t), P.as_of)


def campaign_scorecard(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return measurement.campaign_scorecard(t, _audience(t))


def median_basket(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return measurement.median_basket(t, *_sku_campaigns(t))


def compare_campaigns(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return measurement.compare_campaigns(t, *_sku_campaigns(t))


def regional_cohort(spark: SparkSession, path: str) -> DataFrame:
    return _cohort(_t(spark, path))


def cohort_behaviour(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return measurement.cohort_behaviour(t, _cohort(t), P.cohort_year)


def post_contact_response(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return measurement.post_contact_response(t, _cohort(t), P.response_since)


# Product profiling


def promo_outlook(spark: SparkSession, path: str) -> DataFrame:
    return products.promo_outlook(_t(spark, path), P.featured_articles, P.as_of, P.as_of.year)


def sales_ranks(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return products.sales_ranks(t, products.listed_skus(t, P.featured_articles), P.as_of)


def latest_basket_class(spark: SparkSession, path: str) -> DataFrame:
    return products.latest_basket_class(_t(spark, path))


def product_metrics(spark: SparkSession, path: str) -> DataFrame:
    return products.product_metrics(_t(spark, path), month_text(add_months(P.as_of, -1)))


def promo_frequency(spark: SparkSession, path: str) -> DataFrame:
    return products.promo_frequency(
        _t(spark, path), month_text(add_months(P.as_of, -6)), month_text(add_months(P.as_of, -1)), P.offer_types
    )


def product_profile(spark: SparkSession, path: str) -> DataFrame:
    return products.product_profile(_t(spark, path), P.featured_articles, P.as_of, P.offer_types)


# Data checks


def duplicate_rows(spark: SparkSession, path: str) -> DataFrame:
    return checks.duplicate_rows(_t(spark, path).campaign_ledger, ["campaign", "send_date", "customer_id", "subclass_id"])


def ledger_audit(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return checks.ledger_audit(t.campaign_ledger, t.members)


def conflicting_values(spark: SparkSession, path: str) -> DataFrame:
    return checks.conflicting_values(products.latest_basket_class(_t(spark, path)), "sku", "basket")


def reconcile_counts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    winback = _weekly_audiences(t)[2]
    return checks.reconcile_counts(winback, winback, "customer_id", _featured(t))


def value_counts(spark: SparkSession, path: str) -> DataFrame:
    return checks.value_counts(_t(spark, path).campaign_ledger, "campaign", "customer_id")


def distinct_counts(spark: SparkSession, path: str) -> DataFrame:
    return checks.distinct_counts(_t(spark, path).members)


# Approximate aggregates


def approx_campaign_reach(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_campaign_reach(_t(spark, path))


def approx_median_shelf_price(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_median_shelf_price(_t(spark, path), P.as_of)


# Scheduled jobs that publish. Each run writes into a fresh folder of its own under
# the shared folder named by spark.checkpoint.dir.


def daily_report_publish(spark: SparkSession, path: str) -> DataFrame:
    return jobs.daily_report_publish(_t(spark, path), P.as_of, run_folder(spark, "daily_reports"), P.business_unit)


def monthly_kpi_publish(spark: SparkSession, path: str) -> DataFrame:
    return jobs.monthly_kpi_publish(
        _t(spark, path), P.kpi_month, P.as_of, run_folder(spark, "monthly_kpis"), P.offer_types
    )


def margin_history_publish(spark: SparkSession, path: str) -> DataFrame:
    return jobs.margin_history_publish(
        _t(spark, path),
        P.history_first_month,
        P.history_last_month,
        run_folder(spark, "margin_history"),
        P.offer_types,
    )


def product_profile_publish(spark: SparkSession, path: str) -> DataFrame:
    return jobs.product_profile_publish(
        _t(spark, path), P.featured_articles, P.as_of, run_folder(spark, "product_profile"), P.offer_types
    )


def _ledger_copy(spark: SparkSession, t: Tables, folder: str) -> str:
    """The given ledger stored partitioned by campaign under ``folder``."""
    ledger.store_ledger(t.campaign_ledger, f"{folder}/ledger")
    return f"{folder}/ledger"


def weekly_audience_build(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    folder = run_folder(spark, "weekly_audience")
    return jobs.weekly_audience_build(
        t,
        P.featured_articles,
        P.campaign,
        P.as_of,
        P.region_id,
        _ledger_copy(spark, t, folder),
        f"{folder}/export",
    )


def audience_export(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    rows = campaign_rows(spark, path)
    return jobs.audience_export(rows, _featured(t), f"{run_folder(spark, 'audience_export')}/export")


def featured_segments_build(spark: SparkSession, path: str) -> DataFrame:
    return jobs.featured_segments_build(
        _t(spark, path), P.featured_articles, P.as_of, run_folder(spark, "featured_segments")
    )


def affinity_segments_build(spark: SparkSession, path: str) -> DataFrame:
    """The featured list is kept by SKU here, so every article that shares a SKU counts."""
    t = _t(spark, path)
    featured = t.articles.where(F.col("article_id").isin(list(P.featured_articles)) & F.col("sku").isNotNull()).select("sku")
    return jobs.affinity_segments_build(t, featured, P.as_of, f"{run_folder(spark, 'affinity_segments')}/export")


def dominant_store_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Two refreshes a month apart: the first knows what was loaded by the end of its day, the second all rows."""
    t, folder = _t(spark, path), run_folder(spark, "dominant_stores")
    loaded = dt.datetime.combine(shift_days(P.previous_refresh, 1), dt.time(), dt.timezone.utc)
    stores.refresh_dominant_stores(t, P.previous_refresh, folder, loaded)
    stores.refresh_dominant_stores(t, P.as_of, folder)
    return stores.store_moves(spark, folder, P.previous_refresh, P.as_of)


def campaign_results(spark: SparkSession, path: str) -> DataFrame:
    return jobs.campaign_results_publish(_t(spark, path), run_folder(spark, "campaign_results"))


def campaign_report(spark: SparkSession, path: str) -> DataFrame:
    return jobs.campaign_report(_t(spark, path), P.measured_campaigns, run_folder(spark, "campaign_report"))


def campaign_comparison(spark: SparkSession, path: str) -> DataFrame:
    return jobs.campaign_comparison(
        _t(spark, path),
        P.campaign_events_from,
        P.campaign_events_to,
        P.retrospective_month,
        run_folder(spark, "campaign_comparison"),
    )


def regional_cohort_study(spark: SparkSession, path: str) -> DataFrame:
    return jobs.regional_cohort_study(
        _t(spark, path),
        P.region_id,
        P.as_of,
        6,
        P.cohort_year,
        P.response_since,
        run_folder(spark, "regional_cohort_study"),
        P.business_unit,
    )
