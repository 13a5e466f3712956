"""Scheduled jobs: compute a family of reports and publish them together.

Each job takes the ``Tables`` of one folder, its parameters, and the folder it
publishes into. Tables are written as Parquet (or CSV where a person opens them)
and replace their earlier copy; row counts are taken while writing, through
Spark observations, so no report is computed twice just to count it. Results
that several outputs share are checkpointed once to the shared folder, which
cuts their lineage and survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.functions.dates import DateLike, add_months, lit_date, month_bounds, month_text, shift_days, to_date
from promolens.operators import audiences, checks, core, daily, kpis, measurement, products
from promolens.plans.ledger import upsert_campaign
from promolens.sources import versions
from promolens.sources.files import read_csv, replace_table, shared_folder, sheet_ready
from promolens.sources.tables import Tables


def publish(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> int:
    """Write ``df`` to ``path`` in place of the whole earlier copy; return the rows written."""
    obs = Observation()
    replace_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by, fmt)
    return int(obs.get["rows"])


def publish_all(outputs: dict[str, tuple[DataFrame, str]], fmt: str = "parquet", parallel: int = 4) -> dict[str, int]:
    """Publish several independent tables at once; return the rows written per name.

    Each table is its own Spark job; submitting a few from separate threads lets
    the scheduler fill executors that one small job would leave idle.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(publish, df, path, fmt) for name, (df, path) in outputs.items()}
        return {name: f.result() for name, f in futures.items()}


def _summary(spark: SparkSession, counts: dict[str, int], column: str, value, dtype: T.DataType) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("report", T.StringType(), False),
            T.StructField("rows", T.LongType(), False),
            T.StructField(column, dtype, False),
        ]
    )
    return spark.createDataFrame([(name, n, value) for name, n in counts.items()], schema)


# Daily price and stock job


def daily_reports(t: Tables, as_of: DateLike, business_unit: int = 2) -> dict[str, DataFrame]:
    """The five daily reports, each stamped with the refresh day."""
    reports = {
        "offer_prices": daily.offer_prices(t, as_of),
        "median_shelf_price": daily.median_shelf_price(t, as_of),
        "competitor_price": daily.competitor_price(t, "sku"),
        "active_stores": daily.active_stores(t, as_of, business_unit),
        "days_on_hand_report": daily.days_on_hand_report(t, as_of),
    }
    return {
        name: df if "refreshed_on" in df.columns else df.withColumn("refreshed_on", lit_date(as_of))
        for name, df in reports.items()
    }


def daily_report_publish(t: Tables, as_of: DateLike, out: str, business_unit: int = 2) -> DataFrame:
    """Compute the daily reports for ``as_of`` and replace their published copies.

    Each report is written as a CSV sheet under ``out/<report>`` with dates as
    ``yyyy-MM-dd`` text and undefined ratios as null. Returns one row per report
    with its row count and refresh day; a rerun for the same day publishes the
    same data.
    """
    counts = publish_all(
        {name: (sheet_ready(df), f"{out}/{name}") for name, df in daily_reports(t, as_of, business_unit).items()},
        fmt="csv",
    )
    return _summary(t.spark, counts, "refreshed_on", to_date(as_of), T.DateType())


# Monthly promotion KPI job


def monthly_kpis(t: Tables, month: str, as_of: DateLike, offer_types=(10, 11, 12)) -> dict[str, DataFrame]:
    """The sixteen tables of the monthly promotion KPI workbook."""
    return {
        "published_articles": kpis.published_articles(t, month, offer_types),
        "promo_margin": kpis.promo_margin(t, month, offer_types=offer_types),
        "subclass_coverage": kpis.subclass_coverage(t, month, offer_types=offer_types),
        "promo_sales_share": kpis.promo_sales_share(t, month, offer_types=offer_types),
        "promo_sales_totals": kpis.promo_sales_totals(t, month, offer_types=offer_types),
        "promo_unit_share": kpis.promo_unit_share(t, month, offer_types=offer_types),
        "promo_uplift": kpis.promo_uplift(t, month, as_of, offer_types=offer_types),
        "uplift_summary": kpis.uplift_summary(t, month, as_of, offer_types=offer_types),
        "baseline_coverage": kpis.baseline_coverage(t, month, as_of, offer_types=offer_types),
        "ticket_share": kpis.ticket_share(t, month, offer_types=offer_types),
        "event_count": kpis.event_count(t, month, offer_types),
        "promo_store_lists": kpis.promo_store_lists(t, month, offer_types=offer_types),
        "prior_offer_prices": daily.prior_offer_prices(t, as_of),
        "latest_offer_price": daily.latest_offer_price(daily.prior_offer_prices(t, as_of), "first"),
        "median_shelf_price": daily.median_shelf_price(t, as_of),
        "competitor_price": daily.competitor_price(t, "sku"),
    }


def monthly_kpi_publish(t: Tables, month: str, as_of: DateLike, out: str, offer_types=(10, 11, 12)) -> DataFrame:
    """Publish the month's KPI tables under ``out/month=<month>/<report>``.

    A rerun of the same month replaces that month's tables; other months' folders
    are never touched. Returns one row per table with its row count.
    """
    counts = publish_all(
        {name: (df, f"{out}/month={month}/{name}") for name, df in monthly_kpis(t, month, as_of, offer_types).items()}
    )
    return _summary(t.spark, counts, "month", month, T.StringType())


# Two-year margin history


def margin_history_publish(
    t: Tables, first_month: str, last_month: str, out: str, offer_types=(10, 11, 12)
) -> DataFrame:
    """Publish monthly promoted margin with the class unit share as one table
    partitioned by month; rerunning a month replaces only that month's partition.
    Returns the published table."""
    history = kpis.margin_history(t, first_month, last_month, offer_types)
    months = [first_month]
    while months[-1] < last_month:
        months.append(month_text(add_months(f"{months[-1]}-01", 1)))
    versions.replace_partitions(history, out, "month", months)
    return versions.read_table(t.spark, out, history.schema, months)


# Product profile for buyers


def product_profile_publish(
    t: Tables, featured, as_of: DateLike, out: str, offer_types=(10, 11, 12)
) -> DataFrame:
    """Publish the profile of a requested SKU list beside its promotion outlook and
    the SKUs whose basket label conflicts; return the profile."""
    profile = products.product_profile(t, featured, as_of, offer_types)
    publish_all(
        {
            "product_profile": (profile, f"{out}/product_profile"),
            "promo_outlook": (products.promo_outlook(t, featured, as_of, to_date(as_of).year), f"{out}/promo_outlook"),
            "conflicting_baskets": (
                checks.conflicting_values(products.latest_basket_class(t), "sku", "basket"),
                f"{out}/conflicting_baskets",
            ),
        }
    )
    return t.spark.read.schema(profile.schema).parquet(f"{out}/product_profile")


# Weekly campaign audiences


class AudienceOverlap(ValueError):
    """A customer was chosen by two audiences of one campaign."""


def audience_export(rows: DataFrame, subclass_names: DataFrame, folder: str) -> DataFrame:
    """Export campaign rows as one CSV folder per profile and subclass.

    Exports carry profile, subclass, subclass name, customer, email and phone;
    identity documents are never exported. Every value is written as text, so
    phone numbers keep their leading zeros, and null stays empty. Returns the
    exported rows as read back from the files.
    """
    export = rows.join(subclass_names.select("subclass_id", "subclass_name"), "subclass_id", "left").select(
        "profile",
        "subclass_id",
        "subclass_name",
        F.col("customer_id").cast("string").alias("customer_id"),
        "email",
        "phone",
    )
    publish(export, folder, fmt="csv", partition_by=["profile", "subclass_id"])
    text = T.StructType(
        [
            T.StructField("subclass_name", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("phone", T.StringType()),
            T.StructField("profile", T.StringType()),
            T.StructField("subclass_id", T.LongType()),
        ]
    )
    back = read_csv(rows.sparkSession, folder, text)
    return back.select(
        "profile", "subclass_id", "subclass_name", F.col("customer_id").cast("long").alias("customer_id"), "email", "phone"
    )


def weekly_audience_build(
    t: Tables,
    featured,
    campaign: str,
    as_of: DateLike,
    region_id: int,
    ledger_path: str,
    export_folder: str,
) -> DataFrame:
    """The weekly campaign job.

    Chooses the featured subclasses, builds the lapsed, active and regional
    win-back audiences, fails if any customer falls in two of them, replaces the
    campaign's rows in the ledger and exports the audience per profile and
    subclass. Returns the campaign's ledger rows.
    """
    shared_folder(t.spark)
    subs = core.featured_subclasses(t, featured)
    lapsed = audiences.lapsed_audience(t, subs, as_of)
    active = audiences.active_audience(t, subs, as_of)
    winback = audiences.regional_winback(
        t, subs, audiences.region_stores(t, region_id), as_of, exclude=(lapsed, active)
    )
    tagged = [("lapsed", "lapsed", lapsed), ("active", "active", active), ("winback", "lapsed", winback)]
    parts = [
        a.select("customer_id", "subclass_id", "email", "phone").withColumn("audience", F.lit(tag)).withColumn(
            "profile", F.lit(profile)
        )
        for tag, profile, a in tagged
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # Not opted out, by construction of every audience; kept as a hard rule here too.
    allowed = t.members.where(~F.coalesce(F.col("opted_out"), F.lit(False))).select("customer_id")
    union = union.join(allowed, "customer_id", "left_semi").checkpoint()
    overlap = union.groupBy("customer_id").agg(F.count_distinct("audience").alias("n")).where("n > 1")
    if overlap.limit(1).count() > 0:
        raise AudienceOverlap(f"customers in two audiences of campaign {campaign!r}")
    rows = audiences.campaign_rows(
        t,
        [(p, union.where(F.col("audience") == tag)) for tag, p, _ in tagged],
        campaign,
        shift_days(as_of, 1),
    ).checkpoint()
    upsert_campaign(t.spark, ledger_path, rows, [campaign.upper()])
    audience_export(rows, subs, export_folder)
    return rows


# Featured-article segments


def featured_segments_build(t: Tables, featured, as_of: DateLike, out: str) -> DataFrame:
    """Build the five featured segments, export each split by featured article or
    subclass, and return their sizes.

    Exports carry the masked document, never the full number, and a phone only
    for members with the messaging flag.
    """
    shared_folder(t.spark)
    segments = {
        name: df.checkpoint() for name, df in audiences.featured_segments(t, featured, as_of).items()
    }
    contact = core.contactable(t, "any", valid_identity_only=False).select(
        "customer_id", "first_name", "masked_doc", "phone", "email"
    )
    for name, df in segments.items():
        split = audiences.SEGMENT_SPLIT[name]
        keep = [c for c in df.columns if c not in ("first_name", "masked_doc", "phone", "email")]
        export = df.select(keep).join(contact, "customer_id", "inner")
        publish(export, f"{out}/segment={name}", fmt="csv", partition_by=[split])
    return audiences.audience_sizes(t, featured, as_of, segments)


def affinity_segments_build(t: Tables, featured, as_of: DateLike, out: str, min_score: int = 4) -> DataFrame:
    """Build and export the two messaging segments that need high affinity: buyers of a featured
    subclass without the featured SKU (2.2), and visitors who did not buy the subclass (3.2).

    Exports are split by segment and subclass and carry the masked document, never the full
    number. Returns the exported rows.
    """
    shared_folder(t.spark)
    not_sku = audiences.subclass_not_sku(t, featured, as_of, min_score)
    cross_sell = audiences.featured_cross_sell(t, featured, as_of, min_score, "messaging")
    chosen = not_sku.withColumn("segment", F.lit("2.2")).unionByName(
        cross_sell.withColumn("segment", F.lit("3.2")), allowMissingColumns=True
    )
    contact = core.contactable(t, "messaging").select("customer_id", "masked_doc", "phone")
    rows = chosen.join(contact, "customer_id").select(
        "segment", "customer_id", "subclass_id", "sku", "brand_name", "masked_doc", "phone"
    ).checkpoint()
    publish(rows, out, fmt="csv", partition_by=["segment", "subclass_id"])
    return rows


# Campaign measurement


RESULT_KEYS = ["campaign", "send_date", "profile"]


def campaign_results(
    t: Tables, campaigns: Sequence[str] | None = None, window_days: int = 7, business_unit: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Reach, return, conversion and attributed sales per campaign and profile, and the
    audience they are measured on; of all campaigns or of those named (exactly as written)."""
    shared_folder(t.spark)
    audience = measurement.campaign_audience(t, campaigns).checkpoint()
    keys = audience.select(RESULT_KEYS).distinct()
    ret = measurement.return_rate(t, audience, window_days, business_unit)
    conv = measurement.conversion_rate(t, audience, window_days, match="any").select(
        *RESULT_KEYS, "buyers", "conversion_pct"
    )
    sales = measurement.attributed_sales(t, audience, window_days, match="pair")
    results = (
        keys.join(ret, RESULT_KEYS, "left")
        .join(conv, RESULT_KEYS, "left")
        .join(sales, RESULT_KEYS, "left")
        .select(
            *RESULT_KEYS,
            "contacted",
            "returned",
            "return_pct",
            "buyers",
            "conversion_pct",
            "net_k",
            "margin_k",
        )
    )
    return results, audience


def campaign_results_publish(t: Tables, out: str, window_days: int = 7, business_unit: int = 2) -> DataFrame:
    """Publish the results of all campaigns and their conversion by subclass, partitioned by
    campaign; return the results."""
    results, audience = campaign_results(t, None, window_days, business_unit)
    measured = [r["campaign"] for r in audience.select("campaign").distinct().collect()]
    by_subclass = measurement.conversion_by_subclass(t, audience, window_days, match="any")
    versions.replace_partitions(results, f"{out}/campaign_results", "campaign", measured)
    versions.replace_partitions(by_subclass, f"{out}/conversion_by_subclass", "campaign", measured)
    return versions.read_table(t.spark, f"{out}/campaign_results", results.schema, measured)


def campaign_report(
    t: Tables, campaigns: Sequence[str], out: str, window_days: int = 7, business_unit: int = 2, best: int = 3
) -> DataFrame:
    """Measure the named campaigns after their week and publish them with their best subclasses.

    ``best_subclasses`` lists the subclasses with the highest conversion, best first, ties
    to the lower id; it is empty where nothing was bought. Only the named campaigns' rows in
    the published table are replaced, also when a name has no audience any more. Returns these rows.
    """
    results, audience = campaign_results(t, campaigns, window_days, business_unit)
    order = F.sort_array(F.collect_list(F.struct((-F.col("conversion_pct")).alias("worst"), "subclass_id")))
    ranked = (
        measurement.conversion_by_subclass(t, audience, window_days, match="any")
        .groupBy(*RESULT_KEYS)
        .agg(F.slice(order, 1, best)["subclass_id"].alias("best_subclasses"))
    )
    none = F.array().cast("array<long>")
    report = results.join(ranked, RESULT_KEYS, "left").select(
        *results.columns, F.coalesce("best_subclasses", none).alias("best_subclasses")
    )
    versions.replace_partitions(report, out, "campaign", campaigns)
    return versions.read_table(t.spark, out, report.schema, campaigns)


def campaign_comparison(
    t: Tables, first_start_from: DateLike, first_start_to: DateLike, retrospective_month: str, out: str
) -> DataFrame:
    """Compare SKU campaigns side by side; publish the comparison with the
    retrospective audience and the audience campaigns' scorecard beside it."""
    campaigns, campaign_skus = measurement.sku_campaigns(t, first_start_from, first_start_to)
    comparison = measurement.compare_campaigns(t, campaigns, campaign_skus)
    first, last = month_bounds(retrospective_month)
    retrospective = audiences.retrospective_audience(t, audiences.promoted_skus(t, first, last), first, last, first)
    publish_all(
        {
            "compare_campaigns": (comparison, f"{out}/compare_campaigns"),
            "retrospective_audience": (retrospective, f"{out}/retrospective_audience"),
            "campaign_scorecard": (
                measurement.campaign_scorecard(t, measurement.campaign_audience(t)),
                f"{out}/campaign_scorecard",
            ),
        }
    )
    return t.spark.read.schema(comparison.schema).parquet(f"{out}/compare_campaigns")


def regional_cohort_study(
    t: Tables, region_id: int, as_of: DateLike, months: int, year: int, since: DateLike, out: str,
    business_unit: int = 2,
) -> DataFrame:
    """Study a region's contacted customers: publish the cohort, its monthly
    behaviour and its response after contact; return the response table."""
    shared_folder(t.spark)
    cohort = measurement.regional_cohort(
        t, audiences.region_stores(t, region_id), as_of, months, business_unit
    ).checkpoint()
    response = measurement.post_contact_response(t, cohort, since)
    publish_all(
        {
            "regional_cohort": (cohort, f"{out}/regional_cohort"),
            "cohort_behaviour": (measurement.cohort_behaviour(t, cohort, year), f"{out}/cohort_behaviour"),
            "post_contact_response": (response, f"{out}/post_contact_response"),
        }
    )
    return t.spark.read.schema(response.schema).parquet(f"{out}/post_contact_response")


# DuckDB statements of what each job returns, built from the reports' own statements.

WEEKLY_AUDIENCE_BUILD_SQL = audiences.CAMPAIGN_ROWS_SQL

AUDIENCE_EXPORT_SQL = f"""
SELECT r.profile, r.subclass_id, f.subclass_name, r.customer_id, r.email, r.phone
FROM ({audiences.CAMPAIGN_ROWS_SQL}) r LEFT JOIN ({core.FEATURED_SUBCLASSES_SQL}) f USING (subclass_id)
"""

FEATURED_SEGMENTS_BUILD_SQL = audiences.AUDIENCE_SIZES_SQL

PRODUCT_PROFILE_PUBLISH_SQL = products.PRODUCT_PROFILE_SQL

REGIONAL_COHORT_STUDY_SQL = measurement.POST_CONTACT_RESPONSE_SQL

MARGIN_HISTORY_PUBLISH_SQL = f"""
SELECT m.*, u.promo_units, u.class_units, u.unit_share_pct
FROM ({kpis.MONTHLY_PROMO_MARGIN_SQL}) m LEFT JOIN ({kpis.MONTHLY_CLASS_UNITS_SQL}) u
  ON m.month = u.month AND m.offer_type_id = u.offer_type_id AND m.start_date = u.start_date
 AND m.end_date = u.end_date AND m.group_id IS NOT DISTINCT FROM u.group_id
 AND m.dept_id IS NOT DISTINCT FROM u.dept_id AND m.class_id IS NOT DISTINCT FROM u.class_id
"""

CAMPAIGN_RESULTS_SQL = f"""
SELECT r.campaign, r.send_date, r.profile, r.contacted, r.returned, r.return_pct,
       c.buyers, c.conversion_pct, s.net_k, s.margin_k
FROM ({measurement.RETURN_RATE_SQL}) r
JOIN ({measurement.CONVERSION_RATE_SQL}) c USING (campaign, send_date, profile)
JOIN ({measurement.ATTRIBUTED_SALES_SQL}) s USING (campaign, send_date, profile)
"""

CAMPAIGN_REPORT_SQL = f"""
WITH ranked AS (
  SELECT campaign, send_date, profile, subclass_id,
         row_number() OVER (PARTITION BY campaign, send_date, profile ORDER BY conversion_pct DESC, subclass_id) AS place
  FROM ({measurement.CONVERSION_BY_SUBCLASS_SQL}))
SELECT r.*, coalesce((SELECT list(subclass_id ORDER BY place) FROM ranked b
                      WHERE b.campaign = r.campaign AND b.send_date = r.send_date AND b.profile = r.profile AND place <= 3),
                     []) AS best_subclasses
FROM ({CAMPAIGN_RESULTS_SQL}) r WHERE r.campaign IN ('FLASH 12', 'FLASH 20')
"""


def _counts_sql(statements: dict[str, str], column: str, value: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, count(*) AS rows, {value} AS {column} FROM ({sql})"
        for name, sql in statements.items()
    )


DAILY_REPORT_PUBLISH_SQL = _counts_sql(
    {
        "offer_prices": daily.OFFER_PRICES_SQL,
        "median_shelf_price": daily.MEDIAN_SHELF_PRICE_SQL,
        "competitor_price": daily.COMPETITOR_PRICE_SQL,
        "active_stores": daily.ACTIVE_STORES_SQL,
        "days_on_hand_report": daily.DAYS_ON_HAND_REPORT_SQL,
    },
    "refreshed_on",
    "DATE '2025-07-01'",
)

MONTHLY_KPI_PUBLISH_SQL = _counts_sql(
    {
        "published_articles": kpis.PUBLISHED_ARTICLES_SQL,
        "promo_margin": kpis.PROMO_MARGIN_SQL,
        "subclass_coverage": kpis.SUBCLASS_COVERAGE_SQL,
        "promo_sales_share": kpis.PROMO_SALES_SHARE_SQL,
        "promo_sales_totals": kpis.PROMO_SALES_TOTALS_SQL,
        "promo_unit_share": kpis.PROMO_UNIT_SHARE_SQL,
        "promo_uplift": kpis.PROMO_UPLIFT_SQL,
        "uplift_summary": kpis.UPLIFT_SUMMARY_SQL,
        "baseline_coverage": kpis.BASELINE_COVERAGE_SQL,
        "ticket_share": kpis.TICKET_SHARE_SQL,
        "event_count": kpis.EVENT_COUNT_SQL,
        "promo_store_lists": kpis.PROMO_STORE_LISTS_SQL,
        "prior_offer_prices": daily.PRIOR_OFFER_PRICES_SQL,
        "latest_offer_price": daily.LATEST_OFFER_PRICE_SQL,
        "median_shelf_price": daily.MEDIAN_SHELF_PRICE_SQL,
        "competitor_price": daily.COMPETITOR_PRICE_SQL,
    },
    "month",
    "'2025-05'",
)

CAMPAIGN_COMPARISON_SQL = measurement.COMPARE_CAMPAIGNS_SQL
