"""Reports on small built rows that show single rules: ties, missing keys, times at the limit. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from promolens.functions.numeric import pct
from promolens.operators import checks, daily, kpis, measurement
from promolens.plans import jobs
from promolens.sources import versions
from promolens.sources.schemas import SCHEMAS
from promolens.sources.tables import Tables

MONDAY = dt.date(2025, 6, 2)
SHOPS = [
    {"store_id": 1, "store_code": 1, "business_unit": 2, "region_id": 7, "region_name": "North"},
    {"store_id": 2, "store_code": 2, "business_unit": 2, "region_id": 8, "region_name": "South"},
    {"store_id": 3, "store_code": 3, "business_unit": 1, "region_id": 8, "region_name": "Old south"},
]
ARTICLES = [{"article_id": 100 + i, "sku": f"0{i}", "section_id": 1, "subclass_id": i, "class_id": 1} for i in range(1, 5)]


@pytest.fixture
def tables(spark):
    def make(**given) -> Tables:
        """Tables with the given rows (as dicts; other columns are null); all others are empty."""
        given = {"shops": SHOPS, "articles": ARTICLES} | given
        frames = {}
        for name, schema in SCHEMAS.items():
            rows = [tuple(row.get(f.name) for f in schema) for row in given.get(name, [])]
            frames[name] = spark.createDataFrame(rows, schema)
        return Tables(spark, "unused", overrides=frames)

    return make


def test_latest_quote_wins_and_its_lowest_price(tables):
    day = dt.date(2025, 6, 30)
    quotes = [(1, 101, 0, "9"), (1, 101, 1, "8"), (1, 101, 1, "7"), (1, 101, 1, "7"), (1, 101, 2, None), (1, 101, 3, "1")]
    quotes += [(1, 102, 0, "0"), (2, 101, 0, "5"), (1, 999, 0, "5")]
    t = tables(
        competitor_quotes=[
            {"store_id": s, "article_id": a, "quote_date": day + dt.timedelta(d - 2), "price": p and Decimal(p)} for s, a, d, p in quotes
        ],
        stock_days=[
            {"store_id": s, "article_id": a, "stock_date": day, "units": Decimal(0), "shelf_price": p and Decimal(p)}
            for s, a, p in [(1, 101, "14"), (1, 102, "3"), (2, 101, None), (1, 103, "4"), (1, 999, "4")]
        ],
    )
    got = daily.local_price_gaps(t, day + dt.timedelta(1)).collect()
    assert {(r.store_id, r.article_id): (r.competitor_price, r.quote_date.day, r.gap_pct) for r in got} == {
        (1, 101): (7, 29, 100.0),
        (1, 102): (0, 28, None),
    }


def test_lines_loaded_at_publication_are_late(tables, spark):
    def line(ticket, day, loaded, net, cost="1"):
        return {
            "ticket_id": ticket, "store_id": 1, "article_id": 101, "sale_date": day, "units": Decimal(1), "net_amount": Decimal(net),
            "unit_cost": cost and Decimal(cost), "loaded_at": loaded.replace(tzinfo=dt.timezone.utc),
        }

    may = dt.date(2025, 5, 31)
    promotion = {"event_id": 1, "offer_type_id": 10, "article_id": 101, "store_id": 1, "start_date": may, "end_date": dt.date(2025, 6, 3)}
    published = dt.datetime(2025, 6, 2)
    t = tables(
        promotions=[promotion],
        ticket_lines=[line(1, may, published - dt.timedelta(microseconds=1), "10"), line(2, may, published, "20"), line(3, MONDAY, published, "5", None)],
        backlog_lines=[line(4, may, published + dt.timedelta(30), "40")],
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Montevideo")  # publication is at midnight UTC anywhere
        got = {r.month: r for r in kpis.promo_restatement(t, "2025-05", "2025-06").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (got["2025-05"].net_published, got["2025-05"].net_now) == (10, 70)
    assert (got["2025-05"].margin_published, got["2025-05"].margin_now) == (9, 67)
    assert (got["2025-06"].net_published, got["2025-06"].net_now, got["2025-06"].margin_now) == (5, 5, 0)


def campaign_rows() -> dict[str, list[dict]]:
    """Customers 1 and 2 buy in regions 7 and 8, 3 never; 1 usually shops in region 7 but went to region 8 after the campaign."""

    def ticket(number, customer, store, article, day, net):
        line = {"ticket_id": number, "store_id": store, "article_id": article, "sale_date": day, "units": Decimal(0), "net_amount": Decimal(net), "unit_cost": Decimal(0)}
        return line, {"ticket_id": number, "customer_id": customer, "store_id": store, "visit_date": day, "movement_type": "RP"}

    before, after = MONDAY - dt.timedelta(40), MONDAY + dt.timedelta(6)
    sold = [
        ticket(1, 1, 1, 103, before, "90000"), ticket(2, 1, 2, 101, after, "2000"), ticket(3, 2, 2, 102, MONDAY, "3000"),
        ticket(4, 2, 3, 101, MONDAY, "700"), ticket(5, 3, 1, 101, after + dt.timedelta(1), "1"),
    ]
    audience = [("A", 1, 1), ("A", 2, 1), ("A", 3, 1), ("A", 3, 2), ("A", 4, 2), ("B", 2, 2), ("B", 2, 2)]
    ledger = [{"campaign": c, "send_date": MONDAY, "profile": "active", "customer_id": i, "subclass_id": s} for c, i, s in audience]
    return {"ticket_lines": [x for x, _ in sold], "loyalty_moves": [m for _, m in sold], "campaign_ledger": ledger}


def test_region_of_a_customer_is_where_they_usually_shop(tables):
    t = tables(**campaign_rows())
    got = measurement.campaign_results_by_region(t, measurement.campaign_audience(t), dt.date(2025, 7, 1)).collect()
    found = {(r.campaign, r.region_id): (r.region_name, r.contacted, r.returned, r.buyers, r.conversion_pct, r.net_k) for r in got}
    assert found == {
        ("A", 7): ("North", 2, 1, 1, 50, 2),
        ("A", 8): ("Old south", 1, 1, 1, 100, 0),  # bought another subclass of the campaign; its own in another unit
        ("A", None): (None, 1, 0, 0, 0, 0),
        ("B", 8): ("Old south", 1, 1, 1, 100, 3),
    }


def test_campaign_report_replaces_only_what_it_measures(tables, tmp_path):
    t, out = tables(**campaign_rows()), str(tmp_path / "report")
    both = {r.campaign: r for r in jobs.campaign_report(t, ["A", "B"], out).collect()}
    assert both["A"].best_subclasses == [1, 2] and both["B"].best_subclasses == [2]
    files = set((tmp_path / "report" / "data").rglob("part-*"))
    assert jobs.campaign_report(t, ["B"], out).collect() == [both["B"]]
    assert jobs.campaign_report(t, ["a"], out).count() == 0  # names match exactly as written
    published = versions.read_table(t.spark, out, jobs.campaign_report(t, ["B"], out).schema)
    assert {r.campaign: r for r in published.collect()} == both
    assert files <= set((tmp_path / "report" / "data").rglob("part-*"))


def test_ledger_audit_counts_customers_once(tables):
    rows = [("A", "active", 1, 1), ("A", "active", 1, 1), ("A", "lapsed", 1, 2), ("A", "lapsed", 2, 1), ("A", "lapsed", 9, 1), ("B", "active", 3, 1)]
    t = tables(
        campaign_ledger=[{"campaign": c, "send_date": MONDAY, "profile": p, "customer_id": i, "subclass_id": s} for c, p, i, s in rows],
        members=[{"customer_id": 1, "opted_out": True}, {"customer_id": 2, "opted_out": None}, {"customer_id": 3, "opted_out": False}],
    )
    got = {r.campaign: tuple(r)[2:] for r in checks.ledger_audit(t.campaign_ledger, t.members).collect()}
    assert got == {"A": (5, 2, 3, 1, 1, 1), "B": (1, 0, 1, 0, 0, 0)}


def test_shares_at_exact_halves_round_to_even(spark):
    rows = spark.createDataFrame([(Decimal("17.353"), Decimal(2)), (Decimal("-0.001"), Decimal(2)), (Decimal(1), Decimal(0))], "n decimal(28,3), d decimal(28,3)")
    assert [r[0] for r in rows.select(pct("n", "d")).collect()] == [867.6, 0.0, None]
    assert spark.range(1, 2).select(pct("id", "id", 0)).first()[0] == 100


def test_window_totals_equal_a_sum_over_each_day(spark):
    day = lambda n: MONDAY + dt.timedelta(n)
    sold = [("a", 0, 5), ("a", 1, 7), ("a", 4, -2), ("b", 2, 1), (None, 2, 9)]
    spans = [("a", 0, 0), ("a", 0, 4), ("a", -9, 99), ("a", 2, 3), ("a", 1, 4), ("a", 4, 1), ("b", 3, 9), ("b", 2, 2), ("c", 0, 9), (None, 0, 9)]
    daily_units = spark.createDataFrame([(k, day(d), Decimal(u)) for k, d, u in sold], "k string, sale_date date, u decimal(28,3)")
    windows = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in spans], "k string, start_date date, end_date date")
    got = {(r.k, r.start_date, r.end_date): r.u for r in kpis.window_totals(daily_units, windows, ["k"]).collect()}
    within = {(k, a, b): [u for key, d, u in sold if key == k and key and a <= d <= b] for k, a, b in spans}
    assert got == {(k, day(a), day(b)): sum(units) for (k, a, b), units in within.items() if units}
