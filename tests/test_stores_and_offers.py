"""Dominant stores kept up to date, price claims, stock at risk and segments by SKU, on built rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promolens.operators import audiences, core, daily
from promolens.plans import jobs, stores
from promolens.sources import versions
from promolens.sources.files import read_csv
from promolens.sources.schemas import SCHEMAS
from promolens.sources.tables import Tables

JULY = dt.date(2025, 7, 1)
SHOPS = [{"store_id": i, "store_code": 10 - i, "business_unit": 1 + (i < 4), "region_id": 1} for i in range(1, 5)]
ARTICLES = [
    {"article_id": i, "article_code": f"00{i}", "sku": sku, "brand_name": "B", "section_id": section, "subclass_id": 5}
    for i, sku, section in [(1, "07", 1), (2, "07", 1), (3, "7", 1), (4, None, 42)]
]


@pytest.fixture
def tables(spark):
    def make(**given) -> Tables:
        given = {"shops": SHOPS, "articles": ARTICLES} | given
        rows = {n: [tuple(r.get(f.name) for f in s) for r in given.get(n, [])] for n, s in SCHEMAS.items()}
        return Tables(spark, "unused", overrides={n: spark.createDataFrame(rows[n], s) for n, s in SCHEMAS.items()})

    return make


def at(day: int, month: int = 6) -> dt.datetime:
    return dt.datetime(2025, month, day, 12, tzinfo=dt.timezone.utc)


def line(ticket, store, amount, sold, loaded, article=1, units=1):
    return {
        "ticket_id": ticket, "store_id": store, "article_id": article, "sale_date": sold, "units": Decimal(units),
        "net_amount": Decimal(amount), "gross_amount": Decimal(amount), "loaded_at": loaded,
    }


def move(ticket, customer, loaded, kind="RP"):
    return {"ticket_id": ticket, "customer_id": customer, "store_id": 1, "visit_date": JULY, "movement_type": kind, "loaded_at": loaded}


@pytest.fixture
def sales(tables):
    june = dt.date(2025, 6, 1)
    return tables(
        ticket_lines=[
            line(1, 1, 50, june, at(2)),
            line(2, 2, 30, june, at(2)),  # its movement comes in the next load
            line(3, 2, 40, june, at(12)),  # comes after its movement
            line(4, 3, 90, dt.date(2023, 6, 20), at(2)),  # leaves the look-back on July 1
            line(5, 1, 10, june, at(3)),
            line(5, 1, 10, june, at(3)),  # a ticket with two movements and a repeated line
            line(6, 1, 99, june, at(3), article=4),  # excluded section
            line(7, 4, 99, june, at(3)),  # another business unit
            line(8, 2, 5, JULY, at(14)),  # after the day of both refreshes
            line(9, 1, 7, june, at(13)),
            line(9, 2, 7, june, at(13)),  # equal spend: the lower store code wins
        ],
        loyalty_moves=[
            *[move(i, 100, at(2)) for i in (1, 3, 4, 6, 7)], move(2, 100, at(12)), move(5, 200, at(3)), move(5, 200, at(13), "RPW"),
            move(8, 100, at(14)), move(9, 300, at(13)), move(9, None, at(13)), move(9, 400, at(13), "CJ"),
        ],
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refreshed_stores_equal_a_full_run(sales, spark, tmp_path):
    folder = str(tmp_path / "stores")
    first = stores.refresh_dominant_stores(sales, "2025-06-15", folder, at(10))
    assert rows(first.select("customer_id", "store_id", "spend")) == [(100, 3, 90), (200, 1, 20)]
    for loaded_before in (at(13), None, None):  # the last one is a repetition
        now = stores.refresh_dominant_stores(sales, JULY, folder, loaded_before)
    assert rows(now) == rows(audiences.dominant_store(sales, JULY))
    assert rows(now.select("customer_id", "store_id", "spend")) == [(100, 2, 70), (200, 1, 40), (300, 2, 7)]
    assert rows(stores.store_moves(spark, folder, "2025-06-15", JULY).select("customer_id", "previous_store_id", "moved")) == [
        (100, 3, True), (200, 1, False), (300, None, True),
    ]
    with pytest.raises(stores.OutOfOrder):
        stores.refresh_dominant_stores(sales, JULY, folder, at(11))


@pytest.mark.parametrize("stopped_at", range(4))
def test_a_stopped_refresh_can_be_repeated(sales, tmp_path, monkeypatch, stopped_at):
    folder = str(tmp_path / "stores")
    stores.refresh_dominant_stores(sales, "2025-06-15", folder, at(10))
    write, writes = versions.replace_partitions, []

    def stop(*args):
        writes.append(args)
        if len(writes) > stopped_at:
            raise KeyboardInterrupt
        write(*args)

    with monkeypatch.context() as m:
        m.setattr(versions, "replace_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            stores.refresh_dominant_stores(sales, "2025-06-20", folder, at(13))
    # Neither the same refresh again nor a later one counts anything twice.
    if stopped_at % 2:
        stores.refresh_dominant_stores(sales, "2025-06-20", folder, at(13))
    assert rows(stores.refresh_dominant_stores(sales, JULY, folder)) == rows(audiences.dominant_store(sales, JULY))


def test_refresh_of_empty_tables(tables, tmp_path):
    assert rows(stores.refresh_dominant_stores(tables(), JULY, str(tmp_path / "stores"))) == []


def test_price_claims_from_a_calendar_file(tables, spark, tmp_path):
    path = tmp_path / "calendar.csv"
    path.write_text(
        "offer_name,article_code,from_date,to_date,offer_price\n"
        '" Say ""hi""\nnow\\",001,2025-06-20,2025-07-05,9.99\n'
        "Late,001,2025-07-20,2025-07-30,5\n"
        "Late,001,2025-07-20,2025-07-30,5\n"
        "Unsold,1,2025-06-20,2025-06-30,1\n"
        "No price,002,2025-06-20,2025-07-05,\n"
        "Over,001,2025-06-01,2025-06-29,1\n"
    )
    day = dt.date(2025, 6, 20)
    back = lambda days: day - dt.timedelta(days)
    t = tables(
        ticket_lines=[
            line(1, 1, 30, back(30), at(1), units=3),  # 10 each, on the first day that counts
            line(2, 1, 1, back(31), at(1)),
            line(3, 1, 1, day, at(1)),
            line(4, 1, -5, back(2), at(1), units=-1),
            line(5, 1, 2, back(2), at(1), units=0),
            line(6, 4, 8, back(2), at(1), article=2),
            line(7, 1, "0.5", JULY, at(1)),
        ]
    )
    calendar = read_csv(spark, str(path), daily.OFFER_CALENDAR, line_breaks=True)
    got = {r.offer_name: (r.article_code, r.lowest_price, r.is_cut) for r in daily.price_claims(t, calendar, JULY).collect()}
    assert got == {
        ' Say "hi"\nnow\\': ("001", 10, True),
        "Late": ("001", 1, False),
        "Unsold": ("1", None, None),
        "No price": ("002", 8, None),
    }
    assert daily.price_claims(t, calendar, JULY).count() == 4


def test_stock_that_just_suffices_does_not_run_out(tables):
    promo = lambda store, article, start, end: {"store_id": store, "article_id": article, "start_date": start, "end_date": end}
    june = dt.date(2025, 6, 28)
    t = tables(
        promotions=[
            promo(1, 1, june, JULY), promo(1, 1, june, JULY), promo(1, 1, dt.date(2025, 6, 30), dt.date(2025, 7, 2)),
            promo(2, 1, june, dt.date(2025, 7, 2)), promo(1, 99, june, JULY), promo(1, 2, june, JULY),
            promo(1, 3, JULY, JULY), promo(3, 3, june, dt.date(2025, 6, 30)),
        ],
        stock_days=[
            {"store_id": s, "article_id": a, "stock_date": dt.date(2025, 6, 30), "units": Decimal(u)}
            for s, a, u in [(1, 1, "2"), (2, 1, "1.999"), (1, 2, "-4")]
        ],
        ticket_lines=[line(1, s, 1, june, at(29), units=u) for s, u in [(1, 4), (1, -1), (2, 3)]]
        + [line(2, 1, 1, dt.date(2025, 6, 27), at(29), units=50)],
    )
    got = {(r.store_id, r.article_id): (r.sku, r.stock_units, r.daily_units, r.needed_units, r.runs_out) for r in daily.stock_risk(t, JULY).collect()}
    assert got == {
        (1, 1): ("07", 2, 1.0, 2.0, False),
        (2, 1): ("07", Decimal("1.999"), 1.0, 2.0, True),
        (1, 99): (None, 0, 0.0, 0.0, False),
        (1, 2): ("07", -4, 0.0, 0.0, False),
    }


def test_featured_list_by_sku_or_code(tables, spark):
    t = tables()
    by = lambda **key: {r.article_id for r in core.articles_in(t, spark.createDataFrame([tuple(key.values())], list(key))).collect()}
    assert by(sku="07") == {1, 2}
    assert by(article_code="003") == {3}
    assert by(article_id=4, sku="07") == {4}


def test_buyers_of_a_shared_sku_are_left_out_and_documents_masked(tables, tmp_path):
    june = dt.date(2025, 6, 10)
    member = {"doc_type": "C", "doc_number": "12345678", "first_name": "Ana", "phone": "0991", "has_messaging": True, "opted_out": False}
    t = tables(
        ticket_lines=[line(1, 1, 1, june, at(11), article=2), line(2, 1, 1, june, at(11), article=3), line(3, 1, 1, june, at(11), article=3)],
        loyalty_moves=[move(i, i, at(11)) | {"visit_date": june} for i in (1, 2, 3)] + [move(9, 4, at(11)) | {"visit_date": june}],
        members=[member | {"customer_id": i} for i in (1, 2, 3, 4)],
        affinity_scores=[{"customer_id": i, "subclass_id": 5, "score": s} for i, s in [(1, 5), (2, 4), (2, 5), (3, 3), (4, 4)]],
    )
    # Article 1 is featured; article 2 shares its SKU, article 3 has a SKU that is equal only as a number.
    featured = t.articles.where("article_id = 1").select("sku")
    out = tmp_path / "export"
    got = rows(jobs.affinity_segments_build(t, featured, JULY, str(out)).select("segment", "customer_id", F.coalesce("sku", "brand_name"), "masked_doc"))
    assert got == [("2.2", 2, "07", "CI:5678"), ("3.2", 4, "B", "CI:5678")]
    written = "".join(p.read_text() for p in out.rglob("part-*"))
    assert "CI:5678" in written and "12345678" not in written
    assert {p.name for p in out.glob("segment=*/*")} == {"subclass_id=5"}
