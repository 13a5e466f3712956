"""Streaming jobs on small built feeds: lateness, re-sent lines, returns, restarts and quarantine."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from promolens.sources.schemas import LOYALTY_MOVES, TICKET_LINES
from promolens.streaming import feeds

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def _line(ticket, store, article, sale_date, units, net, loaded):
    return (ticket, store, article, sale_date, Decimal(units), Decimal(net), Decimal(net), Decimal("1.0000"), loaded)


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_store_day_sales_counts_late_resent_and_returned_lines(spark, tmp_path):
    d = dt.date(2025, 3, 1)
    first = [
        _line(1, 5, 100, d, "2.000", "10.0000", T0),
        _line(1, 5, 100, d, "2.000", "10.0000", T0),  # re-sent copy
        _line(2, 5, 101, d, "-1.000", "-4.0000", T0),  # a return
        _line(3, 6, 100, d, "1.000", "3.0000", T0),
    ]
    second = [
        _line(1, 5, 100, d, "2.000", "10.0000", T0),  # re-sent again, in a later file
        _line(4, 5, 102, d, "1.000", "5.0000", T0 + dt.timedelta(days=30)),  # 30 days late: counts
        _line(5, 5, 103, d, "1.000", "7.0000", T0 + dt.timedelta(days=31)),  # 31 days late: ignored
        _line(6, 5, 100, dt.date(2025, 3, 2), "1.000", "2.0000", T0 + dt.timedelta(days=31)),
    ]
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for rows in (first, second):
        _append(spark, rows, TICKET_LINES, feed)
        feeds.run_store_day_sales(feeds.read_feed(spark, feed, "ticket_lines"), out, ckpt)
    # A restart with nothing new changes nothing.
    feeds.run_store_day_sales(feeds.read_feed(spark, feed, "ticket_lines"), out, ckpt)
    got = {(r.store_id, r.sale_date): (r.lines, r.units, r.net_amount) for r in feeds.store_day_totals(spark, out).collect()}
    assert got == {
        (5, d): (3, Decimal("2.000"), Decimal("11.0000")),
        (6, d): (1, Decimal("1.000"), Decimal("3.0000")),
        (5, dt.date(2025, 3, 2)): (1, Decimal("1.000"), Decimal("2.0000")),
    }


def test_ticket_ingest_quarantines_unknown_keys_and_keeps_copies_once(spark, tmp_path):
    d = dt.date(2025, 3, 1)
    rows = [
        _line(1, 5, 100, d, "1.000", "1.0000", T0),
        _line(1, 5, 100, d, "1.000", "1.0000", T0),
        _line(2, 5, 999, d, "1.000", "1.0000", T0),
        _line(3, 77, 100, d, "1.000", "1.0000", T0),
        _line(4, 5, 100, d - dt.timedelta(days=40), "1.000", "1.0000", T0),  # late rows are accepted
    ]
    articles = spark.createDataFrame([(100,)], "article_id long")
    shops = spark.createDataFrame([(5,)], "store_id long")
    feed = str(tmp_path / "feed")
    _append(spark, rows[:2], TICKET_LINES, feed)

    def run():
        feeds.run_ingest(
            feeds.check_ticket_lines(feeds.read_feed(spark, feed, "ticket_lines"), articles, shops),
            str(tmp_path / "ok"),
            str(tmp_path / "bad"),
            str(tmp_path / "ckpt"),
            "sale_date",
        )

    run()
    _append(spark, rows[1:], TICKET_LINES, feed)
    run()
    ok = feeds.read_ingested(spark, str(tmp_path / "ok"), "ticket_lines")
    assert sorted(r.ticket_id for r in ok.collect()) == [1, 4]
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert sorted((r.ticket_id, r.reason) for r in bad.collect()) == [(2, "unknown article"), (3, "unknown store")]


def test_late_files_and_late_copies_count_once(spark, tmp_path):
    """A backlog file arrives days after its load stamp; a copy of an old line a week later."""
    d = dt.date(2025, 3, 1)
    legs = [
        [_line(1, 5, 100, d, "1.000", "1.0000", T0 + dt.timedelta(days=9))],
        [_line(2, 5, 100, d, "1.000", "2.0000", T0)],
        [_line(2, 5, 100, d, "1.000", "2.0000", T0), _line(1, 5, 100, d, "1.000", "1.0000", T0 + dt.timedelta(days=9))],
    ]
    articles, shops = spark.createDataFrame([(100,)], "article_id long"), spark.createDataFrame([(5,)], "store_id long")
    feed = str(tmp_path / "feed")
    for rows in legs:
        _append(spark, rows, TICKET_LINES, feed)
        lines = feeds.read_feed(spark, feed, "ticket_lines")
        feeds.run_store_day_sales(lines, str(tmp_path / "sales"), str(tmp_path / "c1"))
        checked = feeds.check_ticket_lines(lines, articles, shops)
        feeds.run_ingest(checked, str(tmp_path / "ok"), str(tmp_path / "bad"), str(tmp_path / "c2"), "sale_date")
    total = feeds.store_day_totals(spark, str(tmp_path / "sales")).first()
    assert (total.lines, total.net_amount) == (2, Decimal("3.0000"))
    assert sorted(r.ticket_id for r in feeds.read_ingested(spark, str(tmp_path / "ok"), "ticket_lines").collect()) == [1, 2]


def test_loyalty_ingest_quarantines_missing_and_unknown_customers(spark, tmp_path):
    d = dt.date(2025, 3, 1)
    rows = [
        (1, 10, 5, d, " RP Canje ", T0),
        (1, 10, 5, d, " RP Canje ", T0),
        (2, None, 5, d, "compra", T0),
        (3, 99, 5, d, "compra", T0),
        (4, 10, 77, d, "compra", T0),
    ]
    members = spark.createDataFrame([(10,)], "customer_id long")
    shops = spark.createDataFrame([(5,)], "store_id long")
    feed = str(tmp_path / "feed")
    _append(spark, rows, LOYALTY_MOVES, feed)
    feeds.run_ingest(
        feeds.check_loyalty_moves(feeds.read_feed(spark, feed, "loyalty_moves"), members, shops),
        str(tmp_path / "ok"),
        str(tmp_path / "bad"),
        str(tmp_path / "ckpt"),
        "visit_date",
    )
    ok = feeds.read_ingested(spark, str(tmp_path / "ok"), "loyalty_moves").collect()
    assert [(r.ticket_id, r.movement_type) for r in ok] == [(1, " RP Canje ")]
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert sorted((r.ticket_id, r.reason) for r in bad.collect()) == [
        (2, "missing customer_id"),
        (3, "unknown customer"),
        (4, "unknown store"),
    ]
