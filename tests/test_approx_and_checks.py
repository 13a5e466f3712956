"""Approximate aggregates against exact brute force, and count reconciliation on built frames."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

import oracle
from promolens.operators import approx, checks, daily
from promolens.params import STANDARD as P
from promolens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_reach_is_within_sketch_error(spark, folder):
    t = Tables(spark, oracle.sf_dir(folder))
    got = {(r.campaign, r.send_date): (r.approx_customers, r.rows) for r in approx.approx_campaign_reach(t).collect()}
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in t.campaign_ledger.select("campaign", "send_date", "customer_id").collect():
        exact[(r.campaign, r.send_date)].add(r.customer_id)
        rows[(r.campaign, r.send_date)] += 1
    assert set(got) == set(exact)
    bound = 3 / math.sqrt(2**14)
    for key, customers in exact.items():
        est, n = got[key]
        assert n == rows[key]
        assert abs(est - len(customers)) <= bound * len(customers) + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_is_in_the_bucket_of_the_lower_median(spark, folder):
    t = Tables(spark, oracle.sf_dir(folder))
    alpha = 0.005
    weighted = defaultdict(list)
    for r in daily.promoted_shelf_prices(t, P.as_of).collect():
        key = tuple(r[c] for c in daily.MEDIAN_GROUP)
        if r.price is not None:
            weighted[key].append((r.price, r.weight))
    got = {tuple(r[c] for c in daily.MEDIAN_GROUP): r.approx_median for r in approx.approx_median_shelf_price(t, P.as_of).collect()}
    assert set(weighted) <= set(got)
    for key, pairs in weighted.items():
        pairs.sort()
        total = sum(w for _, w in pairs)
        cum = 0
        for price, w in pairs:
            cum += w
            if 2 * cum >= total:
                lower_median = price
                break
        est = got[key]
        assert est <= lower_median + 1e-9
        assert abs(lower_median - est) <= alpha * abs(lower_median) + 1e-9


def test_reconcile_counts_on_built_frames(spark):
    audience = spark.createDataFrame([(c, s) for c in (1, 2, 3) for s in (10, 11)], "customer_id long, subclass_id long")
    subclasses = spark.createDataFrame([(10,), (11,)], "subclass_id long")
    ok = checks.reconcile_counts(audience, audience, "customer_id", subclasses).collect()[0]
    assert (ok.actual, ok.expected, ok.matches) == (6, 6, True)
    short = audience.where("NOT (customer_id = 3 AND subclass_id = 11)")
    bad = checks.reconcile_counts(short, short, "customer_id", subclasses).collect()[0]
    assert (bad.actual, bad.expected, bad.matches) == (5, 6, False)


def test_duplicate_and_conflict_checks_on_built_frames(spark):
    df = spark.createDataFrame(
        [("A", 1, "x"), ("A", 1, "x"), ("A", 2, "y"), ("B", 1, None), ("B", 1, "z")], "k string, n long, v string"
    )
    dups = checks.duplicate_rows(df, ["k", "n"]).collect()
    assert sorted((r.k, r.n) for r in dups) == [("A", 1), ("A", 1), ("B", 1), ("B", 1)]
    conflicts = checks.conflicting_values(df, "k", "v").collect()
    assert sorted(r.k for r in conflicts) == ["A"]
