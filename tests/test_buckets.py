"""Purchases over tables stored in buckets by ticket: the same rows, without a shuffle of the lines."""

from __future__ import annotations

import re
import uuid

import pytest

import oracle
from promolens.operators import core
from promolens.sources.buckets import store_by_ticket, with_buckets
from promolens.sources.tables import Tables


@pytest.fixture
def database(spark, tmp_path):
    name = f"buckets_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges_above(plan: str, table: str) -> int:
    """Shuffles between the scan of ``table`` and the top of the plan, in the branch of its scan."""
    lines = plan.splitlines()
    at = next(i for i, text in enumerate(lines) if "Scan parquet" in text and table in text)
    depth, found = len(re.match(r"[\s:|+-]*", lines[at])[0]), 0
    for text in reversed(lines[:at]):
        here = len(re.match(r"[\s:|+-]*", text)[0])
        if here < depth:
            depth = here
            if "SortMergeJoin" in text:
                return found
            found += "Exchange" in text
    return found


def test_purchases_do_not_shuffle_the_lines(spark, database):
    t = Tables(spark, oracle.sf_dir("sf0.01"))
    store_by_ticket(t, database, 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plain, stored = (core.customer_purchases(x, "2025-06-01", "2025-06-30") for x in (t, with_buckets(t, database)))
        assert exchanges_above(plan_of(plain), "units") == 1
        assert exchanges_above(plan_of(stored), f"{database}.ticket_lines") == 0
        assert stored.count() > 0
        assert stored.exceptAll(plain).isEmpty() and plain.exceptAll(stored).isEmpty()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
