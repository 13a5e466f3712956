"""Publishing jobs over the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

import oracle
from promolens.params import STANDARD as P
from promolens.plans import jobs, ledger
from promolens.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, oracle.sf_dir("odd"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_weekly_build_is_idempotent_and_exports_no_documents(spark, tables, tmp_path):
    path = str(tmp_path / "ledger")
    ledger.store_ledger(tables.campaign_ledger, path)
    runs = [
        _rows(
            jobs.weekly_audience_build(
                tables, P.featured_articles, P.campaign, P.as_of, P.region_id, path, str(tmp_path / f"export{i}")
            )
        )
        for i in range(2)
    ]
    assert runs[0] == runs[1] and runs[0]
    after = ledger.read_ledger(spark, path)
    others = tables.campaign_ledger.where(F.col("campaign") != P.campaign.upper())
    assert _rows(after.where(F.col("campaign") != P.campaign.upper())) == _rows(others)
    assert _rows(after.where(F.col("campaign") == P.campaign.upper())) == runs[0]
    exported = glob.glob(str(tmp_path / "export0" / "profile=*" / "subclass_id=*" / "*.csv"))
    assert exported
    for f in exported:
        with open(f) as fh:
            header = fh.readline().strip().split(",")
        assert header == ["subclass_name", "customer_id", "email", "phone"]


def test_weekly_build_fails_when_a_customer_is_in_two_audiences(spark, tables, tmp_path, monkeypatch):
    from promolens.operators import audiences

    monkeypatch.setattr(audiences, "active_audience", lambda t, subs, as_of: audiences.lapsed_audience(t, subs, as_of))
    with pytest.raises(jobs.AudienceOverlap):
        jobs.weekly_audience_build(
            tables, P.featured_articles, P.campaign, P.as_of, P.region_id, str(tmp_path / "l"), str(tmp_path / "e")
        )


def test_featured_exports_mask_documents(spark, tables, tmp_path):
    sizes = jobs.featured_segments_build(tables, P.featured_articles, P.as_of, str(tmp_path / "seg"))
    assert sizes.count() > 0
    members = {r.customer_id: r for r in tables.members.collect()}
    for name in ("1", "2.1", "3.1", "4", "5"):
        exported = spark.read.option("header", True).csv(str(tmp_path / "seg" / f"segment={name}"))
        assert "doc_number" not in exported.columns
        for r in exported.collect():
            m = members[int(r.customer_id)]
            assert r.masked_doc is None or r.masked_doc.endswith(m.doc_number[-4:])
            if r.phone is not None:
                assert m.has_messaging


def test_monthly_publish_replaces_only_its_month(spark, tables, tmp_path):
    out = str(tmp_path / "kpi")
    first = _rows(jobs.monthly_kpi_publish(tables, "2025-05", P.as_of, out))
    jobs.monthly_kpi_publish(tables, "2025-04", P.as_of, out)
    again = _rows(jobs.monthly_kpi_publish(tables, "2025-05", P.as_of, out))
    assert first == again
    assert sorted(os.listdir(out)) == ["month=2025-04", "month=2025-05"]
