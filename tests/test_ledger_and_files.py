"""Ledger merges, audience-file backfill, guarded replacement and sheet formatting, on built rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from promolens.plans import archive, ledger
from promolens.sources import files, versions
from promolens.sources.schemas import CAMPAIGN_LEDGER

D1 = dt.date(2025, 3, 3)
D2 = dt.date(2025, 3, 10)


def _ledger_rows(spark, rows):
    return spark.createDataFrame(rows, CAMPAIGN_LEDGER)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_upsert_replaces_only_the_merged_campaign(spark, tmp_path):
    # Made-up contacts for the test.
    given = _ledger_rows(
        spark,
        [
            ("FLASH 12", D1, "lapsed", 1, 10, "C", "1234567", "a@x", "099000001"),
            ("FLASH 12", D1, "lapsed", 1, 10, "C", "1234567", "a@x", "099000001"),
            ("FLASH 12", D1, "active", 2, 11, None, None, None, None),
            ("FLASH 20", D2, "lapsed", 3, 10, "P", "765", None, "0800"),
            ("FLASH 20", D2, "lapsed", 3, 10, "P", "765", None, "0800"),
            ("flash 12", D1, "active", 4, 12, None, None, "b@x", None),
        ],
    )
    path = str(tmp_path / "ledger")
    ledger.store_ledger(given, path)
    batch = given.where(F.col("campaign") == "FLASH 12").distinct()
    once = _sorted(ledger.upsert_campaign(spark, path, batch))
    twice = _sorted(ledger.upsert_campaign(spark, path, batch))
    assert once == twice
    by_campaign = {}
    for r in once:
        by_campaign.setdefault(r[0], []).append(r)
    assert len(by_campaign["FLASH 12"]) == 2
    assert len(by_campaign["FLASH 20"]) == 2
    assert len(by_campaign["flash 12"]) == 1
    assert ("FLASH 20", D2, "lapsed", 3, 10, "P", "765", None, "0800") in once


def test_backfill_labels_rows_from_file_names(spark, tmp_path):
    folder = tmp_path / "files"
    for name in ("2025-03-03", "2025-03-10"):
        (folder / name).mkdir(parents=True)
    # Made-up audience exports for the test; names contain spaces and a plus sign.
    (folder / "2025-03-03" / "FLASH 03 - LAPSED.csv").write_text("customer_id,subclass_id,email,phone\n7,0042,,0991\n8,42,c@x,\n")
    (folder / "2025-03-03" / "FLASH 03 - ACTIVE.csv").write_text("customer_id,subclass_id,email,phone\n9,43,d@x,0992\n")
    (folder / "2025-03-10" / "A+B - OTHER.csv").write_text("customer_id,subclass_id,email,phone\n10,44,,\n")
    # Sent again a week later: the same file name in the folder of another date.
    (folder / "2025-03-10" / "FLASH 03 - ACTIVE.csv").write_text("customer_id,subclass_id,email,phone\n9,43,d@x,0992\n")
    (folder / "notes.txt").write_text("not an audience\n")
    members = spark.createDataFrame([(7, "C", "1112223"), (9, "P", "X9")], "customer_id long, doc_type string, doc_number string")
    dates = spark.createDataFrame([("2025-03-03", D1), ("2025-03-10", D2)], "folder string, send_date date")
    path = str(tmp_path / "ledger")
    first = _sorted(ledger.backfill_ledger(spark, str(folder), "* - *.csv", dates, members, path))
    again = _sorted(ledger.backfill_ledger(spark, str(folder), "* - *.csv", dates, members, path))
    assert first == again
    assert set(first) == set(
        [
            ("FLASH 03", D1, "lapsed", 7, 42, "C", "1112223", None, "0991"),
            ("FLASH 03", D1, "lapsed", 8, 42, None, None, "c@x", None),
            ("FLASH 03", D1, "active", 9, 43, "P", "X9", "d@x", "0992"),
            ("FLASH 03", D2, "active", 9, 43, "P", "X9", "d@x", "0992"),
            ("A+B", D2, None, 10, 44, None, None, None, None),
        ]
    )
    assert len(ledger.read_ledger(spark, path).collect()) == 5


def test_archived_files_are_loaded_by_the_rule_of_their_folder(spark, tmp_path):
    # Made-up audience files for the test.
    head = "customer_id,subclass_id,email,phone\n"
    for name, text in {
        "old/Segm 3.csv": "7,0042,,0991\n7,43,,0991\n8,42,c@x,\n",
        "old/Segm 9.csv": "9,42,,\n",
        "old/copy.csv": "7,0042,,0991\n",
        "new/B+ Abandonadores - 42.csv": "8,42,c@x,\n",
        "other/Segm 3.csv": "9,42,,\n",
    }.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_text(head + text)
    folders = spark.createDataFrame(
        [("old", "A", D1, r"^Segm (\d)\.csv$"), ("new", "B+", D2, r" (\w+) - \d+\.csv$")],
        "folder string, campaign string, send_date date, label_pattern string",
    )
    members = spark.createDataFrame([(7, "C", "1112223")], "customer_id long, doc_type string, doc_number string")
    places = [str(tmp_path / p) for p in ("files", "ledger", "record")]
    for _ in range(2):
        record = archive.load_archive(places[0], folders, members, *places[1:], exclude=["copy.csv"])
        assert _sorted(record) == [
            ("A", D1, "Segm 3.csv", "active", 3, 2, 1),
            ("B+", D2, "B+ Abandonadores - 42.csv", "lapsed", 1, 1, 1),
        ]
        assert _sorted(ledger.read_ledger(spark, places[1])) == [
            ("A", D1, "active", 7, 42, "C", "1112223", None, "0991"),
            ("A", D1, "active", 7, 43, "C", "1112223", None, "0991"),
            ("A", D1, "active", 8, 42, None, None, "c@x", None),
            ("B+", D2, "lapsed", 8, 42, None, None, "c@x", None),
        ]


def test_replace_refuses_a_folder_spark_did_not_write(spark, tmp_path):
    target = tmp_path / "mine"
    target.mkdir()
    (target / "keep.txt").write_text("someone else's file\n")
    df = spark.range(3)
    with pytest.raises(files.UnsafeOutput):
        files.replace_table(df, str(target))
    assert (target / "keep.txt").exists()
    out = str(tmp_path / "out")
    files.replace_table(df, out)
    files.replace_table(spark.range(5), out)
    assert spark.read.parquet(out).count() == 5


def _months(spark, rows):
    return spark.createDataFrame(rows, "month string, v long")


def _stored(spark, table, only=None):
    return sorted(((r.month, r.v) for r in versions.read_table(spark, table, _months(spark, []).schema, only).collect()), key=str)


def test_partitioned_replace_keeps_other_partitions(spark, tmp_path):
    out = str(tmp_path / "history")
    assert _stored(spark, out) == []
    versions.replace_partitions(_months(spark, [("2025-01", 1), ("a/b =%[1]*", 2), (None, 3)]), out, "month")
    kept = {f: f.stat().st_mtime_ns for f in (tmp_path / "history" / "data").rglob("part-*")}
    versions.replace_partitions(_months(spark, [("a/b =%[1]*", 20)]), out, "month", ["a/b =%[1]*"])
    assert _stored(spark, out) == [("2025-01", 1), ("a/b =%[1]*", 20), (None, 3)]
    assert _stored(spark, out, ["a/b =%[1]*", "2024-01"]) == [("a/b =%[1]*", 20)]
    assert kept == {f: f.stat().st_mtime_ns for f in kept}
    assert len(versions.superseded(spark, out)) == 1
    # A rerun without rows empties the partition that it computed.
    versions.replace_partitions(_months(spark, []), out, "month", ["a/b =%[1]*"])
    assert _stored(spark, out) == [("2025-01", 1), (None, 3)]


def test_a_replace_stopped_at_any_step_changes_nothing(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "history")
    versions.replace_partitions(_months(spark, [("2025-01", 1), ("2025-02", 2)]), out, "month")
    broken = _months(spark, [("2025-02", 20)]).withColumn("v", F.raise_error(F.lit("stop here")).cast("long"))
    with pytest.raises(Exception, match="stop here"):
        versions.replace_partitions(broken, out, "month")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # rows are written, but not in force yet
        patched.setattr(versions, "_add_version", stop)
        with pytest.raises(KeyboardInterrupt):
            versions.replace_partitions(_months(spark, [("2025-02", 20)]), out, "month")
    (tmp_path / "history" / "versions" / ".draft").write_text("[[")  # stopped while a version was written
    assert _stored(spark, out) == [("2025-01", 1), ("2025-02", 2)]
    assert len(versions.superseded(spark, out)) == 1
    versions.replace_partitions(_months(spark, [("2025-02", 21)]), out, "month")
    assert _stored(spark, out) == [("2025-01", 1), ("2025-02", 21)]


def test_two_writes_at_once_do_not_overwrite_each_other(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "history")
    versions.replace_partitions(_months(spark, [("2025-01", 1)]), out, "month")
    before = versions._version(spark, out)
    versions.replace_partitions(_months(spark, [("2025-02", 2)]), out, "month")
    monkeypatch.setattr(versions, "_version", lambda *_: before)
    with pytest.raises(versions.WriteConflict):
        versions.replace_partitions(_months(spark, [("2025-03", 3)]), out, "month")


def test_a_table_is_not_written_among_other_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("someone else's file\n")
    with pytest.raises(files.UnsafeOutput):
        versions.replace_partitions(_months(spark, [("2025-01", 1)]), str(tmp_path), "month")


def test_failed_write_keeps_the_earlier_copy(spark, tmp_path):
    out = str(tmp_path / "report")
    files.replace_table(spark.range(3), out)
    with pytest.raises(Exception, match="stop here"):
        files.replace_table(spark.range(9).withColumn("id", F.raise_error(F.lit("stop here")).cast("long")), out)
    assert spark.read.parquet(out).count() == 3


def test_csv_values_keep_their_edge_spaces(spark, tmp_path):
    out = str(tmp_path / "csv")
    files.replace_table(spark.createDataFrame([(" milk ",)], "name string"), out, fmt="csv")
    assert [r.name for r in spark.read.option("header", True).csv(out).collect()] == [" milk "]


def test_sheet_ready_writes_dates_as_text_and_undefined_ratios_as_null(spark):
    df = spark.createDataFrame(
        [(D1, float("nan"), 1.5), (None, float("inf"), -float("inf"))], "day date, r double, s double"
    )
    rows = files.sheet_ready(df).collect()
    assert rows[0].day == "2025-03-03" and rows[0].r is None and math.isclose(rows[0].s, 1.5)
    assert rows[1].day is None and rows[1].r is None and rows[1].s is None


def test_shared_folder_uses_the_session_setting(spark):
    folder = files.shared_folder(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir")
    assert files.run_folder(spark, "job") != files.run_folder(spark, "job")
    assert os.path.isabs(folder.replace("file:", ""))


def test_written_steps_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()

    def shuffle_files():
        return {f for folder in folders for f in Path(str(folder)).rglob("shuffle_*")}

    before, setting = shuffle_files(), spark.conf.get(files.SHUFFLE_CLEANUP)
    kept = files.Workspace(spark, "test").keep(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    end = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert kept.count() == 7 and spark.conf.get(files.SHUFFLE_CLEANUP) == setting
