"""The campaign ledger: every audience row ever sent, stored partitioned by campaign.

A campaign is written as a whole: writing its rows replaces that campaign's
rows and leaves the files of every other campaign untouched, so rerunning a weekly build or
a backfill never duplicates rows. A merge takes effect in a single step, so one that
is stopped midway changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.sources import versions
from promolens.sources.files import read_audience_files
from promolens.sources.schemas import AUDIENCE_FILE, CAMPAIGN_LEDGER
from promolens.sources.tables import conform

LEDGER_COLUMNS = [f.name for f in CAMPAIGN_LEDGER.fields]

# File labels of exported audiences and the ledger profile each one stands for.
FILE_PROFILES = {"LAPSED": "lapsed", "ACTIVE": "active"}
FILE_NAME = r"^(.*) - ([^.]+)\.[^.]+$"


def read_ledger(spark: SparkSession, path: str, campaigns: Sequence[str] | None = None) -> DataFrame:
    """The ledger at ``path``; with ``campaigns``, only the files of these are read."""
    return versions.read_table(spark, path, CAMPAIGN_LEDGER, campaigns)


def store_ledger(rows: DataFrame, path: str, campaigns: Sequence[str] = ()) -> None:
    """Write ledger rows partitioned by campaign, replacing the campaigns they hold
    and those named in ``campaigns``, which may have no rows any more."""
    versions.replace_partitions(conform(rows, "campaign_ledger"), path, "campaign", campaigns)


def upsert_campaign(spark: SparkSession, path: str, rows: DataFrame, campaigns: Sequence[str] = ()) -> DataFrame:
    """Merge the rows of one or more campaigns into the ledger.

    Every campaign present in ``rows`` or named in ``campaigns`` is replaced by
    these rows; all other campaigns keep their rows as they are, repeats included.
    Merging the same rows again gives the same ledger.
    """
    store_ledger(rows, path, campaigns)
    return read_ledger(spark, path)


def label_audience_rows(files: DataFrame, send_dates: DataFrame, members: DataFrame) -> DataFrame:
    """Ledger rows from audience file rows.

    The campaign and label come from each file name ``<campaign> - <LABEL>.<ext>``; labels are recoded to ledger
    profiles (unknown labels become null); the send date comes from the file's
    folder through the table ``send_dates`` (folder, send_date); the identity document is
    added from the members (null when the customer is unknown).
    """
    recode = F.create_map(*[x for k, v in FILE_PROFILES.items() for x in (F.lit(k), F.lit(v))])
    rows = files.select(
        F.regexp_extract("file_name", FILE_NAME, 1).alias("campaign"),
        F.col("file_folder").alias("folder"),
        recode[F.regexp_extract("file_name", FILE_NAME, 2)].alias("profile"),
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("subclass_id").cast("long").alias("subclass_id"),
        "email",
        "phone",
    )
    dated = rows.join(send_dates.select("folder", "send_date"), "folder", "left")
    docs = members.select("customer_id", "doc_type", "doc_number")
    return dated.join(docs, "customer_id", "left").select(LEDGER_COLUMNS)


def backfill_ledger(
    spark: SparkSession,
    folder: str,
    glob: str,
    send_dates: DataFrame,
    members: DataFrame,
    ledger_path: str,
) -> DataFrame:
    """Load exported audience files into the ledger and return the loaded rows.

    Reads every file below ``folder`` whose name matches ``glob``, keeping
    identifiers as text so leading zeros survive, labels each row from its file
    name and replaces the loaded campaigns in the ledger.
    """
    rows = label_audience_rows(read_audience_files(spark, folder, glob, AUDIENCE_FILE), send_dates, members)
    store_ledger(rows, ledger_path)
    loaded = [r["campaign"] for r in rows.select("campaign").distinct().collect()]
    return read_ledger(spark, ledger_path, loaded)
