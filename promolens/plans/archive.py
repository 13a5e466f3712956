"""Loading archived audience files, whose names follow other rules in each period, into the ledger.

The caller describes each folder: its campaign, its send date and a pattern that finds the
profile label in its file names. Copies and lists for other channels are left out by name.
Every run records what each file brought, so that a missing or half-empty file shows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.plans.ledger import LEDGER_COLUMNS, store_ledger
from promolens.sources import versions
from promolens.sources.files import Workspace, read_audience_files
from promolens.sources.schemas import AUDIENCE_FILE

# Labels of archived files: segment numbers at first, then the names of the profiles.
PROFILE_LABELS = {"3": "active", "5": "lapsed", "Activos": "active", "Abandonadores": "lapsed"}


def load_archive(
    folder: str, folders: DataFrame, members: DataFrame, ledger_path: str, record_path: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Load the files of every folder below ``folder`` that ``folders`` describes.

    ``folders`` has ``folder`` (name), ``campaign``, ``send_date`` and ``label_pattern``, a
    regular expression whose first group is the profile label of a file name. Files named
    in ``exclude``, files of other folders and files whose label is unknown are not loaded.
    Identity documents come from ``members``.

    Loading a campaign again replaces its rows in the ledger and in the record at
    ``record_path``. Returns this run's record: ``campaign``, ``send_date``, ``file_name``,
    ``profile``, ``file_rows``, ``customers`` (distinct) and ``unknown`` (those who are not members). Files
    without a single row do not show.
    """
    spark = folders.sparkSession
    work = Workspace(spark, "archive")
    files = read_audience_files(spark, folder, "*.csv", AUDIENCE_FILE)
    if exclude:
        files = files.where(~F.col("file_name").isin(list(exclude)))
    profiles = F.create_map(*[F.lit(x) for pair in PROFILE_LABELS.items() for x in pair])
    label = F.get(F.regexp_extract_all("file_name", F.col("label_pattern"), F.lit(1)), F.lit(0))
    documents = members.select("customer_id", "doc_type", "doc_number", F.lit(True).alias("is_member"))
    rows = work.keep(
        files.join(folders, files["file_folder"] == folders["folder"])
        .withColumn("profile", F.try_element_at(profiles, label))
        .where(F.col("profile").isNotNull())
        .withColumn("customer_id", F.col("customer_id").cast("long"))
        .withColumn("subclass_id", F.col("subclass_id").cast("long"))
        .join(documents, "customer_id", "left")
        .select(*LEDGER_COLUMNS, "file_name", "is_member")
    )
    record = rows.groupBy("campaign", "send_date", "file_name", "profile").agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(F.col("is_member").isNull(), F.col("customer_id"))).alias("unknown"),
    )
    loaded = [r["campaign"] for r in folders.select("campaign").distinct().collect()]
    store_ledger(rows, ledger_path, loaded)
    versions.replace_partitions(record, record_path, "campaign", loaded)
    work.close()  # its rows hold contact data
    return versions.read_table(spark, record_path, record.schema, loaded)
