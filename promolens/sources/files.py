"""Where jobs write, and how they replace what they published before.

Every job writes below a root folder that the caller names. The standard runs
take that root from the session's ``spark.checkpoint.dir``, the shared folder the
cluster already trusts for reliable checkpoints, and give each run its own
subfolder there.

A published table is replaced by renaming, and only when the
folder holds nothing but an earlier Spark output; any other existing folder is
refused, so a mistyped path cannot wipe unrelated data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UnsafeOutput(RuntimeError):
    """An output folder exists but was not written by a Spark job."""


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and ``path`` as it takes it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def is_spark_output(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds only what a Spark write leaves: data files named
    ``part-*``, partition folders ``column=value`` and hidden bookkeeping files."""
    fs, jpath = file_system(spark, path)
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory() and "=" in name:
            continue
        if status.isFile() and name.startswith("part-"):
            continue
        return False
    return True


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite a folder that is not an earlier Spark output."""
    if exists(spark, path) and not is_spark_output(spark, path):
        raise UnsafeOutput(f"{path} exists and is not a Spark output; refusing to replace it")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Where that is unset, a folder beside the
    session's warehouse is used and set, since driver and executors share it too.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
        spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/promolens/{job}/{uuid.uuid4().hex}"


# Whether Spark removes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Intermediate tables of one run, written to the shared folder.

    Writing cuts the lineage: when an executor is lost, later steps read the
    table again instead of repeating the work behind it. So the shuffle files of a
    written table go at once; otherwise those of all steps would fill the disks until
    the driver next collects its garbage.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = run_folder(spark, job)
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as an intermediate table and read it back."""
        self.tables += 1
        return self._write(df, f"{self.root}/{self.tables}")

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the run's result, then remove the intermediate tables."""
        result = self._write(df, f"{self.root}-result")
        self.close()
        return result

    def close(self) -> None:
        """Remove the intermediate tables, once nothing reads them any more."""
        fs, root = file_system(self.spark, self.root)
        fs.delete(root, True)

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` as the table at ``path``, in place of an earlier copy.

    The new copy is written beside the target and takes its place by renaming
    once it is complete, so a failed write changes nothing. The earlier copy stays
    beside it in a hidden folder ``.<name>.replaced-<run>`` that readers skip.
    """
    spark = df.sparkSession
    check_replaceable(spark, path)
    parent, _, name = path.rstrip("/").rpartition("/")
    run = uuid.uuid4().hex
    staged = f"{parent}/.{name}.new-{run}"
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(
            header=True,
            dateFormat="yyyy-MM-dd",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    writer.save(staged)
    fs, target = file_system(spark, path)
    if fs.exists(target):
        _rename(spark, path, f"{parent}/.{name}.replaced-{run}")
    _rename(spark, staged, path)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    fs, source = file_system(spark, old)
    if not fs.rename(source, file_system(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def sheet_ready(df: DataFrame) -> DataFrame:
    """Columns as a spreadsheet wants them: dates as ``yyyy-MM-dd`` text and
    undefined ratios (NaN or infinite) as null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """A header CSV (a promotion calendar, a featured-article list) read with a
    declared schema, so identifiers declared as text keep their leading zeros. With
    ``line_breaks``, quoted text may hold them; each file is then read by a single task."""
    return spark.read.schema(schema).options(header=True, escape='"', multiLine=line_breaks).csv(path)


def file_name() -> Column:
    """Name of the file that a row was read from.

    ``_metadata.file_name`` is URL-encoded, so it is decoded; a literal ``+`` is
    protected from being read as a space.
    """
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))


def read_audience_files(spark: SparkSession, folder: str, glob: str, schema: T.StructType) -> DataFrame:
    """Every file of ``folder`` matching ``glob`` (CSV with a header), identifiers
    kept as text, with ``file_name`` and ``file_folder``, the name of the folder that holds it."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .csv(folder)
    )
    parent = F.url_decode(F.regexp_extract("_metadata.file_path", r"([^/]*)/[^/]*$", 1))
    return df.select("*", file_name().alias("file_name"), parent.alias("file_folder"))
