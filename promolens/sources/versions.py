"""Tables whose partitions are replaced one by one, each time in a single step.

A table is a folder with the data of every write in ``data/<write>`` and small numbered
files in ``versions``. A version lists, for each partition, the folder that holds its rows.
Readers follow the version with the highest number. Replacing partitions writes only their
own rows, then adds a version that points to them; the other partitions keep their files. A
write that is stopped at any point leaves the version before it in force.

Folders that no version in force names any more are not deleted here: readers may still
be at work on them. ``superseded`` lists them for the retention job that clears them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.sources.files import UnsafeOutput, file_system

PART = "_partition"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteConflict(RuntimeError):
    """Another write replaced partitions of the same table in the meantime."""


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = file_system(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def _version(spark: SparkSession, table: str) -> tuple[int, dict[str | None, str]]:
    """Number of the version in force (0 before the first write) and the folder of each partition."""
    number = max((int(n.removesuffix(".json")) for n in _names(spark, f"{table}/versions") if n[:1].isdigit()), default=0)
    if not number:
        return 0, {}
    fs, path = file_system(spark, f"{table}/versions/{number:08}.json")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return number, {value: folder for value, folder in json.loads(text)}


def _add_version(spark: SparkSession, table: str, number: int, folders: dict[str | None, str]) -> None:
    """Put a version in force. The file appears whole or not at all."""
    fs, final = file_system(spark, f"{table}/versions/{number:08}.json")
    _, draft = file_system(spark, f"{table}/versions/.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    try:
        stream.write(bytearray(json.dumps(sorted(folders.items(), key=str)).encode()))
    finally:
        stream.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise WriteConflict(f"{table} has got version {number} from another write")


def replace_partitions(df: DataFrame, table: str, column: str, replaced: Iterable[str | None] = ()) -> None:
    """Put the rows of ``df`` in place of the partitions that they belong to.

    ``column`` (text) names the partition of a row. Partitions listed in ``replaced`` are
    replaced too, and end up empty if ``df`` has no rows for them. All others keep
    their files. Readers see the table before or the table after.
    """
    spark = df.sparkSession
    if set(_names(spark, table)) - {"data", "versions"}:
        raise UnsafeOutput(f"{table} holds other files; refusing to write a table there")
    number, folders = _version(spark, table)
    write = f"data/{uuid.uuid4().hex}"
    df.withColumn(PART, F.col(column)).write.partitionBy(PART).parquet(f"{table}/{write}")
    written = [n for n in _names(spark, f"{table}/{write}") if n.startswith(f"{PART}=")]
    values = [unquote(n.removeprefix(f"{PART}=")) for n in written]
    new = {None if v == NULL_PARTITION else v: f"{write}/{n}" for v, n in zip(values, written)}
    gone = set(replaced)
    _add_version(spark, table, number + 1, {v: f for v, f in folders.items() if v not in gone} | new)


def partitions(spark: SparkSession, table: str) -> list[str]:
    """Names of the partitions that hold rows now, in order."""
    return sorted(v for v in _version(spark, table)[1] if v is not None)


def read_table(spark: SparkSession, table: str, schema: T.StructType, only: Iterable[str] | None = None) -> DataFrame:
    """The table as it is now; with ``only``, just the files of these partitions."""
    _, folders = _version(spark, table)
    wanted = folders if only is None else set(only) & folders.keys()
    paths = [f"{table}/{folders[v]}" for v in sorted(wanted, key=str)]
    if not paths:
        return spark.createDataFrame([], schema)
    # Folder names are taken literally, not as patterns.
    escaped = ["".join(f"\\{c}" if c in "\\{}[]*?" else c for c in p) for p in paths]
    return spark.read.schema(schema).parquet(*escaped)


def superseded(spark: SparkSession, table: str) -> list[str]:
    """Folders with rows that are not in the table any more, or never were because their write was stopped."""
    _, folders = _version(spark, table)
    found = [f"data/{write}/{part}" for write in _names(spark, f"{table}/data") for part in _names(spark, f"{table}/data/{write}")]
    return sorted(f"{table}/{f}" for f in found if f.rpartition("/")[2].startswith(f"{PART}=") and f not in folders.values())
