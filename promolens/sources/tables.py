"""Reading the raw retail tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` in order, cast to their types.

    Fails when a declared column is missing. Extra columns are dropped, so column
    pruning still reaches the scan.
    """
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"table {name!r} lacks columns {missing}")
    return df.select(
        [
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def load_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one retail table stored as ``<path>/<name>.<fmt>`` and conform it."""
    return conform(spark.read.format(fmt).load(f"{path}/{name}.{fmt}"), name)


class Tables:
    """The retail tables of one folder, each loaded lazily on first use.

    Operators take a ``Tables`` and read only the tables they need; the plans stay
    lazy, so Catalyst prunes columns and pushes filters into each Parquet scan.
    Any table can be overridden with an already built DataFrame (for example a
    ledger stored elsewhere) through ``overrides``.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", overrides: dict | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return conform(self._overrides[name], name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.path, name, self.fmt)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of these tables where ``name`` is replaced by ``df``."""
        overrides = dict(self._overrides)
        overrides[name] = df
        return Tables(self.spark, self.path, self.fmt, overrides)

    ticket_lines = property(lambda self: self.table("ticket_lines"))
    backlog_lines = property(lambda self: self.table("backlog_lines"))
    loyalty_moves = property(lambda self: self.table("loyalty_moves"))
    promotions = property(lambda self: self.table("promotions"))
    stock_days = property(lambda self: self.table("stock_days"))
    baselines = property(lambda self: self.table("baselines"))
    competitor_quotes = property(lambda self: self.table("competitor_quotes"))
    affinity_scores = property(lambda self: self.table("affinity_scores"))
    campaign_ledger = property(lambda self: self.table("campaign_ledger"))
    articles = property(lambda self: self.table("articles"))
    product_months = property(lambda self: self.table("product_months"))
    shops = property(lambda self: self.table("shops"))
    members = property(lambda self: self.table("members"))

    @cached_property
    def names(self) -> list[str]:
        return sorted(SCHEMAS)
