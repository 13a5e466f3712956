"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and returns
a DataFrame; its result is written as Parquet and read again as the next step's
``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.llm.line_dedup import dedup_lines
from promolens.llm.mixing import mix_sources
from promolens.llm.near_duplicates import keep_one_per_group
from promolens.llm.packing import pack
from promolens.llm.quality import keep_good
from promolens.sources.files import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu, boilerplate and symbol lines; documents of low quality go."""
    return keep_good(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that many documents share in one of them only."""
    return dedup_lines(docs).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, one document stays."""
    return keep_one_per_group(docs, words=5, similarity=0.8)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources to their target weights; documents may repeat."""
    return mix_sources(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("n-gram Jaccard join", near_duplicate_groups),
    ("source mix", source_mix),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    work = Workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = work.keep(stage(spark, docs, sf_dir))
    return work.finish(STAGES[-1][1](spark, docs, sf_dir))
