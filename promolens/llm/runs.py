"""Standard runs over a folder of corpus tables, one function per operator."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm import line_dedup, mixing, near_duplicates, packing, quality, secrets, toxicity, url_blocks
from promolens.llm import token_packing, vector_codes, vector_search, whitening

URL_RULES = """
    values ('com/', 'allow'), ('example.com/en/', 'block'), ('www.example.com/en/', 'allow'),
           ('net/es/', 'block'), ('net/fr/', 'block') as rules (rule, verdict)
"""


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document the standard mix takes."""
    return mixing.mixing_plan(_table(spark, path, "documents"))


def shared_lines(spark: SparkSession, path: str) -> DataFrame:
    """Per document, lines before cleaning, lines lost, and a digest of the text that stays."""
    clean = line_dedup.dedup_lines(_table(spark, path, "documents"))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality_report(_table(spark, path, "documents"))


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Allow or block for the url of every page."""
    return url_blocks.judge_pages(_table(spark, path, "pages"), spark.sql(f"select * from {URL_RULES}")).drop("url")


def similar_documents(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.jaccard_components(_table(spark, path, "documents"), words=3, similarity=0.9)


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, path, "embeddings")
    return vector_search.search(vectors, vectors["vec_id"] % 50 == 0)


def training_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Which sequence of 2,048 words each piece of every document is packed in."""
    return packing.pack(_table(spark, path, "documents")).drop("text")


def secret_spans(spark: SparkSession, path: str) -> DataFrame:
    """Secrets of every document: counts, digest and places."""
    return secrets.span_digest(_table(spark, path, "documents"))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = _table(spark, path, "labels").filter(~held_out)
    scores = toxicity.score_toxicity(_table(spark, path, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The four leading whitened components of every vector."""
    return whitening.whiten(_table(spark, path, "embeddings"))


def token_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Which sequence of 4,096 tokens each piece of every document is packed in, with a checksum of its tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_packing.pack_tokens(_table(spark, path, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def vector_codes_report(spark: SparkSession, path: str) -> DataFrame:
    """Compressed vectors as hex codes, with their errors, also summed by label."""
    coded, codebooks = vector_codes.compress(_table(spark, path, "embeddings"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    entries = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )
