"""Toxicity scores from gradient-boosted trees over dense text features.

The features measure how densely insults from two lexicons occur (a general one,
and words that the labelled examples show to be typical of toxic texts), how often
they stand near a second-person pronoun, how much is written in capitals, with
exclamation marks, or with digits and signs in place of letters. Isotonic regression
on examples that the trees have not seen turns their margin into a probability.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.sources.files import Workspace

INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers pathetic worthless disgusting clown scum trash garbage filth "
    "imbecile fool jerk creep freak ugly retard bastard bitch asshole fuck fucking shit crap hate kill die vermin "
    "idiota estúpido estúpida imbécil basura asqueroso tonto crétin débile ordure connard salaud dégoûtant minable "
    "idiotin dumm dummkopf trottel arschloch abschaum widerlich erbärmlich wertlos".split()
)
SECOND_PERSON = frozenset("you your yours yourself ur u tú tu te usted ustedes vous toi du dich dir dein sie ihr euch".split())
NEAR = 5
# Punctuation becomes a space; in the second table, signs and digits used as letters are read as letters.
PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
LETTERS_FOR = b"0o1i3e4a5s7t@a$s!i"
DECODED = bytearray(PLAIN)
for sign, letter in zip(LETTERS_FOR[::2], LETTERS_FOR[1::2]):
    DECODED[sign] = letter
CAPITALS, MARKS = string.ascii_uppercase.encode(), string.punctuation.encode()


def _words(raw: bytes, table: bytes) -> list[str]:
    return raw.translate(table).decode().split()


def text_features(text: str | None, learned: dict[str, float]) -> list[float]:
    """Dense features of one text; ``learned`` weighs words by how typical they are of toxic texts."""
    raw = (text or "").encode()
    lower = (text or "").lower().encode()
    words = _words(lower, PLAIN)
    n = max(1, len(words))
    insults = [i for i, w in enumerate(words) if w in INSULTS or w in learned]
    weights = [learned[words[i]] for i in insults if words[i] in learned]
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR) : i + NEAR + 1]) for i in insults)
    hidden = 0
    if len(lower) != len(lower.translate(None, LETTERS_FOR[::2])):
        hidden = max(0, sum(w in INSULTS or w in learned for w in _words(lower, bytes(DECODED))) - len(insults))
    size = max(1, len(raw))
    return [
        len(insults) + hidden,
        (len(insults) + hidden) / n,
        sum(weights) / n,
        max(weights, default=0.0),
        near,
        near / n,
        (size - len(raw.translate(None, CAPITALS))) / size if raw else 0.0,
        (size - len(raw.translate(None, MARKS))) / size if raw else 0.0,
        raw.count(b"!") / n,
        hidden / n,
        float(np.log1p(len(words))),
    ]


def features(text: Column, learned: dict[str, float]) -> Column:
    return F.pandas_udf(lambda texts: texts.map(lambda t: text_features(t, learned)), "array<double>")(text)


def typical_words(examples: DataFrame, least: int = 5, top: int = 300) -> dict[str, float]:
    """Log odds of the ``top`` words that occur most often in toxic examples beyond
    what other examples suggest; each in ``least`` toxic examples or more."""

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({w for w in _words((t or "").lower().encode(), PLAIN) if len(w) < 40}))

    n_toxic, n_other = examples.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    words = examples.select("toxic", F.explode(distinct_words("text")).alias("word"))
    counts = words.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o"))
    odds = F.log((F.col("t") + 0.5) / (n_toxic + 1)) - F.log((F.col("o") + 0.5) / (n_other + 1))
    # Chance alone moves the odds of a rare word; three standard errors are taken off.
    sure = odds - 3 * F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("o") + 0.5))
    best = counts.filter(F.col("t") >= least).select("word", sure.alias("odds")).filter("odds > 0")
    return {r["word"]: r["odds"] for r in best.orderBy(F.desc("odds"), "word").limit(top).collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, seed: int = 7) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every document.

    ``labels`` (``doc_id``, ``toxic``) marks examples; at most ``sample`` of them,
    picked by hash, are learned from. Null labels are left out. A quarter of them only
    calibrates the scores. If either part lacks toxic or other examples, every score is the
    mean of all examples (0 without any).
    Only texts enter a score; null and empty texts are scored like others.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    marked = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    marked = marked.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "toxic").limit(sample)
    part = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(4)).alias("part")
    # There are at most ``sample`` marked rows, so that no text has to move for them.
    examples = work.keep(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("*", part))
    if examples.select(F.col("part") > 0, "toxic").distinct().count() < 4:
        mean = examples.agg(F.avg("toxic")).first()[0] or 0.0
        return docs.select("doc_id", F.lit(mean).alias("score"))

    learned = typical_words(examples)
    table = examples.select(F.col("toxic").cast("double").alias("label"), "part", features(F.col("text"), learned).alias("x"))
    table = work.keep(table.coalesce(4)).select("label", "part", array_to_vector("x").alias("features"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.2, seed=seed).fit(table.filter("part > 0"))

    def margin(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])

    curve = IsotonicRegression(featuresCol="margin", predictionCol="calibrated").fit(margin(table.filter("part = 0")))
    work.close()
    scored = docs.select("doc_id", array_to_vector(features(docs["text"], learned)).alias("features"))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("calibrated")))
    return curve.transform(margin(scored)).select("doc_id", score.alias("score"))
