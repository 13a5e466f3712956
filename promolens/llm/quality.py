"""Quality rules that clean lines first and judge the document by what is left.

Each line with words is tested against three rules: punctuation (mostly symbols,
or the same mark over and over), navigation (short items between separators, or
nothing but menu words) and boilerplate (notices that sites put on every page).
Failing lines are removed. A document that loses more than ``max_lost`` of its
characters this way is rejected, as is one that fails the basic tests: too few
words, or too many words in passages that the text repeats.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.text import SPACES, code_points

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MENU_WORDS = frozenset(
    "home about contact login logout register search menu sitemap archive archives tags categories share tweet print "
    "next previous prev back top more subscribe rss faq help cart checkout news blog profile settings download "
    "inicio buscar contacto siguiente anterior accueil recherche suivant precedent startseite suche kontakt impressum".split()
)
BOILERPLATE = (
    "we use cookies", "cookie policy", "cookie settings", "privacy policy", "terms of use", "terms of service",
    "terms and conditions", "enable javascript", "all rights reserved", "click here to", "sign up for our newsletter",
    "follow us on", "powered by wordpress", "lorem ipsum", "skip to content", "skip to main content",
)
SEPARATOR = re.compile(r"\s[|>»·•/]+\s")
MARKS = string.punctuation.encode()
REPEATED_MARK = re.compile(r"([^\w\s.])\1{2,}")

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, lost_share double"
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` (a power of two) words found twice or more."""
    if len(words) <= window:
        return 0
    # Equal windows have equal sums, so without equal sums there is nothing to find.
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    sums = sum(hashes[i : len(words) - window + 1 + i] * (2 * i + 1) ** 9 for i in range(window))
    sums.sort()
    if not (sums[1:] == sums[:-1]).any():
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    step = 1
    while step < window:  # number the windows of twice the length by their two halves
        pairs = ids[:-step] * (int(ids.max()) + 1) + ids[step:]
        ids = np.unique(pairs, return_inverse=True)[1]
        step *= 2
    again = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + window, -1)
    return int((np.cumsum(edge) > 0).sum())


def line_fails(line: str) -> str | None:
    """The rule that ``line`` fails, or None. Lines without words fail none."""
    text = line.strip(SPACES)
    if not text:
        return None
    raw = text.encode()
    marks = len(raw) - len(raw.translate(None, MARKS))
    if marks > 2 and 10 * marks > len(text):
        if 10 * marks > 3 * code_points(text) or 3 * len(REPEATED_MARK.findall(text)) > len(raw.split()):
            return "punctuation"
    parts = SEPARATOR.split(text) if any(map(text.__contains__, "|>»·•/")) else ()
    if len(parts) >= 4 and len(text) < 40 * len(parts):
        return "navigation"
    if len(text) < 300:
        lower = text.lower()
        if len(text) < 100 and all(w.strip(".,:|>»") in MENU_WORDS for w in lower.split()):
            return "navigation"
        if any(map(lower.__contains__, BOILERPLATE)):
            return "boilerplate"
    return None


def assess(text: str | None, min_words: int, max_repeat: float, max_lost: float) -> tuple:
    text = text or ""
    words = text.encode().split()
    lines = text.split("\n")
    worded = [line for line in lines if line.strip(SPACES)]
    repeat = repeated_words(words)
    failed = len(words) < min_words or repeat > max_repeat * len(words)
    chars = code_points(text)
    clean = [line for line in lines if not line_fails(line)]
    lost = 1 - sum(map(code_points, clean)) / chars if len(clean) < len(lines) else 0.0
    symbols = sum(map(text.count, SYMBOLS))
    duplicates = len(worded) - len(set(worded))
    kept = not failed and lost <= max_lost
    return len(words), chars, symbols, duplicates, repeat, failed, kept, lost, "\n".join(clean)


def quality(
    text: Column, min_words: int = 20, max_repeat: float = 0.3, max_lost: float = 0.3, clean_text: bool = False
) -> Column:
    """Measures and verdict of ``text`` as one struct (``MEASURES``), with ``clean_text``
    also the text without its failing lines.

    A null or empty text has no words and fails. Repeated rows get equal results.
    """
    schema = MEASURES + ", clean_text string" * clean_text
    names = [part.split()[0] for part in schema.split(", ")]

    @F.pandas_udf(schema)
    def measured(texts: pd.Series) -> pd.DataFrame:
        rows = [assess(t, min_words, max_repeat, max_lost)[: len(names)] for t in texts]
        return pd.DataFrame(rows, columns=names)

    # Else Spark would measure a text again for a filter on the verdict.
    return measured.asNondeterministic()(text)


def quality_report(docs: DataFrame, **limits) -> DataFrame:
    """One row per document: ``doc_id`` and the measures and verdict of :func:`quality`."""
    return docs.select("doc_id", quality(docs["text"], **limits).alias("q")).select("doc_id", "q.*")


def keep_good(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass, with the failing lines removed from their text."""
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), quality(docs["text"], clean_text=True, **limits).alias("q")
    ).filter("q.kept")
    return rows.select(*[F.col("q.clean_text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
