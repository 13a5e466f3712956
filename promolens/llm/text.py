"""Words and lines, as every operator of this package counts them.

A word is a run of characters other than the six ASCII spaces (space, tab, line
feed, vertical tab, form feed, carriage return). Python's ``bytes.split`` and
``bytes.strip`` use the same six, and ``bytes.lower`` changes A-Z alone, so the
Python side works on UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def code_points(text: str) -> int:
    """Characters of ``text`` that belong to a word."""
    return len(text) - sum(map(text.count, SPACES))
