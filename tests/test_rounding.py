"""Rounding of quotients and medians at exact halves, with values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from promolens.functions.numeric import quotient, scaled


def test_quotient_rounds_once_and_half_to_even(spark):
    rows = [
        ("6000000", "2399999.999", 3),  # a little above 2.5
        ("5", "2", 2),
        ("7", "2", 4),
        ("-5", "2", -2),
        ("-7", "2", -4),
        ("1", "0", None),
    ]
    df = spark.createDataFrame([(Decimal(n), Decimal(d), w) for n, d, w in rows], "n decimal(28,3), d decimal(28,3), w long")
    assert all(r.got == r.w for r in df.select(quotient("n", "d").alias("got"), "w").collect())
    assert df.limit(1).select(scaled(F.lit(Decimal("2500.0000")), 1000)).first()[0] == 2
