"""Exact ratios against Python fractions."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.numeric import pct, ratio2

cents = st.integers(min_value=-10**12, max_value=10**12)


def expected(n: int, d: int) -> Decimal | None:
    if d == 0:
        return None
    q = Fraction(n, d)
    sign = -1 if q < 0 else 1
    scaled = abs(q) * 100
    whole = (scaled.numerator * 2 + scaled.denominator) // (2 * scaled.denominator)
    return (Decimal(sign * whole) / 100).quantize(Decimal("0.01"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=20, max_size=200))
def test_ratio2_matches_fractions(spark, pairs):
    pairs = pairs + [(201, 200), (-201, 200), (1, 3), (2, 3), (0, 5), (5, 0), (-5, -2)]
    df = spark.createDataFrame([(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs], "n decimal(16,2), d decimal(16,2)")
    got = [r.r for r in df.select(ratio2("n", "d").alias("r")).collect()]
    assert got == [expected(a, b) for a, b in pairs]


def test_mean_of_many_rounds_once(spark):
    rows = [(Decimal("100.00"),)] + [(Decimal("0.00"),)] * 20000
    df = spark.createDataFrame(rows, "x decimal(5,2)")
    out = df.agg(ratio2(F.sum("x"), F.count(F.lit(1))).alias("m")).first().m
    assert out == Decimal("0.00")


def test_percentage_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("19.99"), Decimal("200.00")), (Decimal("-1"), Decimal("8"))], "p decimal(16,2), s decimal(16,2)")
    got = [r.m for r in df.select(pct("p", "s").alias("m")).collect()]
    assert got == [Decimal("10.00"), Decimal("-12.50")]
    assert Decimal("9.995").quantize(Decimal("0.01"), ROUND_HALF_UP) == got[0]
