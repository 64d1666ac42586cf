"""Exact decimal helpers against Python's decimal module."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.decimals import exact_product, ratio_money, round_money

MICRO = Decimal("0.000001")
money = st.decimals(min_value=Decimal("-99999999"), max_value=Decimal("99999999"), places=6, allow_nan=False, allow_infinity=False)


def _expected_ratio(n: Decimal, dd: Decimal):
    if dd == 0:
        return None
    return (n / dd).quantize(MICRO, rounding=ROUND_HALF_UP) if abs(n / dd) < 10**12 else None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=30, max_size=60))
def test_ratio_and_product_match_python(spark, pairs):
    import decimal

    ctx = decimal.getcontext()
    ctx.prec = 80
    pairs += [(Decimal("0.000001"), Decimal("0.499999")), (Decimal("1"), Decimal("3")), (Decimal("-2"), Decimal("3")),
              (Decimal("5"), Decimal("0")), (Decimal("0.000005"), Decimal("10")), (Decimal("-0.000005"), Decimal("10"))]
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a decimal(20,6), b decimal(20,6)")
    out = df.select(
        "a", "b",
        ratio_money(F.col("a"), F.col("b")).alias("q"),
        round_money(exact_product(F.col("a"), F.col("b"))).alias("p"),
        ratio_money(exact_product(F.col("a"), F.col("a")), F.col("b"), 12, 6).alias("q12"),
    ).collect()
    for r in out:
        exp_q = None if r.b == 0 else (r.a / r.b).quantize(MICRO, rounding=ROUND_HALF_UP)
        assert r.q == exp_q, (r.a, r.b, r.q, exp_q)
        assert r.p == (r.a * r.b).quantize(MICRO, rounding=ROUND_HALF_UP)
        exp_q12 = None if r.b == 0 else (r.a * r.a / r.b).quantize(MICRO, rounding=ROUND_HALF_UP)
        if exp_q12 is None or abs(exp_q12) < Decimal("1e13"):
            assert r.q12 == exp_q12, (r.a, r.b, r.q12, exp_q12)


def test_products_of_very_large_and_small_values(spark):
    pairs = [("99999999999999.999999", "0.000001"), ("-1500000000000.000001", "0.000010"), ("99999999999.999999", "-99999999999.999999"), ("-0.000001", "0.000001")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "a decimal(20,6), b decimal(20,6)")
    with localcontext(prec=60):
        for r in df.select("a", "b", exact_product(F.col("a"), F.col("b")).alias("p")).collect():
            assert r.p == r.a * r.b


def test_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.0000005"),), (Decimal("-0.0000005"),), (Decimal("0.00000049"),)], "x decimal(20,8)")
    got = [r[0] for r in df.select(round_money(F.col("x"))).collect()]
    assert got == [Decimal("0.000001"), Decimal("-0.000001"), Decimal("0.000000")]
