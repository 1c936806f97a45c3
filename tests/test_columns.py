"""Exact half-up division against Python's decimal arithmetic, on both integer ranges."""

import decimal
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.columns import div_half_up, ratio_or_zero


def exact(n, d, scale):
    if n is None or d is None or d == 0:
        return None
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        return (decimal.Decimal(n) / decimal.Decimal(d)).quantize(
            decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP)


def operands():
    rnd = random.Random(11)
    rows = [(5, -2), (-5, 2), (15, 10), (-15, 10), (0, -5), (5, 0), (None, 2), (1, None),
            (2 ** 62, 3), (-(2 ** 62), 7), (2 ** 63 - 1, 2), (-(2 ** 63 - 1), -3)]
    for _ in range(3000):
        top = rnd.choice([10, 10 ** 6, 10 ** 15, 10 ** 17, 2 ** 63 - 1])
        bottom = rnd.choice([10, 1000, 2 ** 40, 2 ** 62])
        rows.append((rnd.randint(-top, top), rnd.choice([1, -1]) * rnd.randint(1, bottom)))
    return rows


@pytest.mark.parametrize("scale", [2, 4])
@pytest.mark.parametrize("as_sql", [True, False])
def test_matches_exact_decimal_rounding(spark, scale, as_sql):
    df = spark.createDataFrame(operands(), "n long, d long")
    args = ("n", "d") if as_sql else (F.col("n"), F.col("d"))
    got = df.select("n", "d", div_half_up(*args, scale).alias("r")).collect()
    wrong = [(r.n, r.d, r.r) for r in got if r.r != exact(r.n, r.d, scale)]
    assert wrong == []


def test_ratio_or_zero_gives_zero_for_zero_divisor(spark):
    df = spark.createDataFrame([(7, 0), (7, 2), (None, 0)], "n long, d long")
    got = [r.r for r in df.select(ratio_or_zero("n", "d").alias("r")).collect()]
    assert got == [decimal.Decimal("0.00"), decimal.Decimal("3.50"), decimal.Decimal("0.00")]
