"""Test column expressions against exact Python arithmetic and published values."""

import random
import statistics
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelflift.functions import dates, moments
from shelflift.functions.money import rounded_ratio
from shelflift.operators.star import build_date_dimension
from shelflift.session import create_literal_df
from tests.support import index_by_key, column, collect_rows


def evaluate(spark, rows, schema, expression):
    df = create_literal_df(spark, rows, schema).select(expression.alias("value"))
    return [row["value"] for row in collect_rows(df)]


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_rounds_exact_quotient_half_even(spark, places):
    rng = random.Random(places)
    divisors = [1, -2, 3, 8, 16, 200, 4000, 999_999_999_999]
    pairs = [
        (
            Decimal(rng.randrange(-(10**digits), 10**digits)) / 100,
            Decimal(divisor) / 100,
        )
        for digits in (2, 4, 10)
        for divisor in divisors * 20
    ]
    ratio = rounded_ratio(F.col("a"), F.col("b"), places)
    expected = [float(round(Fraction(a) / Fraction(b), places)) for a, b in pairs]
    assert evaluate(spark, pairs, "a decimal(22,2), b decimal(12,2)", ratio) == expected


def test_rounded_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    ratio = rounded_ratio(F.col("a").cast("decimal(12,2)"), F.col("b"), 2)
    assert (
        evaluate(spark, [(1, 0), (1, None), (None, 1)], "a int, b int", ratio)
        == [None] * 3
    )


def test_variance_avoids_catastrophic_cancellation(spark):
    samples = {
        "constant": [Decimal("9999999999.99")] * 7,
        "narrow": [
            Decimal("9999999999.99"),
            Decimal("9999999999.98"),
            Decimal("9999999999.98"),
        ],
        "wide": [
            Decimal("-12.30"),
            Decimal("0.00"),
            Decimal("480.15"),
            Decimal("7.01"),
        ],
        "single": [Decimal("5.00")],
    }
    rows = [
        (name, amount)
        for name, amounts in samples.items()
        for amount in [*amounts, None]
    ]
    moments_df = (
        create_literal_df(spark, rows, "name string, amount decimal(12,2)")
        .groupBy("name")
        .agg(moments.sample(F.col("amount")).alias("sample"))
    )
    actual = column(
        moments_df.withColumn("v", moments.variance(F.col("sample"))), "name", "v"
    )
    assert actual["constant"] == 0
    assert actual["single"] is None
    for name in ("narrow", "wide"):
        assert actual[name] == pytest.approx(
            float(statistics.variance(samples[name])), rel=1e-12
        )


def test_moments_do_not_overflow_for_a_trillion_purchases(spark):
    count = 10**12
    exposed = {
        "n": count,
        "total": Decimal(105 * count),
        "squares": Decimal(11_425 * count),
    }
    organic = {
        "n": count,
        "total": Decimal(100 * count),
        "squares": Decimal(10_400 * count),
    }
    dtype = "struct<n: bigint, total: decimal(38,2), squares: decimal(38,4)>"
    metrics = F.array(
        moments.variance(F.col("a")),
        moments.rounded_mean(F.col("a")),
        moments.rounded_lift_pct(F.col("a"), F.col("b")),
    )
    (actual,) = evaluate(spark, [(exposed, organic)], f"a {dtype}, b {dtype}", metrics)
    assert actual == pytest.approx([400, 105, 5])


def test_wall_clock_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime(1, 1, 1),
    ]
    actual = evaluate(
        spark, zip(timestamps), "at timestamp_ntz", dates.wall_clock_micros("at")
    )
    assert actual == [
        (ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps
    ]


def test_date_dimension_uses_iso_weeks_and_calendar_years(spark):
    days = index_by_key(build_date_dimension(spark, dates.Period.year(2024)), "date_sk")
    assert len(days) == 366
    assert sum(day["is_weekend"] for day in days.values()) == 104
    assert (days[20241229]["day_of_week"], days[20241229]["week"]) == (6, 52)
    assert (days[20241230]["year"], days[20241230]["week"]) == (2024, 1)


def test_period_lists_months_and_rejects_end_before_start():
    assert dates.Period(date(2023, 12, 31), date(2024, 2, 1)).months == [
        202312,
        202401,
        202402,
    ]
    with pytest.raises(ValueError, match="before it starts"):
        dates.Period(date(2024, 1, 2), date(2024, 1, 1))
