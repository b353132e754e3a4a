"""Moments of order values, stored as the struct ``(n, total, squares)``.

The three sums are exact and additive. Purchases are aggregated once at a fine grain, such as
campaign and day. Means, variances and tests at coarser grains are derived by merging the moments.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from shelflift.functions.money import coalesce_zero, ratio, rounded_ratio


def sample(amount: Column) -> Column:
    """Aggregate the non-null values of ``amount`` into a moments struct."""
    return F.struct(
        F.count(amount).alias("n"),
        coalesce_zero(F.sum(amount)).alias("total"),
        coalesce_zero(F.sum(amount * amount)).alias("squares"),
    )


def arm_moments(
    amount_col: str = "total_amount", exposed_col: str = "ad_exposed"
) -> list[Column]:
    """Aggregate amounts into ``exposed`` and ``organic`` moments structs."""
    return [
        sample(F.when(F.col(exposed_col), F.col(amount_col))).alias("exposed"),
        sample(F.when(~F.col(exposed_col), F.col(amount_col))).alias("organic"),
    ]


def repeated_value_moments(value: Column, count: Column) -> Column:
    """Return the moments of an integer repeated ``count`` times, such as a histogram row."""
    total = value.cast("decimal(18,0)") * count
    return F.struct(
        count.alias("n"), total.alias("total"), (total * value).alias("squares")
    )


def merge_moments(moments: Column, window: WindowSpec | None = None) -> Column:
    """Merge non-null moments structs, as an aggregate or over ``window``."""

    def sum_field(field: str) -> Column:
        summed = F.sum(moments[field])
        return coalesce_zero(summed if window is None else summed.over(window)).alias(
            field
        )

    return F.struct(sum_field("n"), sum_field("total"), sum_field("squares"))


def merge_moments_by_arm(
    moments: Column, exposed_col: str = "ad_exposed"
) -> list[Column]:
    """Aggregate moments structs by arm into ``exposed`` and ``organic``."""
    return [
        merge_moments(F.when(F.col(exposed_col), moments)).alias("exposed"),
        merge_moments(F.when(~F.col(exposed_col), moments)).alias("organic"),
    ]


def mean(moments: Column) -> Column:
    """Return the unrounded mean; null for an empty sample."""
    return ratio(moments["total"], moments["n"])


def variance(moments: Column) -> Column:
    """Return the sample variance; null for fewer than two values.

    The sum of squares is first centred, in exact arithmetic, on the mean rounded to cents. This
    avoids floating-point cancellation, and identical amounts give exactly 0.
    """
    n = moments["n"]
    total = moments["total"].cast("decimal(24,2)")
    centre = F.try_divide(total, n).cast("decimal(16,2)")
    residual = total - centre * n
    centred = moments["squares"] - centre * (total + residual).cast("decimal(24,2)")
    return F.when(
        n > 1, ratio(centred.cast("double") - ratio(F.pow(residual, 2), n), n - 1)
    )


def scaled_mean_difference(first: Column, second: Column) -> Column:
    """Return the exact difference of two means, scaled by the product of the sample sizes."""
    return first["total"] * second["n"] - second["total"] * first["n"]


def rounded_mean(moments: Column, scale: int = 2) -> Column:
    """Return the mean, rounded half to even from its exact value."""
    return rounded_ratio(moments["total"], moments["n"], scale)


def rounded_lift_pct(moments: Column, baseline: Column, scale: int = 2) -> Column:
    """Return the percent lift over the baseline mean, rounded half to even from its exact value."""
    scaled_diff = scaled_mean_difference(moments, baseline)
    return rounded_ratio(scaled_diff * 100, baseline["total"] * moments["n"], scale)
