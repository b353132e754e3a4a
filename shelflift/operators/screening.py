"""Row-level warehouse validation that splits input into accepted and quarantined rows.

A rule set maps each rejection reason to its violation condition. Combine rule sets with ``|``.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from shelflift.functions.dates import Period
from shelflift.schemas import PURCHASES, TableSpec

Rules = dict[str, Column]


class ValidationResult(NamedTuple):
    """Each input row is either accepted or rejected. Rejected rows have an added ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def is_too_long(column: str, max_length: int) -> Column:
    """Check whether a string exceeds ``max_length`` code points. False for null."""
    return F.col(column).isNotNull() & (F.length(column) > max_length)


def is_too_large(column: str, dtype: DataType) -> Column:
    """Check whether a number overflows ``dtype`` once rounded half away from zero. False for null."""
    return F.col(column).isNotNull() & F.col(column).try_cast(dtype).isNull()


def numeric_types(spec: TableSpec) -> dict[str, DataType]:
    """Return the declared types of a table's numeric columns."""
    return {
        name: dtype
        for name, dtype in spec.types.items()
        if isinstance(dtype, NumericType)
    }


def not_null_rules(spec: TableSpec) -> Rules:
    return {f"{name} is missing": F.col(name).isNull() for name in spec.required}


def max_length_rules(spec: TableSpec) -> Rules:
    return {
        f"{name} is too long": is_too_long(name, limit)
        for name, limit in spec.limits.items()
    }


def numeric_overflow_rules(spec: TableSpec) -> Rules:
    numeric_cols = numeric_types(spec).items()
    return {
        f"{name} is too large": is_too_large(name, dtype)
        for name, dtype in numeric_cols
    }


def date_range_rules(period: Period) -> Rules:
    has_date = F.col("transaction_date").isNotNull()
    return {
        "transaction_date is missing": ~has_date,
        "transaction_date is outside the calendar": has_date & ~period.contains(),
    }


def rejection_reason(rules: Rules) -> Column:
    """Return a row's rule violations as a semicolon-separated string, or null if there are none."""
    violations = F.concat_ws(
        "; ", *(F.when(condition, reason) for reason, condition in rules.items())
    )
    return F.nullif(violations, F.lit(""))


def validate_rows(df: DataFrame, rules: Rules) -> ValidationResult:
    """Split ``df`` into accepted and rejected rows. Rule conditions must never evaluate to null."""
    is_invalid = reduce(or_, rules.values())
    return ValidationResult(
        df.filter(~is_invalid),
        df.filter(is_invalid).withColumn("reason", rejection_reason(rules)),
    )


def conform_purchases(deliveries: DataFrame, period: Period) -> ValidationResult:
    """Cast valid deliveries to the warehouse schema; rejected rows keep their original values.

    Each amount is rounded to cents independently and never recomputed from the others.
    """
    rules = (
        not_null_rules(PURCHASES)
        | date_range_rules(period)
        | max_length_rules(PURCHASES)
        | numeric_overflow_rules(PURCHASES)
    )
    accepted_df, rejected_df = validate_rows(deliveries, rules)
    casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in numeric_types(PURCHASES).items()
    }
    return ValidationResult(
        accepted_df.withColumns(casts).drop("received_at"), rejected_df
    )
