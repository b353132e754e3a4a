"""Check raw inputs for violations of the warehouse's constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import REPORTING_PERIOD, Period, date_key
from shelflift.operators.constraints import (
    find_oversized_values,
    null_counts,
    find_duplicate_keys,
    union_all,
)
from shelflift.schemas import (
    CAMPAIGNS,
    CUSTOMER_FEED,
    CUSTOMERS,
    DIMENSIONS,
    FEED_METADATA_TYPES,
    PRODUCTS,
    PURCHASE_FEED,
    PURCHASES,
    TableSpec,
)
from shelflift.sources.sales import Source, open_inputs

_BASE_TABLES = (PURCHASES, CUSTOMERS, PRODUCTS, CAMPAIGNS)
_ALL_TABLES = (*_BASE_TABLES, PURCHASE_FEED, CUSTOMER_FEED)


def duplicate_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate business keys. A ``version_count`` of 1 indicates exact duplicates."""
    sales = open_inputs(spark, source)
    return union_all(
        find_duplicate_keys(
            sales.table(spec).drop(*FEED_METADATA_TYPES), spec.key
        ).select(
            _table_name(spec),
            F.col(spec.key).alias("business_id"),
            "row_count",
            "version_count",
        )
        for spec in _ALL_TABLES
    )


def null_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in every input column. Required columns fail the check if they contain any."""
    sales = open_inputs(spark, source)
    counts = union_all(
        null_counts(sales.table(spec)).select(
            _table_name(spec),
            "*",
            F.col("column_name").isin(*spec.required).alias("required"),
        )
        for spec in _ALL_TABLES
    )
    return counts.withColumn("passed", ~F.col("required") | (F.col("null_count") == 0))


def foreign_key_check(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Find purchases that reference a nonexistent customer, product, campaign or calendar date.

    Deduplicates the violations rather than the purchases, since there are far fewer of them.
    """
    sales = open_inputs(spark, source)
    purchases = sales.table(PURCHASES)

    def format_violations(df: DataFrame, dimension: str, value: Column) -> DataFrame:
        return df.select(
            "transaction_id",
            F.lit(dimension).alias("dimension"),
            value.alias("missing_value"),
            "total_amount",
        )

    out_of_period = purchases.filter(~period.contains())
    violations = [
        format_violations(out_of_period, "date", F.format_string("%08d", date_key()))
    ]
    for dimension in DIMENSIONS:
        with_key = purchases.filter(F.col(dimension.key).isNotNull())
        orphans = sales.attach(with_key, dimension.source, how="anti")
        violations.append(
            format_violations(orphans, dimension.entity, F.col(dimension.key))
        )
    return union_all(violations).distinct()


def domain_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find values that exceed the length or numeric range of their warehouse column."""
    sales = open_inputs(spark, source)
    spec_pairs = [(spec, spec) for spec in _BASE_TABLES] + [(PURCHASE_FEED, PURCHASES)]
    return union_all(
        find_oversized_values(sales.table(spec), target, row_id=spec.columns[0]).select(
            _table_name(spec), "*"
        )
        for spec, target in spec_pairs
    )


def _table_name(spec: TableSpec) -> Column:
    return F.lit(spec.name).alias("table_name")
