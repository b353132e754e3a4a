"""Preview the date dimension and surrogate keys for a load without writing any tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import date_key, to_calendar_date
from shelflift.operators import star
from shelflift.operators.ordering import number_rows
from shelflift.schemas import DIMENSIONS, PURCHASES
from shelflift.session import run_concurrently
from shelflift.sources.sales import Source, open_inputs


def purchase_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Build a date dimension covering every day from the earliest to the latest purchase."""
    purchases = open_inputs(spark, source).table(PURCHASES)
    date_range = purchases.agg(
        F.min(to_calendar_date()).alias("first"),
        F.max(to_calendar_date()).alias("last"),
    )
    offset = F.explode(F.sequence(F.lit(0), F.datediff("last", "first")))
    days = date_range.withColumn("offset", offset)
    return star.derive_calendar_columns(
        days.withColumn("full_date", F.date_add("first", "offset"))
    )


def purchase_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each purchase a surrogate key (from 1, in id order) and a yyyyMMdd date key."""
    purchases = open_inputs(spark, source).purchases(date_key().alias("date_sk"))
    return number_rows(purchases, [PURCHASES.key], "transaction_sk")


def purchase_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchase's three business keys and the surrogate keys they resolve to.

    All dimension rows are assigned keys without validation, so a null surrogate key means the
    business key is null or unknown.
    """
    sales = open_inputs(spark, source)
    dimension_tables = run_concurrently(
        spark,
        *(
            partial(star.keyed_dimension, sales.table(dim.source).select(dim.key), dim)
            for dim in DIMENSIONS
        ),
    )
    business_keys = [dimension.key for dimension in DIMENSIONS]
    resolved = sales.purchases(*business_keys)
    for dimension, table in zip(DIMENSIONS, dimension_tables, strict=True):
        resolved = star.resolve_surrogate_key(
            resolved, dimension, table, sales.key_profile
        )
    surrogate_keys = [dimension.surrogate_key for dimension in DIMENSIONS]
    return resolved.select(PURCHASES.key, *business_keys, *surrogate_keys)
