"""Build the star schema tables: the date dimension, keyed dimensions and the purchase fact."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import Period, date_key, is_weekend
from shelflift.functions.money import REVENUE_TYPE, coalesce_zero, revenue_sum
from shelflift.operators.constraints import Constraints
from shelflift.operators.joins import KeyProfile, lookup_join
from shelflift.operators.ordering import number_rows
from shelflift.schemas import AMOUNT, DIM_DATE, DIMENSIONS, FACT, PURCHASES, Dimension


def build_date_dimension(spark: SparkSession, period: Period) -> DataFrame:
    """Build one row per day. ``week`` is the ISO week, but ``year`` is the calendar year."""
    day = F.date_add(period.first_day, F.col("id").cast("int"))
    dates = spark.range(period.days, numPartitions=1).select(day.alias("full_date"))
    return derive_calendar_columns(dates)


def derive_calendar_columns(dates: DataFrame) -> DataFrame:
    """Return the ten calendar columns for each ``full_date``. ``day_of_week`` is 0 for Monday."""
    return dates.select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week"),
        F.weekday("full_date").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        is_weekend("full_date").alias("is_weekend"),
    )


def keyed_dimension(rows: DataFrame, dimension: Dimension, after: int = 0) -> DataFrame:
    """Assign consecutive surrogate keys above ``after``, in code point order of business key."""
    return number_rows(rows, [dimension.key], dimension.surrogate_key, after)


def max_surrogate_key(table: DataFrame, surrogate_key: str) -> int:
    """Return the highest assigned surrogate key, or 0 if the table is empty."""
    return table.agg(coalesce_zero(F.max(surrogate_key))).first()[0]


def resolve_surrogate_key(
    purchases: DataFrame,
    dimension: Dimension,
    dim_df: DataFrame,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Add a dimension's surrogate key to purchases; null or unmatched business keys yield null."""
    key_lookup = dim_df.select(dimension.key, dimension.surrogate_key)
    return lookup_join(purchases, key_lookup, dimension.key, profile=profile)


def profile_join_keys(purchases: DataFrame) -> KeyProfile:
    """Build a shared key profile for joining purchases to all three dimensions."""
    return KeyProfile(purchases, *(dimension.key for dimension in DIMENSIONS))


def build_fact_rows(
    purchases: DataFrame,
    tables: Mapping[str, DataFrame],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Build fact rows by replacing purchases' business keys and timestamps with surrogate keys."""
    profile = profile or profile_join_keys(purchases)
    resolved = purchases.withColumn("date_sk", date_key())
    for dimension in DIMENSIONS:
        resolved = resolve_surrogate_key(
            resolved, dimension, tables[dimension.name], profile
        )
    return resolved.select(*(name for name in FACT.columns if name in resolved.columns))


def find_orphan_purchases(
    purchases: DataFrame, customers: DataFrame, profile: KeyProfile | None = None
) -> DataFrame:
    """Return purchases whose non-null ``customer_id`` is missing from the customer dimension."""
    non_null = purchases.filter(F.col("customer_id").isNotNull())
    orphans = lookup_join(
        non_null,
        customers.select("customer_id"),
        "customer_id",
        "anti",
        profile=profile,
    )
    return orphans.select(*PURCHASES.columns)


def star_constraints(tables: Mapping[str, DataFrame]) -> dict[str, Constraints]:
    """Return the star schema's unique, not-null and foreign key constraints by table name."""
    parents = [(DIM_DATE.name, "date_sk", DIM_DATE.key)] + [
        (dimension.name, dimension.surrogate_key, dimension.key)
        for dimension in DIMENSIONS
    ]
    foreign_keys = {primary_key: name for name, primary_key, _ in parents}
    fact = Constraints(
        tables[FACT.name], ["transaction_sk", FACT.key], FACT.required, foreign_keys
    )
    return {FACT.name: fact} | {
        name: Constraints(tables[name], keys) for name, *keys in parents
    }


def reconciliation_aggs() -> list[Column]:
    """Return the aggregates used to reconcile a load: purchase count, exposed count and revenue."""
    return [
        F.count("*").alias("txn_count"),
        F.count_if("ad_exposed").alias("exposed_count"),
        revenue_sum().alias("total_revenue"),
    ]


def arm_summary(purchases: DataFrame) -> DataFrame:
    """Summarize the exposed and organic arms: count, mean order value to the cent and revenue."""
    avg_order_value = F.try_divide(F.sum("total_amount"), F.count("total_amount"))
    return purchases.groupBy("ad_exposed").agg(
        F.count("*").alias("txn_count"),
        avg_order_value.cast(AMOUNT).alias("avg_order_value"),
        F.sum("total_amount").cast(REVENUE_TYPE).alias("total_revenue"),
    )
