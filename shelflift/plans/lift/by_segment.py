"""Lift and significance tests by customer segment and product category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.labels import fill_null_label
from shelflift.functions.moments import arm_moments, merge_moments
from shelflift.operators.significance import (
    ALPHA,
    chi_square_tests,
    is_significant,
    reported,
    welch_test,
)
from shelflift.schemas import CUSTOMERS, PRODUCTS
from shelflift.sources.sales import Sales, Source, open_sales

ATTRIBUTES = ["gender", "loyalty_tier", "region", "category"]


def segment_chi_square(
    spark: SparkSession, source: Source, alpha: float = ALPHA
) -> DataFrame:
    """Test whether ad channel is independent of each customer and product attribute.

    If it is not, an unadjusted order value comparison is confounded by audience differences.
    """
    sales = open_sales(spark, source)
    purchases = sales.with_ad_channel(
        sales.purchases("customer_id", "product_id", "campaign_id")
    )
    group_counts = (
        _with_attributes(sales, purchases).groupBy("channel", *ATTRIBUTES).count()
    )
    contingency_counts = (
        group_counts.unpivot(["channel", "count"], ATTRIBUTES, "table", "column")
        .filter(F.col("column").isNotNull())
        .groupBy("table", F.col("channel").alias("row"), "column")
        .agg(F.sum("count").alias("observed"))
    )
    return chi_square_tests(contingency_counts, ATTRIBUTES).select(
        F.col("table").alias("attribute"),
        F.col("total").alias("txn_count"),
        "dof",
        "chi2",
        reported(),
        is_significant(alpha=alpha),
    )


def segment_aov_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order value lift and Welch's t-test for each segment, category and sales channel."""
    sales = open_sales(spark, source)
    purchases = sales.purchases(
        "customer_id",
        "product_id",
        "channel",
        "ad_exposed",
        "total_amount",
        where=F.col("total_amount").isNotNull(),
    )
    attributes = [*ATTRIBUTES, "channel"]
    group_moments = (
        _with_attributes(sales, purchases).groupBy(*attributes).agg(*arm_moments())
    )
    segments = (
        group_moments.unpivot(
            ["exposed", "organic"], attributes, "attribute", "segment"
        )
        .groupBy("attribute", fill_null_label("segment").alias("segment"))
        .agg(
            merge_moments(F.col("exposed")).alias("exposed"),
            merge_moments(F.col("organic")).alias("organic"),
        )
    )
    return welch_test(segments).select(
        "attribute",
        "segment",
        "exposed_count",
        "organic_count",
        "exposed_aov",
        "organic_aov",
        "lift_pct",
        "t_statistic",
        reported(),
    )


def _with_attributes(sales: Sales, purchases: DataFrame) -> DataFrame:
    with_customers = sales.attach(
        purchases, CUSTOMERS, "gender", "loyalty_tier", "region"
    )
    return sales.attach(with_customers, PRODUCTS, "category")
