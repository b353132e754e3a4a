"""Exact audience overlap between campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflift.functions import kernels
from shelflift.functions.money import ratio


def audience_overlap(campaigns_by_buyer: DataFrame) -> DataFrame:
    """Compute audience sizes, intersection and Jaccard index for campaign pairs sharing a buyer.

    The input has one row per buyer, with a ``campaigns`` array. Buyers are not exploded into
    campaign pairs: each task intersects bitmaps over its buyers and emits only the counts.
    """
    partial_counts = campaigns_by_buyer.select("campaigns").mapInArrow(
        kernels.shared_members, "first string, second string, shared bigint"
    )
    counts = partial_counts.groupBy("first", "second").agg(
        F.sum("shared").alias("shared_buyers")
    )
    intersection_size = F.col("shared_buyers")
    audience_size = F.max(F.when(F.col("first") == F.col("second"), intersection_size))
    pairs = counts.select(
        F.col("first").alias("campaign_a"),
        F.col("second").alias("campaign_b"),
        audience_size.over(Window.partitionBy("first")).alias("buyers_a"),
        audience_size.over(Window.partitionBy("second")).alias("buyers_b"),
        intersection_size,
    ).filter(F.col("campaign_a") != F.col("campaign_b"))
    union_size = F.col("buyers_a") + F.col("buyers_b") - intersection_size
    return pairs.withColumn("jaccard", ratio(intersection_size, union_size))
