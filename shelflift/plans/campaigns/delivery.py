"""Ad delivery and spend metrics per campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import to_calendar_date
from shelflift.functions.money import coalesce_zero, ratio
from shelflift.operators.joins import KeyProfile, lookup_join
from shelflift.schemas import IMPRESSIONS
from shelflift.sources.sales import Source, open_inputs
from shelflift.sources.scratch import checkpoint
from shelflift.sources.store import Store

CAMPAIGN_DELIVERY = "campaign_delivery"


def campaign_delivery_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Report each campaign's impressions, reach, frequency and spend against budget.

    Spend includes anonymous and out-of-flight impressions but excludes holdout impressions.
    Writes the CSV report ``campaign_delivery``.
    """
    sales = open_inputs(spark, source)
    served = sales.table(IMPRESSIONS).filter(~F.col("held_out"))
    day = to_calendar_date("impression_time").alias("day")
    impressions = served.select(
        "impression_id", "customer_id", "campaign_id", day
    ).distinct()
    flights = sales.campaigns.select("campaign_id", "start_date", "end_date")
    is_off_flight = (F.col("day") < F.col("start_date")) | (
        F.col("day") > F.col("end_date")
    )
    frequency = F.when(F.col("customer_id").isNotNull(), F.col("impressions"))
    profile = KeyProfile(served, "campaign_id")
    totals = (
        lookup_join(
            impressions,
            flights,
            "campaign_id",
            "inner",
            profile=profile,
            spread_by="impression_id",
        )
        .groupBy("campaign_id", "customer_id")
        .agg(
            F.count("*").alias("impressions"),
            F.count_if(is_off_flight).alias("off_flight"),
        )
        .groupBy("campaign_id")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("off_flight").alias("off_flight"),
            F.count(frequency).alias("reach"),
            F.avg(frequency).alias("avg_frequency"),
            F.max(frequency).alias("max_frequency"),
        )
    )
    spend = ratio(coalesce_zero("impressions") * F.col("cpm"), F.lit(1000))
    report = checkpoint(
        sales.campaigns.join(totals, "campaign_id", "left").select(
            "campaign_id",
            *(
                coalesce_zero(name).alias(name)
                for name in ("impressions", "off_flight", "reach")
            ),
            "avg_frequency",
            "max_frequency",
            spend.alias("spend"),
            ratio(spend * 100, "budget_usd").alias("budget_used_pct"),
        )
    )
    with Store(spark, output_dir).change() as txn:
        txn.report(CAMPAIGN_DELIVERY, report, "campaign_id")
    return report
