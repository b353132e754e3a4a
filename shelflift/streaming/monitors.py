"""Streaming reports that monitor drops in ad lift and exposure tagging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import to_calendar_date
from shelflift.functions.labels import ORGANIC, fill_null_label
from shelflift.functions.money import ratio
from shelflift.operators import channels
from shelflift.operators.significance import reported, welch_test
from shelflift.schemas import PURCHASES
from shelflift.sources.store import Transaction
from shelflift.streaming.runner import AVAILABLE_NOW, StreamRunner, TriggerConfig

LIFT_MONITOR = "lift_monitor"
EXPOSURE_SHARE = "exposure_share"


def stream_lift_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run Welch's t-test on each ad channel's order value against organic after every batch.

    The report is derived entirely from three exact running totals per campaign.
    """
    runner = StreamRunner(spark, PURCHASES, input_dir, output_dir, pace)
    campaigns_df = runner.sales.campaigns
    has_amount = F.col("total_amount").isNotNull()
    purchases_df = runner.distinct("campaign_id", "total_amount", where=has_amount)
    totals_df = purchases_df.groupBy("campaign_id").agg(*channels.campaign_totals())

    def refresh_report(txn: Transaction, batch_df: DataFrame) -> None:
        t_test_df = welch_test(
            channels.with_baseline(channels.channel_totals(batch_df, campaigns_df))
        )
        report_df = t_test_df.filter(F.col("channel") != ORGANIC).select(
            "channel",
            "txn_count",
            F.col("exposed_aov").alias("avg_aov"),
            "organic_count",
            "organic_aov",
            "lift_pct",
            "t_statistic",
            reported(),
        )
        txn.replace(LIFT_MONITOR, report_df)

    return runner.maintain(LIFT_MONITOR, totals_df, refresh_report, "complete")


def stream_exposure_share(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    days: int = 7,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each sales channel's share of ad-exposed purchases over a window that slides daily.

    The stream aggregates daily counts, which are then summed into windows. Applying a sliding
    ``window`` directly would replicate each purchase once per day of the window length.
    """
    runner = StreamRunner(spark, PURCHASES, input_dir, output_dir, pace)
    purchases_df = runner.distinct(
        to_calendar_date().alias("day"),
        fill_null_label("channel").alias("channel"),
        "ad_exposed",
        where=F.col("transaction_date").isNotNull(),
    )
    daily_counts_df = purchases_df.groupBy("day", "channel").agg(
        F.count("*").alias("txn_count"), F.count_if("ad_exposed").alias("exposed_count")
    )

    def refresh_report(txn: Transaction, batch_df: DataFrame) -> None:
        window_counts_df = (
            batch_df.withColumn(
                "back", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
            )
            .groupBy(F.date_sub("day", "back").alias("period_start"), "channel")
            .agg(*(F.sum(name).alias(name) for name in ("txn_count", "exposed_count")))
        )
        share = ratio("exposed_count", "txn_count")
        txn.replace(EXPOSURE_SHARE, window_counts_df.withColumn("exposed_share", share))

    return runner.maintain(EXPOSURE_SHARE, daily_counts_df, refresh_report, "complete")
