"""Update campaign attribution incrementally as purchases arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import to_calendar_date
from shelflift.functions.money import revenue_sum
from shelflift.operators import credit_ledger
from shelflift.operators.attribution import LINEAR
from shelflift.schemas import CAMPAIGNS, CUSTOMERS, PURCHASES
from shelflift.sources.store import Transaction
from shelflift.streaming.runner import (
    AVAILABLE_NOW,
    StreamRunner,
    TriggerConfig,
    deduplicate_stream,
)

CAMPAIGN_DAILY_REVENUE = "campaign_daily_revenue"
LINEAR_CREDITS = "linear_credits"


def stream_campaign_daily_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain last-touch purchase counts, exact buyer counts and revenue per campaign and day.

    Structured Streaming does not support distinct aggregations, so each row is exploded into a
    purchase event and a buyer event, which are deduplicated and then counted.
    """
    runner = StreamRunner(spark, PURCHASES, input_dir, output_dir, pace)
    campaigns_df = runner.sales.campaigns.select("campaign_id", "channel")
    touchpoints_df = (
        runner.rows()
        .filter("ad_exposed")
        .dropna(subset=["campaign_id", "transaction_date"])
    )
    group_keys = ["campaign_id", "purchase_date"]
    ids_by_event_type = F.create_map(
        F.lit("purchase"), "transaction_id", F.lit("buyer"), "customer_id"
    )
    events_df = touchpoints_df.select(
        "campaign_id",
        to_calendar_date().alias("purchase_date"),
        F.explode(ids_by_event_type).alias("kind", "subject"),
        "total_amount",
    )
    is_purchase = F.col("kind") == "purchase"
    totals_df = (
        deduplicate_stream(
            events_df.filter(F.col("subject").isNotNull()),
            [*group_keys, "kind", "subject"],
        )
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_purchase).alias("txn_count"),
            F.count_if(~is_purchase).alias("buyers"),
            revenue_sum(F.when(is_purchase, F.col("total_amount"))).alias("revenue"),
        )
    )

    def refresh_report(txn: Transaction, batch_df: DataFrame) -> None:
        matched_df = batch_df.join(campaigns_df, "campaign_id")
        report_df = matched_df.select(
            *group_keys, "channel", "txn_count", "buyers", "revenue"
        )
        txn.replace(CAMPAIGN_DAILY_REVENUE, report_df)

    return runner.maintain(
        CAMPAIGN_DAILY_REVENUE, totals_df, refresh_report, "complete"
    )


def stream_linear_mta(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain linear multi-touch attribution, revising earlier credit as new touchpoints arrive.

    Each batch updates the credit ledger, which recomputes only the customers in that batch.
    """
    runner = StreamRunner(spark, PURCHASES, input_dir, output_dir, pace)
    exposed_df = runner.distinct(
        "customer_id", "campaign_id", "total_amount", where=F.col("ad_exposed")
    )

    def update_credits(txn: Transaction, batch_df: DataFrame) -> None:
        sales = runner.sales.with_purchases(batch_df)
        touchpoints_df = sales.only_known(
            sales.only_known(batch_df, CAMPAIGNS), CUSTOMERS
        )
        credits_df = credit_ledger.update_credit_ledger(
            txn, LINEAR_CREDITS, touchpoints_df
        )
        txn.replace(
            LINEAR_CREDITS,
            credits_df.select(
                "campaign_id",
                "buyers",
                F.col(f"{LINEAR}_transactions")
                .cast("double")
                .alias("attributed_transactions"),
                F.col(f"{LINEAR}_revenue").cast("double").alias("attributed_revenue"),
            ),
        )

    return runner.maintain(LINEAR_CREDITS, exposed_df, update_credits)
