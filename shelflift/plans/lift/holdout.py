"""Causal campaign lift, measured against a randomised holdout group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions import moments
from shelflift.functions.dates import MICROS_PER_DAY, wall_clock_micros
from shelflift.functions.money import lift_pct, coalesce_zero, ratio
from shelflift.operators.joins import lookup_join, semi_join_summary
from shelflift.operators.significance import ALPHA, is_significant, reported, welch_test
from shelflift.schemas import IMPRESSIONS
from shelflift.sources.sales import Sales, Source, open_inputs
from shelflift.sources.scratch import checkpoint, staged
from shelflift.sources.store import Store

HOLDOUT_LIFT = "holdout_lift"


def holdout_lift_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    days: int = 30,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare each campaign's treated customers with its holdout group.

    Counts all purchases within ``days`` of a customer's first impression record for the campaign,
    regardless of exposure flag. Customers who were both treated and held out are excluded from both
    arms. Assignment is random, so this lift is causal. Writes the CSV report ``holdout_lift``.
    """
    sales = open_inputs(spark, source)
    treated = F.col("treated")
    converted = F.col("bought")
    with staged(_campaign_assignments(sales)) as assignments:
        arm_stats = (
            _with_outcomes(sales, assignments, days)
            .groupBy("campaign_id")
            .agg(
                *moments.arm_moments("revenue", "treated"),
                F.count_if(treated.isNull()).alias("mixed_count"),
                F.avg(F.when(treated, converted)).alias("treated_rate"),
                F.avg(F.when(~treated, converted)).alias("control_rate"),
            )
        )
        budgets = sales.campaigns.select("campaign_id", "budget_usd")
        test_results = welch_test(checkpoint(arm_stats.join(budgets, "campaign_id")))

    incremental_revenue = (F.col("exposed_aov") - F.col("organic_aov")) * F.col(
        "exposed_count"
    )
    report = test_results.select(
        "campaign_id",
        F.col("exposed_count").alias("treated_count"),
        F.col("organic_count").alias("control_count"),
        "mixed_count",
        "treated_rate",
        "control_rate",
        lift_pct("treated_rate", "control_rate").alias("rate_lift_pct"),
        F.col("exposed_aov").alias("treated_revenue"),
        F.col("organic_aov").alias("control_revenue"),
        incremental_revenue.alias("incremental_revenue"),
        ratio(incremental_revenue, "budget_usd").alias("incremental_roas"),
        reported(),
        is_significant(alpha=alpha),
    )
    with Store(spark, output_dir).change() as txn:
        txn.report(HOLDOUT_LIFT, report, "campaign_id")
    return report


def _campaign_assignments(sales: Sales) -> DataFrame:
    """Return each known customer's ``start`` time and ``treated`` flag per campaign.

    ``treated`` is null if the customer appears in both arms. Duplicate impressions affect neither
    column, so no deduplication is needed.
    """
    shown = ~F.col("held_out")
    assignments = (
        sales.table(IMPRESSIONS)
        .dropna(subset=["customer_id", "campaign_id", "impression_time"])
        .groupBy("customer_id", "campaign_id")
        .agg(
            F.min(wall_clock_micros("impression_time")).alias("start"),
            F.when(F.bool_and(shown) == F.bool_or(shown), F.bool_or(shown)).alias(
                "treated"
            ),
        )
    )
    return semi_join_summary(assignments, sales.customers, "customer_id")


def _with_outcomes(sales: Sales, assignments: DataFrame, days: int) -> DataFrame:
    """Add ``bought`` (0 or 1) and ``revenue``. A purchase matches at most one row per campaign."""
    purchases = sales.purchases(
        "customer_id", wall_clock_micros().alias("at"), "total_amount"
    )
    start_times = assignments.drop("treated")
    outcomes = (
        lookup_join(
            purchases, start_times, "customer_id", "inner", profile=sales.key_profile
        )
        .filter((F.col("at") - F.col("start")).between(0, days * MICROS_PER_DAY))
        .groupBy("customer_id", "campaign_id")
        .agg(F.lit(1).alias("bought"), F.sum("total_amount").alias("revenue"))
    )
    return assignments.join(
        outcomes, ["customer_id", "campaign_id"], "left"
    ).withColumns(
        {
            "bought": coalesce_zero("bought"),
            "revenue": coalesce_zero("revenue").cast("decimal(16,2)"),
        }
    )
