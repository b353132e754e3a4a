"""Lift by week and by campaign flight. Flights are joined to daily aggregates, not purchases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflift.functions.dates import REPORTING_PERIOD, Period, to_calendar_date
from shelflift.functions.moments import (
    arm_moments,
    mean,
    merge_moments,
    merge_moments_by_arm,
    sample,
)
from shelflift.functions.money import lift_pct, ratio, revenue_sum
from shelflift.operators.flights import join_days_to_flights
from shelflift.operators.significance import (
    ALPHA,
    compare_means,
    is_significant,
    reported,
    welch_test,
    with_q_values,
)
from shelflift.schemas import PRODUCTS
from shelflift.sources.sales import Source, open_sales
from shelflift.sources.scratch import checkpoint

_ARM_METRIC_COLUMNS = ("exposed_count", "organic_count", "exposed_aov", "organic_aov")


def weekly_lift_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly and cumulative order value lift. Weeks start on Monday."""
    week_start = F.date_sub(to_calendar_date(), F.weekday("transaction_date"))
    is_valid = F.col("transaction_date").isNotNull() & F.col("total_amount").isNotNull()
    purchases = open_sales(spark, source).purchases(
        week_start.alias("week_start"), "ad_exposed", "total_amount", where=is_valid
    )
    weekly = compare_means(purchases.groupBy("week_start").agg(*arm_moments()))
    # An unpartitioned window is safe here because there is only one row per week.
    window = Window.orderBy("week_start")
    running = weekly.withColumns(
        {arm: merge_moments(F.col(arm), window) for arm in ("exposed", "organic")}
    )
    cumulative_lift = lift_pct(mean(F.col("exposed")), mean(F.col("organic")))
    return running.select(
        "week_start",
        *_ARM_METRIC_COLUMNS,
        "lift_pct",
        cumulative_lift.alias("cumulative_lift_pct"),
    )


def campaign_welch_tests(
    spark: SparkSession, source: Source, alpha: float = ALPHA
) -> DataFrame:
    """Test each campaign's order value against organic purchases made during its flight.

    To correct for multiple comparisons, significance is based on the Benjamini-Hochberg
    ``q_value``, which controls the false discovery rate.
    """
    sales = open_sales(spark, source)
    exposed = F.col("ad_exposed")
    purchases = sales.purchases(
        to_calendar_date().alias("day"),
        exposed,
        F.when(exposed, F.col("campaign_id")).alias("campaign_id"),
        "total_amount",
    )
    daily = checkpoint(
        purchases.groupBy("day", "ad_exposed", "campaign_id").agg(
            sample(F.col("total_amount")).alias("amounts")
        )
    )
    flights = sales.campaigns.select("campaign_id", "start_date", "end_date")
    organic_daily = join_days_to_flights(
        daily.filter(~exposed).drop("campaign_id"), flights
    )
    in_flight = F.col("day").between(F.col("start_date"), F.col("end_date"))
    exposed_daily = daily.join(flights, "campaign_id").filter(in_flight)
    arm_stats = (
        exposed_daily.unionByName(organic_daily)
        .groupBy("campaign_id")
        .agg(*merge_moments_by_arm(F.col("amounts")))
    )
    test_results = welch_test(arm_stats).filter(F.col("t_statistic").isNotNull())
    return with_q_values(test_results).select(
        "campaign_id",
        *_ARM_METRIC_COLUMNS,
        "t_statistic",
        "dof",
        reported("p_value"),
        reported("q_value"),
        is_significant("q_value", alpha),
    )


def campaign_sales_lift(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate each campaign's incremental sales using difference-in-differences.

    Assumes parallel trends: without the campaign, its target category would have grown like all
    other categories from the pre-flight period to the flight. Exposure flags are not used.
    """
    sales = open_sales(spark, source, period)
    purchases = sales.purchases(
        to_calendar_date().alias("day"),
        "product_id",
        "total_amount",
        where=period.contains(),
    )
    daily = (
        sales.attach(purchases, PRODUCTS, "category", how="inner")
        .filter(F.col("category").isNotNull())
        .groupBy("day", "category")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    pre_period_start = F.date_sub(
        "start_date", F.datediff("end_date", "start_date") + 1
    )
    eligible_campaigns = sales.campaigns.withColumn(
        "before_start", pre_period_start
    ).filter(
        F.col("target_category").isNotNull()
        & (F.col("before_start") >= period.first_day)
        & F.col("end_date").between(F.col("start_date"), period.last_day)
    )

    is_target = F.col("category") == F.col("target_category")
    in_flight = F.col("day") >= F.col("start_date")
    conditions = {
        "target_before": is_target & ~in_flight,
        "target_during": is_target & in_flight,
        "control_before": ~is_target & ~in_flight,
        "control_during": ~is_target & in_flight,
    }
    aggs = (
        revenue_sum(F.when(cond, F.col("revenue"))).alias(name)
        for name, cond in conditions.items()
    )
    grouped = join_days_to_flights(
        daily, eligible_campaigns, first="before_start"
    ).groupBy("campaign_id")
    totals = eligible_campaigns.select("campaign_id").join(
        grouped.agg(*aggs), "campaign_id", "left"
    )

    expected = ratio(F.col("target_before") * F.col("control_during"), "control_before")
    return totals.fillna(0).withColumns(
        {
            "expected_revenue": expected,
            "incremental_revenue": F.col("target_during").cast("double") - expected,
            "lift_pct": lift_pct("target_during", expected),
        }
    )
