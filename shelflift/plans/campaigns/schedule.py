"""Match purchases to the campaigns active on the purchase date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import REPORTING_PERIOD, Period, to_calendar_date
from shelflift.functions.money import coalesce_zero, ratio
from shelflift.operators import flights
from shelflift.schemas import PRODUCTS, PURCHASES
from shelflift.sources.sales import Source, open_sales
from shelflift.sources.scratch import checkpoint


def campaign_flights(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Cap each flight at the end of ``period`` and count the purchases made during the flight."""
    sales = open_sales(spark, source)
    capped = flights.capped_flights(sales.campaigns, period.last_day)
    exposed_campaign = F.when(F.col("ad_exposed"), F.col("campaign_id"))
    purchases = sales.purchases(
        to_calendar_date().alias("day"), exposed_campaign.alias("campaign_id")
    )
    counts = checkpoint(
        purchases.groupBy("day", "campaign_id").agg(F.count("*").alias("own"))
    )
    daily_totals = counts.groupBy("day").agg(F.sum("own").alias("all"))
    totals = (
        flights.join_days_to_flights(daily_totals, capped, last="flight_end")
        .join(counts, ["day", "campaign_id"], "left")
        .groupBy("campaign_id")
        .agg(F.sum("all").alias("all"), coalesce_zero(F.sum("own")).alias("own"))
    )
    return capped.join(totals, "campaign_id", "left").select(
        "campaign_id",
        "start_date",
        "booked_days",
        "flight_end",
        "flight_days",
        coalesce_zero("all").alias("purchases_in_flight"),
        coalesce_zero("own").alias("exposed_in_flight"),
        ratio("own", "all").alias("exposed_share"),
    )


def active_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Join each purchase to every campaign active on the purchase date.

    ``is_tagged`` flags the campaign recorded on the purchase.
    """
    sales = open_sales(spark, source)
    days = sales.table(PURCHASES).select(to_calendar_date().alias("day"))
    schedule = flights.join_days_to_flights(days.distinct(), sales.campaigns).select(
        "day", "campaign_id", (F.datediff("day", "start_date") + 1).alias("flight_day")
    )
    purchases = sales.purchases(
        to_calendar_date().alias("day"), F.col("campaign_id").alias("named")
    )
    return flights.join_active_campaigns(purchases, schedule, days).select(
        "transaction_id",
        "campaign_id",
        "flight_day",
        F.col("named").eqNullSafe(F.col("campaign_id")).alias("is_tagged"),
    )


def tag_exposure(
    spark: SparkSession, source: Source, eligible: Column | None = None
) -> DataFrame:
    """Tag each purchase with the first active campaign that targets its product's category.

    Exposure is derived from the schedule alone and can replace or validate the recorded tags.
    ``eligible`` overrides the targeting rule with any predicate on the campaign's columns and the
    purchase's ``transaction_id``, ``customer_id``, ``product_id``, ``day`` and ``category``.
    """
    sales = open_sales(spark, source)
    days = sales.table(PURCHASES).select(to_calendar_date().alias("day"))
    schedule = flights.join_days_to_flights(days.distinct(), sales.campaigns)

    def read_with_category(*columns: str) -> DataFrame:
        purchases = sales.purchases(
            to_calendar_date().alias("day"), "product_id", *columns
        )
        return sales.attach(purchases, PRODUCTS, "category")

    if eligible is None:
        targeting = schedule.withColumnRenamed("target_category", "category")
        return flights.tag_first_active_campaign(
            read_with_category(), targeting, days, ["category"]
        )
    candidates = flights.join_active_campaigns(
        read_with_category("customer_id"), schedule, days
    )
    return flights.tag_first_eligible_campaign(
        sales.purchases("ad_exposed"), candidates, eligible
    )
