"""Data quality audits for rows that would load successfully but distort the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import to_calendar_date
from shelflift.functions.money import coalesce_zero, ratio
from shelflift.operators.pricing import with_list_prices
from shelflift.schemas import CAMPAIGNS, PRODUCTS, PURCHASE_FEED, PURCHASES
from shelflift.sources.sales import Sales, Source, open_inputs


def exposure_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise raw purchases in one row: exposure counts and average order value per arm."""
    raw = open_inputs(spark, source).table(PURCHASES)
    purchases = raw.groupBy("transaction_id", "ad_exposed", "total_amount").count()
    exposed = F.col("ad_exposed")
    amount = F.col("total_amount")
    amounts = {
        "overall_aov": amount,
        "exposed_aov": F.when(exposed, amount),
        "organic_aov": F.when(~exposed, amount),
    }
    return purchases.agg(
        coalesce_zero(F.sum("count")).alias("raw_rows"),
        F.count("*").alias("txn_count"),
        F.count_if(exposed).alias("exposed_count"),
        ratio(F.count_if(exposed) * 100, F.count("*")).alias("exposed_pct"),
        *(
            ratio(F.sum(values), F.count(values)).alias(name)
            for name, values in amounts.items()
        ),
    )


def exposure_consistency_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find purchases whose exposure flag, campaign and date are inconsistent.

    Significance tests assign arms by the flag while the channel report uses the campaign, so these
    rows are classified differently across reports. Each is returned with its first ``issue``.
    """
    sales = open_inputs(spark, source)
    exposed = F.col("ad_exposed")
    has_campaign = F.col("campaign_id").isNotNull()
    attributed = sales.table(PURCHASES).filter(exposed | has_campaign)
    with_campaigns = sales.attach(
        attributed, CAMPAIGNS, "start_date", "end_date", F.lit(True).alias("known")
    )
    issue = (
        F.when(~has_campaign, "flag_without_campaign")
        .when(~exposed, "campaign_without_flag")
        .when(F.col("known").isNull(), "unknown_campaign")
        .when(to_calendar_date() < F.col("start_date"), "before_flight")
        .when(to_calendar_date() > F.col("end_date"), "after_flight")
    )
    checked = with_campaigns.select(
        "transaction_id",
        issue.alias("issue"),
        "campaign_id",
        "ad_exposed",
        "total_amount",
    )
    return checked.filter(F.col("issue").isNotNull()).distinct()


def late_arrival_report(
    spark: SparkSession, source: Source, grace_days: int = 1
) -> DataFrame:
    """Report arrival lag and the number of past days to restate for each received date."""
    feed = open_inputs(spark, source).table(PURCHASE_FEED)
    received = to_calendar_date("received_at")
    lag_counts = feed.groupBy(
        received.alias("received_date"),
        F.datediff(received, to_calendar_date()).alias("lag"),
    ).count()
    lag, count = F.col("lag"), F.col("count")
    conditions = {"undated": lag.isNull(), "early": lag < 0, "late": lag > grace_days}
    return lag_counts.groupBy("received_date").agg(
        F.sum(count).alias("deliveries"),
        *(
            coalesce_zero(F.sum(F.when(cond, count))).alias(name)
            for name, cond in conditions.items()
        ),
        F.count_if(conditions["late"]).alias("restated_days"),
        F.percentile(lag, 0.5, count).alias("median_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )


def priced_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Compute expected amounts at current list prices for purchases with complete pricing data."""
    priced = _get_priced_purchases(open_inputs(spark, source))
    input_cols = [
        "transaction_id",
        "product_id",
        "base_price",
        "discount_pct",
        "quantity",
    ]
    return priced.select(
        *input_cols, "expected_unit_price", "expected_total"
    ).distinct()


def price_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find purchases whose charges do not match list price, discount and quantity to the cent."""
    charged = F.col("total_amount")
    expected = F.col("expected_total")
    price_matches = F.col("unit_price").eqNullSafe(F.col("expected_unit_price"))
    mismatches = _get_priced_purchases(open_inputs(spark, source)).filter(
        ~(price_matches & charged.eqNullSafe(expected))
    )
    return mismatches.select(
        "transaction_id",
        "product_id",
        "unit_price",
        "expected_unit_price",
        charged,
        expected,
        (charged - expected).cast("decimal(24,2)").alias("overcharge"),
    ).distinct()


def _get_priced_purchases(sales: Sales) -> DataFrame:
    purchases = sales.table(PURCHASES).dropna(subset=["discount_pct", "quantity"])
    with_base_price = sales.attach(purchases, PRODUCTS, "base_price", how="inner")
    return with_list_prices(with_base_price.filter(F.col("base_price").isNotNull()))
