"""Path-based attribution over each customer's purchase history.

These jobs use dated purchases by known customers. A touch is a purchase exposed to a known
campaign. The jobs read raw inputs because they need timestamps, which the warehouse does not store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import MICROS_PER_MINUTE, wall_clock_micros
from shelflift.functions.money import to_cents, from_cents, coalesce_zero, ratio
from shelflift.operators import journeys
from shelflift.operators.joins import collapse_hot_key_duplicates
from shelflift.operators.markov import removal_effects
from shelflift.schemas import CAMPAIGNS, CUSTOMERS, PURCHASES
from shelflift.sources.sales import Sales, Source, open_inputs

LOOKBACK_DAYS = 30


def lookback_last_touch(
    spark: SparkSession, source: Source, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribute exposed and organic purchases to the customer's last touch within ``days``."""
    sales = open_inputs(spark, source)
    dated = sales.table(PURCHASES).filter(F.col("transaction_date").isNotNull())
    raw_purchases = dated.select(
        "transaction_id",
        "customer_id",
        wall_clock_micros().alias("at"),
        F.when(F.col("ad_exposed"), F.col("campaign_id")).alias("campaign_id"),
        "total_amount",
    )
    # Deduplicate during the time sort, so no task holds both customers and a table of purchases.
    purchases = collapse_hot_key_duplicates(raw_purchases, "transaction_id")
    events = sales.forget_unknown(sales.only_known(purchases, CUSTOMERS), CAMPAIGNS)
    return journeys.with_last_touch(events, days, "copies").select(
        "transaction_id",
        "total_amount",
        F.col("touch.transaction_id").alias("touch_id"),
        "touch.campaign_id",
        F.expr(f"(at - touch.at) div {MICROS_PER_MINUTE}").alias("minutes_since"),
    )


def lookback_linear_attribution(
    spark: SparkSession, source: Source, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Split each purchase equally among the campaigns its customer saw in the lookback window.

    Unlike the linear model in the attribution report, this model conserves revenue.
    """
    sales = open_inputs(spark, source)
    # Each amount is summed once per campaign seen; integer cents are far cheaper than decimals.
    events = sales.purchases(
        "customer_id", wall_clock_micros().alias("at"), to_cents().alias("cents")
    )
    touches = _valid_touches(sales, _dated_purchases(sales).filter("ad_exposed"))
    attributed = journeys.with_campaigns_seen(
        events, touches, days, profile=sales.key_profile
    )
    shares = attributed.withColumn("ways", F.size("seen")).select(
        F.explode("seen").alias("campaign_id"), "ways", "cents"
    )
    subtotals = shares.groupBy("campaign_id", "ways").agg(
        F.count("*").cast("decimal(20,0)").alias("purchases"),
        from_cents(coalesce_zero(F.sum("cents"))).alias("revenue"),
    )
    totals = subtotals.groupBy("campaign_id").agg(
        F.sum("purchases").cast("bigint").alias("assisted_purchases"),
        F.sum(F.try_divide("purchases", "ways"))
        .cast("double")
        .alias("attributed_transactions"),
        F.sum(F.try_divide("revenue", "ways"))
        .cast("double")
        .alias("attributed_revenue"),
    )
    return totals.join(sales.campaigns, "campaign_id").select(
        *totals.columns, ratio("attributed_revenue", "budget_usd").alias("roas")
    )


def markov_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute conversions to campaigns by their Markov chain removal effect.

    Each customer's touches form a path, which converts if an organic purchase follows the last one.
    """
    sales = open_inputs(spark, source)
    exposed = sales.purchases(
        "customer_id",
        wall_clock_micros().alias("at"),
        "campaign_id",
        where=F.col("ad_exposed") & F.col("transaction_date").isNotNull(),
    )
    return removal_effects(
        journeys.campaign_transitions(
            _valid_touches(sales, exposed), _dated_purchases(sales)
        )
    )


def _dated_purchases(sales: Sales) -> DataFrame:
    """Return dated purchases, including duplicates, for steps that need only min and max times."""
    dated = sales.table(PURCHASES).filter(F.col("transaction_date").isNotNull())
    return dated.withColumn("at", wall_clock_micros())


def _valid_touches(sales: Sales, exposed: DataFrame) -> DataFrame:
    return sales.only_known(sales.only_known(exposed, CAMPAIGNS), CUSTOMERS)
