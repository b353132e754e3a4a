"""Lift estimates adjusted for exposure selection bias and repeat purchases by a customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import REPORTING_PERIOD, Period, to_calendar_date
from shelflift.functions.labels import ORGANIC
from shelflift.functions.moments import merge_moments_by_arm, sample
from shelflift.functions.money import to_cents, lift_pct, coalesce_zero, ratio
from shelflift.operators import features
from shelflift.operators.bootstrap import ORIGINAL_SAMPLE_ID, bootstrap_sums
from shelflift.operators.classifiers import LogisticModel
from shelflift.operators.joins import lookup_join, semi_join_summary
from shelflift.operators.raking import raked_means
from shelflift.operators.significance import compare_means
from shelflift.operators.splitting import SEED
from shelflift.schemas import CUSTOMERS, PRODUCTS
from shelflift.sources.sales import Source, open_sales
from shelflift.sources.scratch import materialize

# Pre-purchase covariates only. Basket features are excluded because the ad may have affected them.
PROPENSITY_TRAITS = (
    "age",
    "email_opt_in_int",
    "day_of_week",
    "is_weekend_int",
    "month",
    "quarter",
)

RAKING_MARGINS = ("loyalty_tier", "region", "category", "month")


def propensity_weighted_lift(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate order value lift with organic purchases propensity-weighted to match exposed ones.

    Fits a logistic model of exposure on customer and calendar features, then weights each organic
    purchase by its fitted odds.
    """
    sales = open_sales(spark, source, period)
    purchases = sales.purchases(
        "customer_id",
        to_calendar_date().alias("day"),
        F.col("ad_exposed").cast("int").alias("label"),
        "total_amount",
        where=period.contains() & F.col("total_amount").isNotNull(),
    )
    customers = features.customer_features(sales.customers)
    matched = lookup_join(
        purchases, customers, "customer_id", "inner", profile=sales.key_profile
    )
    categorical_cols = ["loyalty_tier"]
    # These features have low cardinality, so grouping by them yields a bounded number of strata.
    strata = materialize(
        matched.withColumns(features.calendar_features())
        .groupBy(*PROPENSITY_TRAITS, *categorical_cols, "label")
        .agg(
            F.count("*").alias("weight"), sample(F.col("total_amount")).alias("amounts")
        )
    )
    category_index = materialize(
        features.build_category_index(strata, categorical_cols, weight="weight")
    )
    encoded_strata = features.encode(strata, category_index, categorical_cols)
    model = LogisticModel.fit(
        encoded_strata, [*PROPENSITY_TRAITS, "loyalty_tier_enc"], "weight"
    )

    exposed = F.col("label") == 1
    amounts = F.col("amounts")
    odds = F.when(~exposed, F.exp(model.log_odds()))
    weighted_mean = ratio(F.sum(odds * amounts["total"]), F.sum(odds * amounts["n"]))
    arm_stats = encoded_strata.withColumn("ad_exposed", exposed).agg(
        *merge_moments_by_arm(amounts), weighted_mean.alias("weighted_organic_aov")
    )
    return compare_means(arm_stats).select(
        "exposed_count",
        "organic_count",
        "exposed_aov",
        "organic_aov",
        "weighted_organic_aov",
        lift_pct("exposed_aov", "weighted_organic_aov").alias("lift_pct"),
    )


def raked_aov_lift(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_PERIOD,
    iterations: int = 20,
) -> DataFrame:
    """Estimate each ad channel's lift over organic purchases raked to match that channel.

    Raking matches the marginal distributions of loyalty tier, region, product category and month.
    """
    sales = open_sales(spark, source, period)
    purchases = sales.purchases(
        "customer_id",
        "product_id",
        "campaign_id",
        F.month("transaction_date").alias("month"),
        F.col("total_amount").alias("amount"),
        where=period.contains() & F.col("total_amount").isNotNull(),
    )
    enriched = sales.with_ad_channel(purchases).withColumnRenamed("channel", "group")
    enriched = sales.attach(enriched, CUSTOMERS, "loyalty_tier", "region", how="inner")
    enriched = sales.attach(enriched, PRODUCTS, "category", how="inner")
    return raked_means(enriched, ORGANIC, RAKING_MARGINS, iterations).select(
        F.col("group").alias("channel"),
        F.col("n").alias("txn_count"),
        F.col("mean").alias("avg_aov"),
        F.col("raked_mean").alias("raked_organic_aov"),
        lift_pct("mean", "raked_mean").alias("lift_pct"),
    )


def bootstrap_lift_interval(
    spark: SparkSession, source: Source, resamples: int = 1_000, seed: int = SEED
) -> DataFrame:
    """Compute a 95% confidence interval for order value lift with a customer-level bootstrap.

    A customer's purchases are not independent, so resampling purchases would understate variance.
    """
    sales = open_sales(spark, source)
    has_amount = F.col("total_amount").isNotNull()
    purchases = sales.purchases(
        "customer_id", "ad_exposed", "total_amount", where=has_amount
    )
    exposed = F.col("ad_exposed")
    customer_totals = purchases.groupBy("customer_id").agg(
        F.lit(1).alias("customers"),
        F.count_if(exposed).alias("exposed_count"),
        F.count_if(~exposed).alias("organic_count"),
        coalesce_zero(F.sum(F.when(exposed, to_cents()))).alias("exposed_cents"),
        coalesce_zero(F.sum(F.when(~exposed, to_cents()))).alias("organic_cents"),
    )
    customers = semi_join_summary(customer_totals, sales.customers, "customer_id")
    resample_sums = bootstrap_sums(
        customers, "customer_id", customers.columns[1:], resamples, seed
    )

    is_original = F.col("resample") == ORIGINAL_SAMPLE_ID
    lift = lift_pct(
        ratio("exposed_cents", "exposed_count"), ratio("organic_cents", "organic_count")
    )
    summary = resample_sums.agg(
        coalesce_zero(F.max("customers")).cast("bigint").alias("customer_count"),
        F.max(F.when(is_original, lift)).alias("lift_pct"),
        F.percentile(F.when(~is_original, lift), [0.025, 0.975]).alias("bounds"),
    )
    bounds = F.when(F.col("lift_pct").isNotNull(), F.col("bounds"))
    return summary.select(
        "customer_count",
        "lift_pct",
        bounds[0].alias("ci_low"),
        bounds[1].alias("ci_high"),
    )
