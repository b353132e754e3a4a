"""Campaign return on ad spend (ROAS) under last-touch attribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflift.functions.dates import REPORTING_PERIOD, Period, to_calendar_date
from shelflift.functions.labels import fill_null_label
from shelflift.functions.money import REVENUE_TYPE, coalesce_zero, ratio, revenue_sum
from shelflift.schemas import CAMPAIGNS, CUSTOMERS, PRODUCTS, PURCHASES
from shelflift.sources.sales import Source, open_inputs, open_sales


def campaign_daily_return(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute daily revenue and cumulative revenue and ROAS over each campaign's flight."""
    sales = open_sales(spark, source, period)
    start = F.greatest("start_date", period.first_day)
    end = F.least("end_date", period.last_day)
    active = sales.campaigns.filter(
        (F.col("start_date") <= F.col("end_date")) & (start <= end)
    )
    flight_days = active.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.datediff(end, start)))
    ).select(
        "campaign_id", F.date_add(start, "offset").alias("flight_date"), "budget_usd"
    )

    exposed = sales.purchases(
        "campaign_id",
        to_calendar_date().alias("flight_date"),
        "total_amount",
        where=F.col("ad_exposed") & period.contains(),
    )
    daily_totals = exposed.groupBy("campaign_id", "flight_date").agg(
        F.count("*").alias("txn_count"), revenue_sum().alias("revenue")
    )
    flight_metrics = flight_days.join(
        daily_totals, ["campaign_id", "flight_date"], "left"
    )
    running_total = F.sum("revenue").over(
        Window.partitionBy("campaign_id").orderBy("flight_date")
    )
    return (
        flight_metrics.fillna(0, ["txn_count", "revenue"])
        .withColumn("cumulative_revenue", running_total.cast(REVENUE_TYPE))
        .withColumn("cumulative_roas", ratio("cumulative_revenue", "budget_usd"))
        .drop("budget_usd")
    )


def roas_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate budget, revenue, buyers and ROAS by ad channel and target category, with subtotals.

    Buyers are an exact distinct count at every grain, so they are not additive across groups.
    """
    sales = open_sales(spark, source)
    group_cols = [
        fill_null_label(name).alias(name) for name in ("channel", "target_category")
    ]
    budgets = sales.campaigns.select(
        *group_cols, F.lit(1).alias("campaigns"), "budget_usd"
    )
    exposed = sales.purchases(
        "customer_id", "campaign_id", "total_amount", where=F.col("ad_exposed")
    )
    # Pre-aggregate by customer and group so the cube does not replicate every purchase row.
    by_customer = (
        sales.attach(exposed, CAMPAIGNS, *group_cols, how="inner")
        .groupBy("customer_id", "channel", "target_category")
        .agg(F.count("*").alias("purchases"), F.sum("total_amount").alias("revenue"))
    )
    known_customers = sales.customers.select(
        "customer_id", F.col("customer_id").alias("buyer")
    )
    facts = by_customer.join(known_customers, "customer_id", "left")

    grains = F.array(*map(F.lit, ["both", "channel", "category", "total"]))
    cube = (
        facts.unionByName(budgets, allowMissingColumns=True)
        .cube("channel", "target_category")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.count("campaigns").alias("campaign_count"),
            revenue_sum("budget_usd").alias("budget"),
            coalesce_zero(F.sum("purchases")).alias("txn_count"),
            revenue_sum("revenue").alias("revenue"),
            F.count_distinct("buyer").alias("buyers"),
        )
    )
    return cube.fillna("ALL", ["channel", "target_category"]).select(
        "grain", *cube.drop("grain").columns, ratio("revenue", "budget").alias("roas")
    )


def campaign_margin_return(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each campaign's gross margin to budget and split revenue into on-target and halo."""
    sales = open_sales(spark, source)
    exposed = sales.purchases(
        "campaign_id", "product_id", "total_amount", where=F.col("ad_exposed")
    )
    by_category = (
        sales.attach(exposed, PRODUCTS, "category", "margin_pct")
        .groupBy("campaign_id", "category")
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.sum(F.col("total_amount") * F.col("margin_pct")).alias("margin"),
        )
    )
    is_on_target = F.coalesce(
        F.col("category") == F.col("target_category"), F.lit(False)
    )
    totals = (
        by_category.join(sales.campaigns, "campaign_id")
        .groupBy("campaign_id", "budget_usd", "cpm")
        .agg(
            revenue_sum("revenue").alias("revenue"),
            revenue_sum(F.when(is_on_target, F.col("revenue"))).alias(
                "on_target_revenue"
            ),
            revenue_sum(F.when(~is_on_target, F.col("revenue"))).alias("halo_revenue"),
            coalesce_zero(F.sum("margin")).cast("decimal(28,4)").alias("gross_margin"),
        )
    )
    return totals.withColumns(
        {
            "margin_per_dollar": ratio("gross_margin", "budget_usd"),
            "revenue_per_mille": ratio(F.col("revenue") * F.col("cpm"), "budget_usd"),
        }
    ).drop("budget_usd", "cpm")


def new_to_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Count each campaign's purchases that were the customer's first from that brand.

    Purchases tied for first all count as new. The earliest timestamp comes from an aggregate
    rather than a window, so a customer's history is never sorted in a single task.
    """
    sales = open_inputs(spark, source)
    has_date = F.col("transaction_date").isNotNull()
    join_keys = ["customer_id", "brand", "transaction_date"]

    def join_brand(purchases: DataFrame) -> DataFrame:
        matched = sales.attach(purchases, PRODUCTS, "brand", how="inner")
        return matched.filter(F.col("brand").isNotNull())

    first_purchases = (
        join_brand(sales.table(PURCHASES).filter(has_date))
        .groupBy("customer_id", "brand")
        .agg(
            F.min("transaction_date").alias("transaction_date"),
            F.lit(True).alias("is_new"),
        )
    )
    exposed = sales.purchases(
        "customer_id",
        "product_id",
        "transaction_date",
        "campaign_id",
        "total_amount",
        where=F.col("ad_exposed") & has_date,
    )
    touches = sales.only_known(sales.only_known(exposed, CAMPAIGNS), CUSTOMERS)
    touch_totals = (
        join_brand(touches)
        .groupBy(*join_keys, "campaign_id")
        .agg(F.count("*").alias("purchases"), F.sum("total_amount").alias("revenue"))
    )

    def value_if_new(col_name: str) -> Column:
        return F.when(F.col("is_new"), F.col(col_name))

    totals = (
        touch_totals.join(first_purchases, join_keys, "left")
        .groupBy("campaign_id")
        .agg(
            F.sum("purchases").alias("txn_count"),
            coalesce_zero(F.sum(value_if_new("purchases"))).alias("new_count"),
            revenue_sum(value_if_new("revenue")).alias("new_revenue"),
        )
    )
    return totals.withColumn("new_share", ratio("new_count", "txn_count"))
