"""Query a stored warehouse with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from shelflift.functions.dates import REPORTING_PERIOD, Period
from shelflift.plans.warehouse.full_load import star_schema_load
from shelflift.schemas import STAR_TABLES
from shelflift.sources.sales import Source
from shelflift.sources.store import Store

MONTHLY_SALES_SQL = """
SELECT d.month,
       coalesce(c.loyalty_tier, 'None') AS loyalty_tier,
       coalesce(p.category, 'None') AS category,
       coalesce(a.channel, 'organic') AS ad_channel,
       count(*) AS txn_count,
       count_if(f.ad_exposed) AS exposed_count,
       count(DISTINCT customer_sk) AS buyers,
       CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(22, 2)) AS total_revenue
FROM fact_transactions f
JOIN dim_date d USING (date_sk)
LEFT JOIN dim_customer c USING (customer_sk)
LEFT JOIN dim_product p USING (product_sk)
LEFT JOIN dim_campaign a USING (campaign_sk)
GROUP BY ALL
"""


def register_warehouse_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Register a loaded warehouse's fact table and four dimensions as views for ``spark.sql``.

    The views reflect every load and refresh made by this session. Call this again to pick up
    changes from another session.
    """
    Store(spark, warehouse_dir).register_views([table.name for table in STAR_TABLES])


def warehouse_sql_access(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Load the warehouse, register views, and query sales by month, tier, category and ad channel."""
    warehouse_dir = Store(spark, output_dir).root
    star_schema_load(spark, source, warehouse_dir, period)
    register_warehouse_views(spark, warehouse_dir)
    return spark.sql(MONTHLY_SALES_SQL)
