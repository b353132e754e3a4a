"""Campaign audience overlap, reach and top products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import month_key
from shelflift.functions.labels import fill_null_label
from shelflift.operators.joins import semi_join_summary
from shelflift.operators.overlap import audience_overlap
from shelflift.schemas import CAMPAIGNS, PURCHASES
from shelflift.sources.sales import Source, open_inputs, open_sales
from shelflift.sources.store import Store

REACH_SKETCHES = "reach_sketches"

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_REACH_PRECISION = 14

# Enough counters to keep a product's count error below 0.04% of its channel's purchases.
_TRACKED_PRODUCTS = 10_000


def campaign_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count the buyers shared by each pair of campaigns. Overlap dilutes multi-touch credit."""
    sales = open_sales(spark, source)
    touches = sales.only_known(sales.table(PURCHASES).filter("ad_exposed"), CAMPAIGNS)
    customer_campaigns = touches.select("customer_id", "campaign_id").distinct()
    # List size is bounded: each known campaign appears at most once, regardless of purchase count.
    campaigns_by_buyer = (
        semi_join_summary(customer_campaigns, sales.customers, "customer_id")
        .groupBy("customer_id")
        .agg(F.collect_list("campaign_id").alias("campaigns"))
    )
    return audience_overlap(campaigns_by_buyer)


def approx_campaign_reach(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct exposed buyers per campaign, ad channel, month and overall.

    Writes one HyperLogLog sketch per campaign and month to ``reach_sketches`` and derives every
    estimate from those sketches alone.
    """
    sales = open_inputs(spark, source)
    exposed = sales.table(PURCHASES).filter("ad_exposed")
    valid = exposed.dropna(subset=["customer_id", "transaction_date"])
    # Hash the IDs because the sketch ignores empty strings.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _REACH_PRECISION)
    sketches = (
        valid.groupBy("campaign_id", month_key().alias("month_sk"))
        .agg(buyer_sketch.alias("buyers"))
        .join(sales.campaigns.select("campaign_id", "channel"), "campaign_id")
    )
    store = Store(spark, output_dir)
    with store.change() as txn:
        txn.replace(REACH_SKETCHES, sketches)
    return reach_from_sketches(store.read(REACH_SKETCHES))


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct ``buyers`` per ``grain`` and ``group_name``."""
    group_by_grain = F.create_map(
        *(F.lit("campaign"), F.col("campaign_id")),
        *(F.lit("channel"), fill_null_label("channel")),
        *(
            F.lit("month"),
            F.expr("format_string('%04d-%02d', month_sk div 100, month_sk % 100)"),
        ),
        *(F.lit("total"), F.lit("ALL")),
    )
    return (
        sketches.select(
            F.explode(group_by_grain).alias("grain", "group_name"), "buyers"
        )
        .groupBy("grain", "group_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
    )


def approx_top_products(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find products with at least ``share`` of an ad channel's purchases using a top-k sketch.

    The threshold is 75% of ``share``, so sketch error can cause false positives just below
    ``share`` but no false negatives above it.
    """
    sales = open_inputs(spark, source)
    purchases = sales.purchases(
        "product_id", "campaign_id", where=F.col("product_id").isNotNull()
    )
    threshold = 0.75 * share
    num_candidates = int(1 / threshold) + 1
    max_items_tracked = max(_TRACKED_PRODUCTS, 50 * num_candidates)
    top_products = F.expr(
        f"approx_top_k(product_id, {num_candidates}, {max_items_tracked})"
    )
    by_channel = (
        sales.with_ad_channel(purchases)
        .groupBy("channel")
        .agg(F.count("*").alias("channel_count"), top_products.alias("leaders"))
    )
    return (
        by_channel.select("channel", "channel_count", F.inline("leaders"))
        .filter(F.col("count") >= threshold * F.col("channel_count"))
        .select(
            "channel",
            F.col("item").alias("product_id"),
            "channel_count",
            F.col("count").alias("txn_count"),
        )
    )
