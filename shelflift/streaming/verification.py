"""Verify the exposure flags of streaming purchases against the ad impression stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import MICROS_PER_DAY, wall_clock_micros
from shelflift.operators.joins import is_small
from shelflift.operators.journeys import with_impression_counts
from shelflift.operators.merging import read_rows_by_key, swap_rows
from shelflift.schemas import IMPRESSIONS, PURCHASES
from shelflift.sources.scratch import freeing_stages, materialize
from shelflift.sources.store import Transaction
from shelflift.streaming.runner import AVAILABLE_NOW, StreamRunner, TriggerConfig

VERIFIED_PURCHASES = "verified_purchases"
SERVED_IMPRESSIONS = "shown_ads"

_LOOKBACK_DAYS = 30
_SHARED_COLUMNS = ("customer_id", "campaign_id", "at", "span")
_COUNT_COLUMNS = ("impressions", "campaign_impressions")


def stream_exposure_verification(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Verify each purchase's exposure flag by counting the buyer's impressions in the prior 30 days.

    An exposed purchase is 'confirmed' if an impression matches its campaign, else 'unconfirmed'. An
    organic purchase is 'saw_ad' or 'no_ad', and one with a null customer or timestamp is
    'uncheckable'. Late-arriving impressions update the purchase's row in ``verified_purchases``.
    """
    purchase_runner = StreamRunner(spark, PURCHASES, input_dir, output_dir, pace)
    impression_runner = StreamRunner(
        spark, IMPRESSIONS, input_dir, purchase_runner.store.root, pace
    )
    id_columns = "customer_id", "campaign_id"
    purchases_df = purchase_runner.distinct(
        *id_columns, "ad_exposed", wall_clock_micros().alias("at")
    )
    impression_time = wall_clock_micros("impression_time").alias("at")
    impressions_df = impression_runner.distinct(
        *id_columns, impression_time, where=~F.col("held_out")
    )
    # Both tables are partitioned into lookback-sized time buckets, so an impression affects at most two.
    event_time = F.col("at")
    lookback_micros = _LOOKBACK_DAYS * MICROS_PER_DAY
    time_bucket = (
        (event_time - F.pmod(event_time, F.lit(lookback_micros))) / lookback_micros
    ).cast("int")
    events_df = purchases_df.unionByName(
        impressions_df, allowMissingColumns=True
    ).withColumn("span", time_bucket)
    result_df = purchase_runner.maintain(
        VERIFIED_PURCHASES, events_df, _update_impression_counts
    )
    return result_df.select(
        "transaction_id", "campaign_id", "ad_exposed", *_COUNT_COLUMNS, "status"
    )


@freeing_stages()
def _update_impression_counts(change: Transaction, batch: DataFrame) -> None:
    """Upsert impression counts for new purchases and stored ones that new impressions may affect."""
    time_bucket = F.col("span")
    purchases_df = batch.filter("impression_id IS NULL").select(
        PURCHASES.key, "ad_exposed", *_SHARED_COLUMNS
    )
    impressions_df = batch.dropna(subset=["impression_id", "customer_id", "at"]).select(
        *_SHARED_COLUMNS
    )
    should_rebalance = is_small(batch)

    affected_df = purchases_df.limit(0)
    if VERIFIED_PURCHASES in change.tables:
        affected_df = _read_adjacent_time_buckets(
            change, VERIFIED_PURCHASES, impressions_df, later=True
        )
    pending_df = purchases_df.union(affected_df.select(*purchases_df.columns))
    # This batch's impressions are already loaded, so look up only those from earlier batches.
    candidate_impressions_df = impressions_df
    if SERVED_IMPRESSIONS in change.tables:
        candidate_impressions_df = impressions_df.unionByName(
            _read_adjacent_time_buckets(
                change, SERVED_IMPRESSIONS, pending_df, later=False
            )
        )
    change.append(SERVED_IMPRESSIONS, impressions_df, time_bucket, should_rebalance)
    counts_df = with_impression_counts(
        pending_df, candidate_impressions_df, _LOOKBACK_DAYS
    )

    is_exposed = F.col("ad_exposed")
    status = (
        F.when(F.col("customer_id").isNull() | F.col("at").isNull(), "uncheckable")
        .when(is_exposed & (F.col("campaign_impressions") > 0), "confirmed")
        .when(is_exposed, "unconfirmed")
        .when(F.col("impressions") > 0, "saw_ad")
        .otherwise("no_ad")
    )
    verified_df = counts_df.withColumn("status", status)
    change.create(VERIFIED_PURCHASES, verified_df.schema)
    swap_rows(
        change,
        VERIFIED_PURCHASES,
        affected_df,
        verified_df,
        PURCHASES.key,
        time_bucket,
        should_rebalance,
    )


def _read_adjacent_time_buckets(
    change: Transaction, name: str, df: DataFrame, later: bool
) -> DataFrame:
    """Read rows for the customers in ``df`` from the same time bucket and the next or previous one."""
    time_bucket = F.col("span")
    lookup_buckets = F.explode(
        F.array(time_bucket, time_bucket + 1 if later else time_bucket - 1)
    ).alias("span")
    keys_df = materialize(df.select("customer_id", lookup_buckets).dropna().distinct())
    return materialize(read_rows_by_key(change, name, keys_df, time_bucket))
