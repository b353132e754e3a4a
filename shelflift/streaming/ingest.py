"""Ingest streaming purchases into stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import REPORTING_PERIOD, Period, date_key_to_month_key
from shelflift.operators.joins import is_small
from shelflift.operators.merging import get_latest_records, collect_partitions
from shelflift.operators.screening import (
    conform_purchases,
    date_range_rules,
    validate_rows,
)
from shelflift.operators.star import build_fact_rows, keyed_dimension
from shelflift.schemas import DIMENSIONS, PURCHASE_FEED, PURCHASES, Dimension
from shelflift.session import run_concurrently
from shelflift.sources.store import Transaction, hash_bucket, get_quarantine_name
from shelflift.streaming.runner import AVAILABLE_NOW, StreamRunner, TriggerConfig

STREAMED_FACT = "fact_streamed_purchases"
LATEST_DELIVERIES = "newest_deliveries"


def stream_fact_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated purchases to the fact table with their dimension keys.

    Purchases outside ``period`` are quarantined. Dimensions missing from the output directory are
    assigned surrogate keys and stored first, so keys are stable across restarts.
    """
    runner = StreamRunner(spark, PURCHASES, input_dir, output_dir, pace)

    def ensure_dimension(txn: Transaction, dimension: Dimension) -> None:
        if dimension.name not in txn.tables:
            source_df = runner.sales.table(dimension.source)
            txn.replace(dimension.name, keyed_dimension(source_df, dimension))

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        dimensions = {
            dimension.name: txn.read(dimension.name) for dimension in DIMENSIONS
        }
        valid_df, invalid_df = validate_rows(batch_df, date_range_rules(period))
        txn.append(
            STREAMED_FACT,
            build_fact_rows(valid_df, dimensions),
            date_key_to_month_key(),
            is_small(batch_df),
        )
        txn.append(get_quarantine_name(STREAMED_FACT), invalid_df)

    with runner.store.change() as setup_txn:
        run_concurrently(
            spark,
            *(
                partial(ensure_dimension, setup_txn, dimension)
                for dimension in DIMENSIONS
            )
        )
    return runner.maintain(STREAMED_FACT, runner.distinct(), append_batch)


def stream_feed_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest valid version of each purchase, handling out-of-order deliveries.

    ``deliveries`` counts a purchase's valid versions. The target table is the only state. It is
    partitioned by ID hash bucket, and each batch rewrites only the files with matching IDs.
    """
    key = PURCHASES.key
    bucket = hash_bucket(PURCHASES.key)

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df, invalid_df = conform_purchases(batch_df, period)
        incoming_df = valid_df.withColumn("deliveries", F.lit(1).cast("bigint"))
        txn.create(LATEST_DELIVERIES, incoming_df.schema)
        keys_df = valid_df.select(key).distinct()
        existing_df = txn.take_out(
            LATEST_DELIVERIES, keys_df, collect_partitions(keys_df, bucket)
        )
        versions_df = incoming_df.unionByName(existing_df).withColumnRenamed(
            "deliveries", "counted"
        )
        latest_df = get_latest_records(
            versions_df, key, F.sum("counted").alias("deliveries")
        ).drop("counted")
        txn.append(LATEST_DELIVERIES, latest_df, bucket)
        txn.append(get_quarantine_name(LATEST_DELIVERIES), invalid_df)

    runner = StreamRunner(spark, PURCHASE_FEED, input_dir, output_dir, pace)
    result_df = runner.maintain(LATEST_DELIVERIES, runner.rows(), upsert_batch)
    return result_df.select(*PURCHASES.columns, "delivery_id", "deliveries")
