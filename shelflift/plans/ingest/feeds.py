"""Conform the purchase feed to the warehouse's data types."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelflift.functions.dates import REPORTING_PERIOD, Period
from shelflift.operators.merging import set_aside
from shelflift.operators.screening import conform_purchases
from shelflift.schemas import PURCHASE_FEED
from shelflift.session import run_concurrently
from shelflift.sources.sales import Source, open_inputs
from shelflift.sources.store import Store


def conform_purchase_feed(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Write valid feed records with amounts rounded to cents, and quarantine the rest.

    All versions of a purchase are kept; deduplication is left to the merge.
    """
    accepted, rejected = conform_purchases(
        open_inputs(spark, source).table(PURCHASE_FEED), period
    )
    store = Store(spark, output_dir)
    with store.change() as txn:
        run_concurrently(
            spark,
            partial(txn.replace, PURCHASE_FEED.name, accepted),
            partial(set_aside, txn, PURCHASE_FEED.name, rejected),
        )
    return store.read(PURCHASE_FEED.name)
