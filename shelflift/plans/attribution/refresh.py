"""Incrementally update stored attribution totals for late-arriving and corrected purchases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import REPORTING_PERIOD, Period, month_key
from shelflift.operators import credit_ledger
from shelflift.operators.attribution import LAST_TOUCH, LINEAR
from shelflift.operators.merging import read_stored_versions, swap_rows
from shelflift.plans.warehouse.fact_updates import newest_valid_purchases
from shelflift.schemas import CAMPAIGNS, CUSTOMERS, PURCHASE_FEED, PURCHASES
from shelflift.session import run_concurrently
from shelflift.sources.sales import Sales, Source, open_inputs
from shelflift.sources.scratch import freeing_stages, materialize
from shelflift.sources.store import Store

# Currently attributed purchases, stored so that a correction can reverse their credit.
TOUCHES_TABLE = "credited_touches"
TOTALS_TABLE = "attribution_totals"

_TOUCH_COLUMNS = ("customer_id", "campaign_id", "transaction_date", "total_amount")


@freeing_stages()
def attribution_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Apply the purchase feed to the stored totals and return campaign revenue before and after.

    The first run builds the totals from all purchases. Later runs recompute only the customers
    that appear in the feed.
    """
    sales = open_inputs(spark, source)
    store = Store(spark, output_dir)
    if not store.has(TOTALS_TABLE):
        exposed = sales.purchases(*_TOUCH_COLUMNS, where=F.col("ad_exposed"))
        with store.change() as txn:
            txn.replace(TOUCHES_TABLE, _valid_touches(sales, exposed), month_key())
            txn.replace(
                TOTALS_TABLE,
                credit_ledger.update_credit_ledger(
                    txn, TOTALS_TABLE, txn.read(TOUCHES_TABLE)
                ),
            )

    old_totals = store.read(TOTALS_TABLE)
    with store.change() as txn:
        updates = newest_valid_purchases(
            txn, TOUCHES_TABLE, sales.table(PURCHASE_FEED), period
        )
        old_touches, new_touches = run_concurrently(
            spark,
            lambda: materialize(
                read_stored_versions(txn, TOUCHES_TABLE, updates, PURCHASES.key)
            ),
            lambda: materialize(
                _valid_touches(
                    sales.with_purchases(updates), updates.filter("ad_exposed")
                )
            ),
        )
        run_concurrently(
            spark,
            partial(
                swap_rows,
                txn,
                TOUCHES_TABLE,
                old_touches,
                new_touches,
                PURCHASES.key,
                month_key(),
            ),
            lambda: txn.replace(
                TOTALS_TABLE,
                credit_ledger.update_credit_ledger(
                    txn, TOTALS_TABLE, new_touches, removed=old_touches
                ),
            ),
        )

    comparison = sales.campaigns.select("campaign_id")
    for suffix, totals in {
        "before": old_totals,
        "after": store.read(TOTALS_TABLE),
    }.items():
        revenues = totals.select(
            "campaign_id",
            F.col(f"{LAST_TOUCH}_revenue").alias(f"last_touch_{suffix}"),
            F.col(f"{LINEAR}_revenue").cast("double").alias(f"linear_{suffix}"),
        )
        comparison = comparison.join(revenues, "campaign_id", "left")
    return comparison.fillna(0).select(
        "campaign_id",
        "last_touch_before",
        "last_touch_after",
        "linear_before",
        "linear_after",
    )


def _valid_touches(sales: Sales, exposed: DataFrame) -> DataFrame:
    touches = sales.forget_unknown(sales.only_known(exposed, CAMPAIGNS), CUSTOMERS)
    return touches.select(PURCHASES.key, *_TOUCH_COLUMNS)
