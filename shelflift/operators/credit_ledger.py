"""Update stored attribution credit incrementally, without reprocessing all purchases.

Adding or removing a campaign for a customer changes all of their earlier linear credits. The ledger
stores signed purchase and revenue deltas per customer and campaign. Each posting recomputes only
the affected customers and moves their credit from the old tier to the new one. All sums are exact,
so any sequence of postings gives the same result as a full recomputation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions.money import revenue_sum
from shelflift.operators.attribution import (
    campaign_credits,
    credit_tiers,
    customer_totals,
)
from shelflift.operators.constraints import union_all
from shelflift.operators.merging import read_rows_by_key
from shelflift.sources.scratch import freeing_stages, materialize
from shelflift.sources.store import NUM_ID_BUCKETS, Transaction, hash_bucket

# Postings are appended; the ledger is compacted once any bucket has more than this many.
POSTINGS_PER_COMPACTION = 24


def update_credit_ledger(
    txn: Transaction,
    table_prefix: str,
    added: DataFrame,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Apply added and removed touches to the ledger and return every campaign's updated credits.

    State is stored in the tables ``<table_prefix>_ledger`` (bucketed by customer) and
    ``<table_prefix>_tiers``. Touches from unknown customers must have a null ``customer_id``.
    """
    ledger_table = f"{table_prefix}_ledger"
    tiers_table = f"{table_prefix}_tiers"
    entries = customer_totals(added)
    bucket = hash_bucket("customer_id")
    if removed is not None:
        entries = entries.unionByName(
            _negate_columns(customer_totals(removed), "purchases", "revenue")
        )
    if ledger_table not in txn.tables:
        txn.replace(ledger_table, _net_balances(entries), bucket)
        txn.replace(tiers_table, credit_tiers(txn.read(ledger_table)))
    else:
        with freeing_stages():
            new_entries = materialize(entries)
            history = materialize(
                read_rows_by_key(
                    txn, ledger_table, new_entries.select("customer_id"), bucket
                )
            )
            txn.replace(
                tiers_table, _update_tiers(txn.read(tiers_table), history, new_entries)
            )
            txn.append(ledger_table, new_entries, bucket)
        max_postings = max(
            len(txn.folders(ledger_table, [bucket_id]))
            for bucket_id in range(NUM_ID_BUCKETS)
        )
        if max_postings > POSTINGS_PER_COMPACTION:
            txn.replace(ledger_table, _net_balances(txn.read(ledger_table)), bucket)
    return campaign_credits(txn.read(tiers_table))


def _update_tiers(
    tiers: DataFrame, history: DataFrame, entries: DataFrame
) -> DataFrame:
    reversals = _negate_columns(
        credit_tiers(_net_balances(history)), "buyers", "purchases", "revenue"
    )
    new_credits = credit_tiers(_net_balances(history.unionByName(entries)))
    return (
        union_all([tiers, reversals, new_credits])
        .groupBy("campaign_id", "num_campaigns")
        .agg(
            F.sum("buyers").alias("buyers"),
            F.sum("purchases").alias("purchases"),
            revenue_sum("revenue").alias("revenue"),
        )
        .filter(F.col("purchases") != 0)
    )


def _net_balances(entries: DataFrame) -> DataFrame:
    balances = entries.groupBy("customer_id", "campaign_id").agg(
        F.sum("purchases").alias("purchases"), revenue_sum("revenue").alias("revenue")
    )
    return balances.filter((F.col("purchases") != 0) | (F.col("revenue") != 0))


def _negate_columns(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns({name: -F.col(name) for name in columns})
