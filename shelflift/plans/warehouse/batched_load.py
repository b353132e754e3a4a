"""Resumable backfill in monthly batches, so a failure loses at most one batch of work."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import REPORTING_PERIOD, Period, month_key
from shelflift.operators.screening import date_range_rules, validate_rows
from shelflift.operators.star import reconciliation_aggs
from shelflift.schemas import PURCHASES
from shelflift.session import run_concurrently, create_literal_df
from shelflift.sources.sales import Sales, Source, open_inputs
from shelflift.sources.store import Store, get_quarantine_name

MONTHLY_FACT = "fact_monthly_purchases"
LANDED_PURCHASES = "landed_purchases"

_PERIOD_KEY = f"{MONTHLY_FACT}.period"
_RUN_COUNT_KEY = f"{MONTHLY_FACT}.runs"
_COMPLETED_MONTHS_KEY = f"{MONTHLY_FACT}.finished"


class SimulatedCrash(Exception):
    """Injected failure that aborts a load after a batch is written but before it is committed."""


def load_by_month(
    store: Store,
    sales: Sales,
    period: Period = REPORTING_PERIOD,
    on_written: Callable[[int], None] = lambda month: None,
) -> None:
    """Load every month of ``period`` that is not yet marked as completed in the store.

    The input is scanned once and partitioned by month, so each batch reads only its own rows. A
    month's rows and completion marker are committed atomically; ``on_written`` is called just
    before the commit.
    """
    with store.change() as txn:
        stored_period = txn.marks.setdefault(_PERIOD_KEY, str(period))
        if stored_period != str(period):
            raise ValueError(
                f"the load in {store.root} covers {stored_period}, not {period}"
            )
        run_number = txn.marks[_RUN_COUNT_KEY] = txn.marks.get(_RUN_COUNT_KEY, 0) + 1
    if not store.has(LANDED_PURCHASES):
        valid, rejected = validate_rows(
            sales.table(PURCHASES), date_range_rules(period)
        )
        with store.change() as txn:
            run_concurrently(
                store.spark,
                partial(txn.replace, LANDED_PURCHASES, valid, month_key()),
                partial(
                    txn.replace, get_quarantine_name(MONTHLY_FACT), rejected.distinct()
                ),
            )
    for month in period.months:
        with store.change() as txn:
            completed_months = txn.marks.get(_COMPLETED_MONTHS_KEY, {})
            if str(month) not in completed_months:
                txn.append(
                    MONTHLY_FACT, txn.read(LANDED_PURCHASES, [month]).distinct(), month
                )
                on_written(month)
                txn.marks[_COMPLETED_MONTHS_KEY] = completed_months | {
                    str(month): run_number
                }


def get_load_progress(store: Store) -> DataFrame:
    """Return each completed month with the run that loaded it and its reconciliation totals."""
    snapshot = store.snapshot()
    completed_months = create_literal_df(
        store.spark,
        [
            (int(month), run_number)
            for month, run_number in snapshot.marks[_COMPLETED_MONTHS_KEY].items()
        ],
        "month_sk int, finished_in_run int",
    )
    totals = (
        snapshot.read(MONTHLY_FACT)
        .groupBy(month_key().alias("month_sk"))
        .agg(*reconciliation_aggs())
    )
    joined = completed_months.join(totals, "month_sk", "left").fillna(0)
    return joined.select((F.col("month_sk") % 100).alias("month"), *joined.columns[1:])


def fact_load_resume(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
    crash_month: int = 7,
) -> DataFrame:
    """Simulate a crash in ``load_by_month``, resume the load, and return its progress.

    The first run fails after the rows for ``crash_month`` are written but before they are
    committed. The second run resumes from persisted state only.
    """

    def inject_crash(month: int) -> None:
        if month % 100 == crash_month:
            raise SimulatedCrash(month)

    store = Store(spark, output_dir)
    with suppress(SimulatedCrash):
        load_by_month(
            store, open_inputs(spark, source), period, on_written=inject_crash
        )
    reopened_store = Store(spark, store.root)
    load_by_month(reopened_store, open_inputs(spark, source), period)
    return get_load_progress(reopened_store)
