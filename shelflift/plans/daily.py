"""Daily pipeline: validate inputs, load the warehouse, run analyses and report output status."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession

from shelflift.functions.dates import REPORTING_PERIOD, Period
from shelflift.operators.classifiers import BOOSTING, Boosting
from shelflift.plans.attribution.reports import ATTRIBUTION_RESULTS, deliver_attribution
from shelflift.plans.lift.arm_tests import AB_TEST_RESULTS, deliver_ab_tests
from shelflift.plans.lift.by_channel import LIFT_BY_CHANNEL, deliver_channel_lift
from shelflift.plans.models.training import (
    FEATURE_IMPORTANCE,
    MODEL_RESULTS,
    deliver_models,
)
from shelflift.plans.quality.gate import (
    MINIMUM_ROWS,
    MISSING,
    OK,
    InputValidationError,
    validate_inputs,
)
from shelflift.plans.warehouse.full_load import create_tables, load_warehouse
from shelflift.schemas import STAR_TABLES
from shelflift.session import run_concurrently, create_literal_df
from shelflift.sources.sales import Sales, Source, open_inputs, open_sales
from shelflift.sources.scratch import freeing_stages
from shelflift.sources.store import Transaction, Store

log = logging.getLogger(__name__)

OUTPUTS = {
    "load": tuple(table.name for table in STAR_TABLES),
    "attribution": (ATTRIBUTION_RESULTS,),
    "ab_test": (AB_TEST_RESULTS, LIFT_BY_CHANNEL),
    "model": (MODEL_RESULTS, FEATURE_IMPORTANCE),
}

MAX_RETRIES = 2


@freeing_stages()
def daily_measurement_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_date: date | None = None,
    period: Period = REPORTING_PERIOD,
    minimums: Mapping[str, int] = MINIMUM_ROWS,
    boosting: Boosting = BOOSTING,
    retry_seconds: float = 5.0,
) -> DataFrame:
    """Write the five warehouse tables and the five reports, and return the status of each.

    No task runs unless the inputs pass validation, and no analysis runs unless the load succeeds.
    The three analyses run concurrently on the stored tables and fail independently. A failed task
    is logged and retried up to twice; if it still fails, its outputs are reported as MISSING.

    Each task commits its outputs together with ``run_date`` (default: today), so rerunning the
    same date skips completed tasks.
    """
    store = Store(spark, output_dir)
    inputs = open_inputs(spark, source)
    run_task = partial(
        _run_task, store, (run_date or date.today()).isoformat(), retry_seconds
    )
    try:
        validate_inputs(spark, source, minimums)
    except InputValidationError as exc:
        log.error("inputs are incomplete: %s", exc)
        return _delivery_report(store, finished=set())

    create_tables(store)
    if not run_task("load", partial(_reload_warehouse, sales=inputs, period=period)):
        return _delivery_report(store, finished=set())

    warehouse = open_sales(spark, store.root)
    analyses = {
        "attribution": partial(deliver_attribution, sales=warehouse),
        "ab_test": partial(_deliver_lift_reports, sales=warehouse),
        "model": partial(
            deliver_models, sales=warehouse, period=period, boosting=boosting
        ),
    }
    succeeded = run_concurrently(
        spark, *(partial(run_task, task, fn) for task, fn in analyses.items())
    )
    return _delivery_report(store, finished={"load", *compress(analyses, succeeded)})


def _reload_warehouse(change: Transaction, sales: Sales, period: Period) -> None:
    """Reload the warehouse and reset the task watermarks to invalidate earlier analyses."""
    load_warehouse(change, sales=sales, period=period)
    change.marks.update(dict.fromkeys(map(_watermark_name, OUTPUTS)))


def _deliver_lift_reports(change: Transaction, sales: Sales) -> None:
    deliver_ab_tests(change, sales)
    deliver_channel_lift(change, sales)


def _run_task(
    store: Store,
    run_date: str,
    retry_seconds: float,
    task: str,
    work: Callable[[Transaction], object],
) -> bool:
    """Run a task with retries unless already committed for this date; return False on failure."""
    watermark_key = _watermark_name(task)
    for attempt in range(1, MAX_RETRIES + 2):
        try:
            with store.change() as change:
                if change.marks.get(watermark_key) != run_date:
                    work(change)
                    change.marks[watermark_key] = run_date
        except Exception:
            log.exception("%s failed for %s on attempt %d", task, run_date, attempt)
            if attempt <= MAX_RETRIES:
                time.sleep(retry_seconds)
        else:
            log.info("%s is delivered for %s", task, run_date)
            return True
    return False


def _watermark_name(task: str) -> str:
    """Return the name of the watermark that stores a task's last committed run date."""
    return f"daily.{task}"


def _delivery_report(store: Store, finished: set[str]) -> DataFrame:
    snapshot = store.snapshot()

    def get_status(name: str, task: str) -> tuple:
        if task not in finished:
            return name, task, MISSING, None
        return name, task, OK, snapshot.read(name).count()

    checks = (
        partial(get_status, name, task)
        for task, names in OUTPUTS.items()
        for name in names
    )
    return create_literal_df(
        store.spark,
        run_concurrently(store.spark, *checks),
        "output_name string, task string, status string, row_count bigint",
    )
