"""Pre-load validation that all inputs exist and meet their minimum row counts."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelflift.schemas import CAMPAIGNS, CUSTOMERS, PRODUCTS, PURCHASES, TableSpec
from shelflift.session import run_concurrently, create_literal_df
from shelflift.sources.inputs import MissingInputError
from shelflift.sources.sales import Source, open_inputs

log = logging.getLogger(__name__)

OK = "OK"
MISSING = "MISSING"
TOO_FEW_ROWS = "TOO FEW ROWS"

# An input with fewer rows than this is treated as incomplete.
MINIMUM_ROWS = {
    "customers": 1_000,
    "products": 100,
    "campaigns": 5,
    "purchases": 10_000,
}


class InputStatus(NamedTuple):
    input_name: str
    min_rows: int
    status: str
    rows_short: int


class InputValidationError(RuntimeError):
    """Raised when inputs are missing or have too few rows. ``failures`` lists all of them."""

    def __init__(self, failures: list[InputStatus]) -> None:
        self.failures = failures
        super().__init__(
            "; ".join(
                f"{failure.input_name}: {failure.status}, {failure.rows_short} rows short of {failure.min_rows}"
                for failure in failures
            )
        )


def input_gate(
    spark: SparkSession,
    source: Source,
    min_row_counts: Mapping[str, int] = MINIMUM_ROWS,
) -> DataFrame:
    """Report whether each input exists and has enough rows, and whether all inputs passed.

    An unreadable input is reported as missing, and the error is logged.
    """
    results = check_inputs(spark, source, min_row_counts)
    passed = all(result.status == OK for result in results)
    return create_literal_df(
        spark,
        [(*result, passed) for result in results],
        "input_name string, min_rows bigint, status string, rows_short bigint, "
        "gate_passed boolean",
    )


def validate_inputs(
    spark: SparkSession,
    source: Source,
    min_row_counts: Mapping[str, int] = MINIMUM_ROWS,
) -> None:
    """Raise a single ``InputValidationError`` listing all missing or incomplete inputs."""
    failures = [
        result
        for result in check_inputs(spark, source, min_row_counts)
        if result.status != OK
    ]
    if failures:
        raise InputValidationError(failures)


def check_inputs(
    spark: SparkSession, source: Source, min_row_counts: Mapping[str, int]
) -> list[InputStatus]:
    """Return the status of each of the four inputs. Rows are counted only up to the minimum."""
    # Allowing multiline records avoids a full scan of the CSV files to check for them.
    sales = open_inputs(spark, source, line_breaks=True)

    def check_input(spec: TableSpec) -> InputStatus:
        min_rows = min_row_counts.get(spec.name, 0)
        try:
            shortfall = min_rows - len(sales.table(spec).select().take(min_rows))
        except MissingInputError:
            return InputStatus(spec.name, min_rows, MISSING, min_rows)
        except (PySparkException, Py4JJavaError):
            log.exception("%s cannot be read", spec.name)
            return InputStatus(spec.name, min_rows, MISSING, min_rows)
        return InputStatus(
            spec.name, min_rows, TOO_FEW_ROWS if shortfall else OK, shortfall
        )

    inputs = (CUSTOMERS, PRODUCTS, CAMPAIGNS, PURCHASES)
    return run_concurrently(spark, *(partial(check_input, spec) for spec in inputs))
