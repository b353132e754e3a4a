"""Row numbers and running aggregates over a global order, without a single-partition sort.

Rows are split into evenly sized range partitions. Each partition is processed independently and
then adjusted by an aggregate of the preceding partitions. A hot key simply spans several
partitions. The partitions are materialized to shared storage first, because range bounds are
sampled and would change if the partitioning were recomputed.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflift.functions import kernels
from shelflift.functions.money import coalesce_zero
from shelflift.sources.scratch import materialize

# monotonically_increasing_id stores the position within a partition in its lowest 33 bits.
_PARTITION_ID_STRIDE = 1 << 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend ``output_col``: consecutive row numbers by ``order_by``, starting at ``after + 1``."""
    return number_rows_with_totals(df, order_by, output_col, after)[0]


def number_rows_with_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    copies: str | None = None,
    **sum_exprs: Column,
) -> tuple[DataFrame, dict[str, int]]:
    """Number rows as in ``number_rows`` and total each of ``sum_exprs`` in the same pass.

    If ``copies`` names a column, rows are deduplicated on all other columns and it is summed.
    """
    position = F.monotonically_increasing_id() % _PARTITION_ID_STRIDE
    partitioned_df = materialize(
        _range_partition_and_sort(df, order_by, copies).withColumn(
            "_position", position
        ),
        "zstd",
    )

    sums = [coalesce_zero(F.sum(expr)).alias(name) for name, expr in sum_exprs.items()]
    summaries = partitioned_df.groupBy("_slice").agg(F.count("*"), *sums).collect()
    size_by_partition = dict(summary[:2] for summary in summaries)
    sizes = (
        size_by_partition.get(index, 0)
        for index in range(max(size_by_partition, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(sizes, initial=after + 1)
    )
    row_number = F.expr(f"array({offsets_sql})[_slice] + _position").alias(output_col)
    totals = {name: sum(summary[name] for summary in summaries) for name in sum_exprs}
    return partitioned_df.select(row_number, *df.columns), totals


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    keep: Column | None = None,
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of the integer ``value``, 0 for the first row.

    If ``keep`` is given, all rows are summed but only matching rows are stored and returned.
    """
    long_value = coalesce_zero(value).cast("bigint")
    running_df = _with_running_aggregate(
        df,
        order_by,
        long_value,
        kernels.sums_before,
        lambda value, _: F.sum(value),
        keep,
    )
    return running_df.select(
        *df.columns, (F.col("_within") + coalesce_zero("_carried")).alias(output_col)
    )


def with_previous_non_null(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    copies: str | None = None,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` in the preceding rows, or null if none.

    See ``number_rows_with_totals`` for ``copies``.
    """

    def last_non_null(value: Column, position: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), position))

    running_df = _with_running_aggregate(
        df, order_by, value, kernels.lasts_before, last_non_null, copies=copies
    )
    return running_df.select(
        *df.columns, F.coalesce("_within", "_carried").alias(output_col)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], copies: str | None = None
) -> DataFrame:
    partitioned_df = df.repartitionByRange(*order_by)
    if copies:
        # Duplicates are already in the same partition, so this aggregate needs no shuffle.
        partitioned_df = partitioned_df.groupBy(*df.drop(copies).columns).agg(
            F.sum(copies).alias(copies)
        )
    return partitioned_df.sortWithinPartitions(*order_by).withColumn(
        "_slice", F.spark_partition_id()
    )


def _with_running_aggregate(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    scan_fn: Callable,
    agg_fn: Callable[[Column, Column], Column],
    keep: Column | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Add ``_within`` (``scan_fn`` over the row's partition) and ``_carried`` (earlier partitions).

    A window by partition ID would add another shuffle, so the scan runs directly after the sort.
    """
    sorted_df = _range_partition_and_sort(df, order_by, copies).withColumn(
        "_value", value
    )
    local_scan = F.arrow_udf(
        scan_fn, sorted_df.schema["_value"].dataType
    ).asNondeterministic()("_value")
    scanned_df = sorted_df.withColumns(
        {"_within": local_scan, "_place": F.monotonically_increasing_id()}
    )
    if keep is None:
        partitioned_df = output_df = materialize(scanned_df.drop("_value"))
    else:
        row = F.when(keep, F.struct(*df.columns, "_within")).alias("_row")
        partitioned_df = materialize(scanned_df.select("_slice", "_value", row))
        value = F.col("_value")
        output_df = partitioned_df.filter(F.col("_row._within").isNotNull()).select(
            "_slice", "_row.*"
        )

    # One row per shuffle partition, regardless of data size.
    summaries = partitioned_df.groupBy("_slice").agg(
        agg_fn(value, F.col("_place")).alias("_summary")
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        agg_fn(F.col("_summary"), F.col("_slice"))
        .over(preceding_window)
        .alias("_carried")
    )
    return output_df.join(F.broadcast(summaries.select("_slice", carry)), "_slice")
