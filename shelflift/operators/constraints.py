"""Queries that find violations of the constraints a database would enforce on insert."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.operators.screening import is_too_large, is_too_long, numeric_types
from shelflift.schemas import TableSpec


class ConstraintViolation(ValueError):
    """Raised when rows violate warehouse constraints. ``counts`` has the count per violation."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        self.counts = dict(counts)
        super().__init__(
            "; ".join(f"{name}: {count}" for name, count in sorted(counts.items()))
        )


class Constraints(NamedTuple):
    """The constraints that a table's ``rows`` must satisfy.

    Each column in ``keys`` must be unique and non-null, and ``required`` columns must be non-null.
    ``references`` maps each foreign key to its parent table, which has a key of the same name.
    """

    rows: DataFrame
    keys: Sequence[str]
    required: Sequence[str] = ()
    references: Mapping[str, str] = {}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys with ``row_count`` and ``version_count`` (distinct rows)."""
    versions = df.filter(F.col(key).isNotNull()).groupBy(*df.columns).count()
    counts = versions.groupBy(key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    )
    return counts.filter(F.col("row_count") > 1)


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` for every column in one scan."""
    non_null_counts = df.agg(
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in df.columns),
    )
    return non_null_counts.unpivot(
        "row_count", df.columns, "column_name", "filled"
    ).select(
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
    )


def find_oversized_values(df: DataFrame, target: TableSpec, row_id: str) -> DataFrame:
    """Return one row per value that is too long or too large for its column in ``target``."""
    source_types = {field.name: field.dataType for field in df.schema}
    checks = [
        (name, "too_long", is_too_long(name, limit), F.length(name))
        for name, limit in target.limits.items()
    ] + [
        (name, "too_large", is_too_large(name, target_type), F.lit(None).cast("int"))
        for name, target_type in numeric_types(target).items()
        if source_types[name] != target_type
    ]
    violations = [
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(problem).alias("problem"),
                length.alias("text_length"),
            ),
        )
        for name, problem, condition, length in checks
    ]
    invalid_df = df.filter(F.coalesce(*violations).isNotNull())
    return invalid_df.select(
        F.col(row_id).cast("string").alias("row_id"),
        F.inline(F.array_compact(F.array(*violations))),
    ).distinct()


def enforce_constraints(tables: Mapping[str, Constraints]) -> None:
    """Check all constraints in one scan per table and raise a single error listing any violations.

    Integer keys are packed into 64-bit bitmaps, which keeps the shuffle small for dense keys.
    """
    is_owner_row = F.col("table") == F.col("owner")
    bitmaps = (
        union_all(_key_values(name, table) for name, table in tables.items())
        .groupBy("owner", "column", "slot")
        .agg(
            F.count_if(is_owner_row).alias("rows"),
            F.bit_or(F.when(is_owner_row, F.col("bit")).otherwise(0)).alias("held"),
            F.bit_or("bit").alias("used"),
        )
    )
    summary_df = bitmaps.groupBy("owner", "column").agg(
        F.expr("sum(rows) FILTER (WHERE slot IS NULL)"),
        F.expr("sum(rows - bit_count(held)) FILTER (WHERE slot IS NOT NULL)"),
        F.expr("sum(bit_count(used & ~held))"),
    )
    counts = {}
    for owner, column, nulls, duplicates, orphans in summary_df.collect():
        counts |= {
            f"{owner}.{column} is null": nulls,
            f"{owner}.{column} repeats": duplicates,
        }
        for name, table in tables.items():
            if table.references.get(column) == owner:
                counts[f"{name}.{column} is not in {owner}"] = orphans
    if violations := {name: count for name, count in counts.items() if count}:
        raise ConstraintViolation(violations)


def _key_values(name: str, table: Constraints) -> DataFrame:
    """Return one row per value to check, tagged with the table that must contain it (``owner``)."""
    dtypes = dict(table.rows.dtypes)

    def build_entry(column: str, owner: str) -> Column:
        slot, bit = column, "1L"
        if dtypes[column] in ("int", "bigint"):
            slot = f"shiftright({column}, 6)"
            bit = f"shiftleft(1L, int({column} & 63))"
        return F.expr(
            f"struct('{name}' AS `table`, '{owner}' AS owner, '{column}' AS `column`,"
            f" string({slot}) AS slot, {bit} AS bit)"
        )

    entries = [build_entry(key, name) for key in table.keys]
    for column in set(table.required) - set(table.keys):
        entries.append(F.when(F.col(column).isNull(), build_entry(column, name)))
    for column, parent in table.references.items():
        entries.append(F.when(F.col(column).isNotNull(), build_entry(column, parent)))
    return table.rows.select(F.inline(F.array(*entries))).filter(
        F.col("owner").isNotNull()
    )
