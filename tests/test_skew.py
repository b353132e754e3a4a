"""Test that joins and global ordering stay exact while distributing skewed keys across tasks."""

import pytest
from pyspark.sql import functions as F

from shelflift.operators.joins import fits_broadcast, lookup_join
from shelflift.operators.ordering import (
    with_previous_non_null,
    number_rows,
    with_prefix_sum,
)
from shelflift.session import create_literal_df
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same,
    column,
    collect_rows,
    session_with,
)

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def large(spark):
    return session_with(
        spark, LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": "12"}
    )


@pytest.fixture(scope="module")
def skewed(large):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return large.range(NUM_ROWS).select(
        F.col("id").alias("transaction_id"), key.alias("key")
    )


@pytest.fixture(scope="module")
def table(large):
    return large.range(0, NUM_ROWS, 2).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(skewed, table, how):
    assert_same(lookup_join(skewed, table, "key", how), skewed.join(table, "key", how))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_handles_small_input_and_large_lookup_table(spark, how):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"})
    df = session.range(90).selectExpr(
        "id AS transaction_id", "nullif(id % 30, 7) AS key"
    )
    lookup_df = session.range(0, NUM_ROWS, 2).selectExpr(
        "id AS key", "id * 10 AS value"
    )
    assert fits_broadcast(df) and not fits_broadcast(lookup_df)
    assert_same(lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


def max_partition_rows(df) -> int:
    partition_counts_df = df.groupBy(F.spark_partition_id().alias("task")).count()
    return max(column(partition_counts_df, "task", "count").values())


def test_salted_lookup_distributes_hot_and_null_keys(skewed, table):
    assert max_partition_rows(lookup_join(skewed, table, "key")) < NUM_ROWS / 6


def test_salted_lookup_distributes_duplicate_rows(large, table):
    skewed_id = F.expr("if(id % 3 = 0, 0, id)")
    df = large.range(NUM_ROWS, numPartitions=24)
    duplicated_df = df.select(skewed_id.alias("transaction_id"), skewed_id.alias("key"))
    assert max_partition_rows(lookup_join(duplicated_df, table, "key")) < NUM_ROWS / 6


def test_only_tables_within_the_threshold_are_broadcast(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.range(1_000), row_count=10**9)


def test_small_file_with_high_row_count_is_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "constant")
    spark.range(2_000_000, numPartitions=1).select(F.lit(7).alias("key")).write.parquet(
        path
    )
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"})
    assert (
        sum(file.stat().st_size for file in (tmp_path / "constant").iterdir()) < 100_000
    )
    assert not fits_broadcast(session.read.parquet(path))


def test_few_rows_with_large_arrays_are_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "arrays")
    long_array = "flatten(array_repeat(sequence(0L, 999L), 10)) AS numbers"
    spark.range(9, numPartitions=1).selectExpr(long_array).write.parquet(path)
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"})
    assert not fits_broadcast(session.read.parquet(path))


def test_rows_are_numbered_without_gaps_in_code_point_order(large):
    names = ["", "B", "a", "ｚ", "🧺", *(f"n{i}" for i in range(500))]
    df = create_literal_df(large, zip(names), "name string").repartition(5)
    row_numbers = column(
        number_rows(df, ["name"], "number", after=40), "name", "number"
    )
    assert row_numbers == {
        name: row_number for row_number, name in enumerate(sorted(names), start=41)
    }


def test_running_aggregates_propagate_across_all_null_partitions(large):
    df = large.range(2_000).repartition(3)
    sparse_col = F.when(F.col("id").isin(5, 1_500), F.col("id"))
    result_df = with_previous_non_null(
        with_prefix_sum(df, ["id"], sparse_col, "total"), ["id"], sparse_col, "latest"
    )
    for row in collect_rows(result_df):
        preceding = [value for value in (5, 1_500) if value < row["id"]]
        assert (row["total"], row["latest"]) == (
            sum(preceding),
            max(preceding, default=None),
        )
