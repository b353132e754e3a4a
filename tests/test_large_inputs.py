"""Test shuffle volume and task sizing by forcing large-input query plans on small tables."""

import re
import uuid

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelflift import jobs
from shelflift.operators import joins
from shelflift.operators.joins import (
    bloom_filtered_join,
    split_by_bloom_filter,
    collapse_hot_key_duplicates,
)
from shelflift.operators.ordering import number_rows
from shelflift.session import get_shuffle_partitions
from shelflift.sources import scratch
from shelflift.sources.csv_files import write_csv
from shelflift.sources.sales import Sales
from shelflift.sources.store import Store
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same,
    customers,
    make_delivery,
    make_purchase,
    session_with,
    write_inputs,
)

NUM_ROWS = 20_000


@pytest.fixture
def large(spark):
    return session_with(spark, LARGE_INPUT_CONF)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("inputs"),
        purchases=[make_purchase(i, f"c{i % 200}") for i in range(NUM_ROWS)],
        customers=customers(*(f"c{i}" for i in range(199))),
        purchase_feed=[
            make_delivery(i, make_purchase(i * 300, amount=7)) for i in range(99)
        ],
    )


def measure_shuffle_records_per_row(spark, action) -> float:
    """Run ``action`` and return its shuffle write record count divided by ``NUM_ROWS``."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in job_infos for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    attempts = map(scala_sc.statusStore().lastStageAttempt, tracked_stage_ids)
    return sum(attempt.shuffleWriteRecords() for attempt in attempts) / NUM_ROWS


def test_export_copies_report_unchanged_using_string_columns(
    large, tmp_path, monkeypatch
):
    written_dtypes = []

    def spy_write_csv(df, *args, **kwargs):
        written_dtypes.append({dtype for _, dtype in df.dtypes})
        write_csv(df, *args, **kwargs)

    monkeypatch.setattr("shelflift.sources.store.write_csv", spy_write_csv)
    exprs = (
        "1.50 AS price",
        "1e-7 AS share",
        "timestamp_ntz'2024-03-10 02:30' AS at",
        "'' AS note",
    )
    report_df = large.range(1, numPartitions=1).selectExpr(*exprs)
    with Store(large, str(tmp_path)).change() as txn:
        txn.export("a", report_df.withColumn("name", F.lit(' "a",\nb ')))
    first, second = (file.read_bytes() for file in tmp_path.rglob("*.csv"))
    assert first == second
    assert written_dtypes[-1] == {"string"}


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_bloom_filtered_join_matches_plain_join_with_null_and_duplicate_keys(
    large, how
):
    left_df = large.range(3_000).selectExpr("nullif(id % 2000, 7) AS key", "id")
    right_df = large.range(900).selectExpr(
        "int(nullif(id % 800 * 3, 9)) AS key", "id AS value"
    )
    assert_same(
        bloom_filtered_join(left_df, right_df, "key", how),
        left_df.join(right_df, "key", how),
    )


def test_saturated_bloom_filter_has_no_false_negatives(large, monkeypatch):
    monkeypatch.setattr("shelflift.operators.joins._MOST_CHUNKS", 1)
    candidates_df, unmatched_df = split_by_bloom_filter(
        large.range(NUM_ROWS), large.range(0, NUM_ROWS, 2), "id"
    )
    assert candidates_df.count() + unmatched_df.count() == NUM_ROWS
    assert unmatched_df.filter("id % 2 = 0").isEmpty()


def test_partition_count_increases_only_for_large_tables(large, inputs, monkeypatch):
    original_conf = large.conf.getAll
    Sales.from_folder(large, inputs).purchases()
    assert large.conf.getAll == original_conf

    monkeypatch.setattr("shelflift.session.TASK_BYTES", 16_384)
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    purchases_df = Sales.from_folder(large, inputs).purchases()
    partition_sizes = [
        row["count"]
        for row in purchases_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 8
    assert large.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1024"


def test_register_views_scales_partitions_to_table_size(spark, large, monkeypatch):
    with Store(spark).change() as txn:
        txn.replace("numbers", spark.range(NUM_ROWS))
    monkeypatch.setattr("shelflift.session.TASK_BYTES", 4_096)
    Store(large, txn.root).register_views(["numbers"])
    assert get_shuffle_partitions(large) > 20
    assert large.table("numbers").rdd.getNumPartitions() > 10


def test_verification_shuffles_purchases_only_to_deduplicate_sort_and_count(
    large, inputs
):
    job = jobs.stream_exposure_verification
    assert 3 <= measure_shuffle_records_per_row(large, lambda: job(large, inputs)) < 3.5


def test_hot_key_duplicates_are_collapsed_before_shuffle(large):
    collapsed_df = collapse_hot_key_duplicates(
        large.range(NUM_ROWS).selectExpr("if(id % 2 = 0, 0, id) AS id"), "id"
    )
    assert [row.copies for row in collapsed_df.filter("id = 0").collect()] == [
        NUM_ROWS // 2
    ]
    assert collapsed_df.agg(F.sum("copies")).first()[0] == NUM_ROWS


def test_large_batch_is_written_without_extra_shuffle(large, small):
    row_count = Sales.from_folder(large, small).purchases().count()
    shuffles_per_row = (
        measure_shuffle_records_per_row(
            large, lambda: jobs.stream_fact_ingest(large, small)
        )
        * NUM_ROWS
        / row_count
    )
    assert 1 <= shuffles_per_row < 4.9


def read_parquet_columns(path) -> set[str]:
    return {
        name
        for file in path.rglob("part-*.parquet")
        for name in pq.read_schema(file).names
    }


def test_scoring_stream_retains_model_but_not_training_data(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "shelflift.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    jobs.stream_exposure_scoring(spark, small)
    assert read_parquet_columns(tmp_path) & {"coefficient", "age"} == {"coefficient"}


def test_lookback_deduplicates_and_sorts_purchases_in_same_shuffle(large, inputs):
    job = jobs.lookback_last_touch
    assert (
        1
        <= measure_shuffle_records_per_row(large, lambda: job(large, inputs).toArrow())
        < 3.5
    )


def test_number_rows_staging_files_are_smaller_than_default_parquet(
    large, small, tmp_path
):
    numbered_df = number_rows(
        Sales.from_folder(large, small).purchases(), ["transaction_id"], "key"
    )
    numbered_df.write.parquet(baseline_path := str(tmp_path / "plain"))
    staged_bytes, baseline_bytes = (
        large.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
        for files in (numbered_df.inputFiles(), baseline_path)
    )
    assert staged_bytes < 0.85 * baseline_bytes


def test_semi_join_summary_matches_plain_semi_join(large):
    left_df = large.range(3_000).selectExpr("nullif(id % 2000, 7) AS key", "id")
    right_df = large.range(900).selectExpr(
        "nullif(id % 800 * 3, 9) AS key", "id AS value"
    )
    assert_same(
        joins.semi_join_summary(left_df, right_df, "key"),
        left_df.join(right_df, "key", "semi"),
    )


@pytest.fixture
def customer_joins(spark, inputs, monkeypatch, capsys):
    """Capture the strategies a job uses to join a customers file below the broadcast threshold."""
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"})
    materialise = scratch._through_parquet

    def explain_and_materialise(df, *args):
        df.explain()
        return materialise(df, *args)

    def get_join_strategies(job) -> set[str]:
        job(session, inputs).explain()
        return set(re.findall(r"(\w+Join) \[customer_id", capsys.readouterr().out))

    monkeypatch.setattr(scratch, "_through_parquet", explain_and_materialise)
    return get_join_strategies


def test_bootstrap_uses_sort_merge_join_for_customers(customer_joins):
    assert customer_joins(jobs.bootstrap_lift_interval) == {"SortMergeJoin"}
