"""Test that streaming results match batch results regardless of arrival order or failure point."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from shelflift import jobs
from shelflift.sources.files import FileSystem
from shelflift.sources.store import Store
from shelflift.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    make_purchase,
    collect_rows,
    run_sql,
    write_inputs,
)

ONE_FILE_PER_TRIGGER = TriggerConfig(batch_bytes=1)

STREAMS = [
    "stream_campaign_daily_revenue",
    "stream_exposure_share",
    "stream_exposure_verification",
    "stream_fact_ingest",
    "stream_feed_upsert",
    "stream_lift_monitor",
    "stream_linear_mta",
]


@pytest.fixture(scope="module")
def survivors(spark, tmp_path_factory):
    """Run each stream on three shuffled batches and return futures of (input dir, store, result).

    The second micro-batch fails once before its outputs are committed and once just after.
    """
    crash_points = {}
    original_create_text = FileSystem.create_text

    def create_text_or_crash(fs, path, text):
        crash_point = crash_points.pop(Path(path).parents[1], None)
        if crash_point != "before":
            original_create_text(fs, path, text)
        if crash_point:
            raise OSError(f"crashed {crash_point} publishing")

    def run_with_crashes(name, base_dir):
        tables = generate_edge_case_tables()
        output_dir = base_dir / "out"
        streaming_tables = "purchases", "purchase_feed", "ad_impressions"
        streaming_rows = {table: tables.pop(table) for table in streaming_tables}
        for rows in streaming_rows.values():
            random.Random(3).shuffle(rows)
        initial_rows = {table: rows[::3] for table, rows in streaming_rows.items()}
        input_dir = write_inputs(base_dir / "in", **tables, **initial_rows)

        def run_stream():
            return getattr(jobs, name)(
                spark, input_dir, str(output_dir), pace=ONE_FILE_PER_TRIGGER
            )

        run_stream()
        for batch_index in (1, 2):
            for table, rows in streaming_rows.items():
                add_file(input_dir, table, rows[batch_index::3])
        for crash_point in ("before", "after"):
            crash_points[output_dir] = crash_point
            with pytest.raises(StreamingQueryException, match=f"crashed {crash_point}"):
                run_stream()
        return input_dir, Store(spark, str(output_dir)), run_stream().toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(FileSystem, "create_text", create_text_or_crash)
        return {
            name: pool.submit(run_with_crashes, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


def test_every_streamed_purchase_is_stored_or_quarantined_exactly_once(survivors):
    input_dir, store, fact_table = survivors["stream_fact_ingest"].result()
    quarantined_count = store.read("fact_streamed_purchases_quarantine").count()
    purchases = run_sql(input_dir, "SELECT DISTINCT * FROM purchases")
    assert fact_table.num_rows + quarantined_count == purchases.num_rows


def test_every_streamed_delivery_is_counted_or_quarantined_exactly_once(survivors):
    input_dir, store, table = survivors["stream_feed_upsert"].result()
    quarantined_count = store.read("newest_deliveries_quarantine").count()
    delivery_count = sum(table["deliveries"].to_pylist())
    assert (
        delivery_count + quarantined_count
        == run_sql(input_dir, "FROM purchase_feed").num_rows
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "purchases.parquet").mkdir()
    assert jobs.stream_exposure_share(spark, str(tmp_path)).isEmpty()


def test_state_advances_even_if_a_batch_cannot_change_the_result(spark, tmp_path):
    inputs_without_campaigns = write_inputs(
        tmp_path, purchases=[make_purchase(1, campaign="A")]
    )
    assert jobs.stream_campaign_daily_revenue(spark, inputs_without_campaigns).isEmpty()


def test_stream_raises_when_output_table_exists_without_checkpoint(spark, empty):
    store = Store(spark)
    with store.change() as txn:
        txn.replace("newest_deliveries", spark.range(1))
    with pytest.raises(RuntimeError, match="would count again"):
        jobs.stream_feed_upsert(spark, empty, store.root)


def test_running_stream_ingests_new_files_and_preserves_session_conf(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    store = Store(spark, str(tmp_path / "out"))
    session = spark.newSession()
    original_conf = session.conf.getAll

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 300
        while store.snapshot().marks.get("exposure_share.batch", -1) < batch_id:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="1 second")
        future = pool.submit(
            jobs.stream_exposure_share, session, input_dir, store.root, pace=trigger
        )
        try:
            wait_for_batch(0)
            add_file(
                input_dir,
                "purchases",
                [make_purchase(1), make_purchase(2, campaign="A")],
            )
            wait_for_batch(1)
        finally:
            for query in session.streams.active:
                query.stop()
    assert [row["exposed_share"] for row in collect_rows(future.result())] == [0.5] * 7
    assert session.conf.getAll == original_conf
