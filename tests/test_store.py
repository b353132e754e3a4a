"""Test that store commits are atomic and never delete files."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelflift.session import create_literal_df
from shelflift.sources.scratch import shared_folder, staged
from shelflift.sources.store import ConcurrentWriteError, Store
from tests.support import index_by_key, collect_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def ids(df):
    return sorted(row["id"] for row in collect_rows(df))


def test_failed_transaction_commits_nothing(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5))
        txn.marks["done"] = True
        assert ids(txn.read("a")) == [0, 1, 2, 3, 4]
        raise ZeroDivisionError
    reopened_store = Store(spark, store.root)
    assert ids(reopened_store.read("a")) == [0, 1]
    assert not reopened_store.has("b")
    assert reopened_store.snapshot().marks == {}


def test_replace_does_not_affect_existing_readers_or_unrelated_files(spark, store):
    unrelated_file = Path(store.root, "notes.txt")
    unrelated_file.write_text("keep me")
    with store.change() as txn:
        txn.replace("a", spark.range(2))
    old_df = store.read("a")
    old_dirs = store.snapshot().folders("a")
    with store.change() as txn:
        txn.replace("a", spark.range(7, 9))
    assert (ids(old_df), ids(store.read("a"))) == ([0, 1], [7, 8])
    assert unrelated_file.exists()
    assert store.superseded() == [f"{store.root}/_manifests/00000001.json", *old_dirs]


def test_append_resolves_columns_by_name_and_individual_files_can_be_removed(
    spark, store
):
    month = F.col("month")
    with store.change() as txn:
        initial_rows = [(1, 202401), (2, 202402), (3, None)]
        txn.replace(
            "a", create_literal_df(spark, initial_rows, "id int, month int"), month
        )
        january_dirs = txn.folders("a", [202401])
        february_dirs = txn.folders("a", [202402])
        new_df = create_literal_df(spark, [(202402, 4)], "month int, id int")
        assert ids(txn.take_out("a", spark.range(2, 3), [202401, 202402])) == [2]
        txn.append("a", new_df, month)
        with pytest.raises(ValueError, match="has the columns"):
            txn.append("a", spark.range(1))
    snapshot = store.snapshot()
    assert ids(snapshot.read("a")) == [1, 3, 4]
    assert ids(snapshot.read("a", [202402])) == [4]
    assert snapshot.folders("a", [202401]) == january_dirs
    assert store.superseded() == february_dirs


def test_small_appends_are_compacted_per_partition(spark, store, monkeypatch):
    monkeypatch.setattr("shelflift.sources.store.FOLDERS_PER_MERGE", 3)
    with store.change() as txn:
        txn.append("a", spark.range(-1, 0), partition=202401)
        january_dirs = txn.folders("a")
        for i in range(7):
            txn.append("a", spark.range(i, i + 1), partition=202402)
    snapshot = store.snapshot()
    assert ids(snapshot.read("a", [202402])) == list(range(7))
    assert len(snapshot.folders("a", [202402])) == 3
    assert snapshot.folders("a", [202401]) == january_dirs


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        assert ids(staged_df) == [0, 1, 2]
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_file.is_relative_to(urlparse(shared_folder(spark)).path)
    assert not staged_file.exists()


def test_concurrent_transactions_merge_unless_they_write_the_same_table(spark, store):
    with store.change() as outer_txn:
        outer_txn.replace("a", spark.range(1))
        with Store(spark, store.root).change() as inner_txn:
            inner_txn.replace("b", spark.range(2))
    assert store.snapshot().tables.keys() == {"a", "b"}

    with pytest.raises(ConcurrentWriteError), store.change() as outer_txn:
        outer_txn.replace("a", spark.range(3))
        with Store(spark, store.root).change() as inner_txn:
            inner_txn.replace("a", spark.range(4))
    assert ids(store.read("a")) == [0, 1, 2, 3]


def test_latest_manifest_is_found_with_or_without_older_manifests(store):
    for i in range(11):
        with store.change() as txn:
            assert txn.marks.get("number", -1) == i - 1
            txn.marks["number"] = i
    for manifest in store.superseded():
        Path(manifest).unlink()
    assert store.snapshot().marks == {"number": 10}


TEXTS = st.none() | st.text(st.sampled_from(',"\\\r\n\t #;aé🧺﻿ '), max_size=6)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=150, max_size=200))
def test_csv_export_round_trips_special_characters(spark, texts):
    rows = [(first, row_id, last) for row_id, (first, last) in enumerate(texts)]
    store = Store(spark)
    with store.change() as txn:
        txn.export(
            "texts", create_literal_df(spark, rows, "first string, id int, last string")
        )
    actual = index_by_key(store.read("texts"), "id")
    assert {row_id: (row["first"], row["last"]) for row_id, row in actual.items()} == {
        row_id: (first or None, last or None) for first, row_id, last in rows
    }


def test_report_export_does_not_overwrite_unrelated_files(spark, store):
    unrelated_file = Path(store.root, "reports", "a", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError), store.change() as txn:
        txn.export("a", spark.range(2))
    assert unrelated_file.exists()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
