"""Stream from an input directory into a store with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from shelflift.functions import kernels
from shelflift.schemas import TableSpec
from shelflift.session import cached, create_empty_df, get_shuffle_partitions
from shelflift.sources.files import FileSystem, child
from shelflift.sources.inputs import resolve_table_path, stream_input
from shelflift.sources.sales import Sales
from shelflift.sources.store import Transaction, Store

# Deduplication state outgrows the heap, so use RocksDB with changelog checkpointing, which uploads
# only changes. Values set explicitly on the session take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_INPUT_BYTES_PER_PARTITION = 64 * 2**20

# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """A stream's approximate micro-batch size (``batch_bytes``) and trigger interval.

    With an ``interval`` such as '1 minute', the query runs until stopped. Without one, it
    processes the available files and terminates.
    """

    batch_bytes: int = 64 * 2**30
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated key would overload one
    task. To limit this skew, duplicates that arrive close together are first dropped map-side.
    """
    locally_deduped_df = stream_df.mapInArrow(
        partial(kernels.first_rows, keys=keys), stream_df.schema
    )
    return locally_deduped_df.dropDuplicates(keys)


class StreamRunner:
    """Stream one input table into the output ``store``, with static tables available in ``sales``."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        input_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ) -> None:
        self.sales = Sales.from_folder(spark, input_dir)
        self.store = Store(spark, output_dir)
        self._spark = spark
        self._spec = spec
        self._pace = pace
        self._path = resolve_table_path(spark, str(input_dir), spec)
        self._one_off = output_dir is None and pace.interval is None

    def rows(self) -> DataFrame:
        """Read the input table as a streaming DataFrame."""
        return stream_input(self._spark, self._path, self._spec, self._pace.batch_bytes)

    def distinct(
        self, *columns: Column | str, where: Column | None = None
    ) -> DataFrame:
        """Filter by ``where`` and deduplicate by key, returning the key and ``columns`` (or all)."""
        df = self.rows() if where is None else self.rows().filter(where)
        key = self._spec.key
        return deduplicate_stream(df.select(key, *columns) if columns else df, [key])

    def maintain(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], None],
        output_mode: str = "append",
    ) -> DataFrame:
        """Run ``process_batch`` on each micro-batch and return table ``name`` when the query ends.

        Each batch's writes are committed together with its batch ID. If Spark replays a committed
        batch after a restart, it is skipped, which makes the writes idempotent.
        """
        checkpoint_dir = child(self.store.root, "_streams", name)
        if self.store.has(name) and not FileSystem(self._spark, checkpoint_dir).exists(
            checkpoint_dir
        ):
            raise RuntimeError(
                f"without {checkpoint_dir}, rows already in {name} would count again"
            )
        interval = self._pace.interval
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(partial(self._deliver, name, process_batch))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _QUERY_START_LOCK, _override_conf(self._spark, self._stream_settings()):
            query = writer.start(checkpointLocation=checkpoint_dir)
        try:
            query.awaitTermination()
        finally:
            query.stop()

        if not self.store.has(name):
            # No input files yet. Process an empty batch to create the tables with their schemas.
            with self.store.change() as txn:
                process_batch(txn, create_empty_df(self._spark, stream_df.schema))
        return self.store.read(name)

    def _deliver(
        self,
        name: str,
        process_batch: Callable[[Transaction, DataFrame], None],
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        marker_key = f"{name}.batch"
        # Spark disables AQE to protect streaming state. A batch's writes are stateless and need
        # AQE to size their output files.
        aqe_conf = {_AQE_ENABLED_KEY: self._spark.conf.get(_AQE_ENABLED_KEY)}
        with cached(batch_df), self.store.change() as txn:
            # Streaming state advances only if the whole batch is evaluated exactly once. Force that
            # here, as ``process_batch`` may read it twice, have it optimised away or be skipped.
            batch_df.count()
            last_batch_id = txn.marks.get(marker_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the stream's checkpoint is older than {name} in {txn.root}"
                )
            if batch_id > last_batch_id:
                with _override_conf(batch_df.sparkSession, aqe_conf):
                    process_batch(txn, batch_df)
                txn.marks[marker_key] = batch_id

    def _stream_settings(self) -> dict[str, str]:
        spark = self._spark
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        if self._one_off:
            # The state partition count is fixed to the session's value on the first run. Only a
            # stream that will never be resumed can be sized from its current input.
            size_based_partitions = (
                FileSystem(spark, self._path).size(self._path)
                // _INPUT_BYTES_PER_PARTITION
            )
            target_partitions = max(
                size_based_partitions, spark.sparkContext.defaultParallelism
            )
            settings["spark.sql.shuffle.partitions"] = str(
                min(target_partitions, get_shuffle_partitions(spark))
            )
        return settings


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
