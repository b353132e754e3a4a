"""SparkSession setup for the CLI, and utilities that work with any session."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings affect performance only; results do not depend on them.
DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.ui.enabled": "false",
}

# Target compressed input size per task. The data expands about 20x in a hash table or a sort.
TASK_BYTES = 16 << 20

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark ignores initialPartitionNum unless both of these are enabled.
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shelflift").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def tune_partitioning(spark: SparkSession, table_bytes: int) -> None:
    """Cap partition sizes and scale the partition count with table size. No-op for small tables.

    The settings are not restored, because results are evaluated lazily after a job returns.
    Smaller partition sizes and higher partition counts already set on the session are preserved.
    """
    if table_bytes <= TASK_BYTES:
        return
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in _PARTITION_SIZE_KEYS:
        spark.conf.set(key, min(parse_bytes(spark.conf.get(key)), TASK_BYTES))
    # Shuffle data compresses worse than columnar files. AQE coalesces any small partitions.
    num_partitions = 2 * table_bytes // TASK_BYTES
    if num_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)
        if not all(
            spark.conf.get(flag).lower() == "true" for flag in _AQE_COALESCE_KEYS
        ):
            spark.conf.set("spark.sql.shuffle.partitions", num_partitions)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame (total file size for a table scan)."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so none is left running.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns)
