"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelflift.sources.files import TemporaryFolder, child

_STAGING_SCOPE: ContextVar[ExitStack | None] = ContextVar("open_stages", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelflift-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, shared_folder(spark)).path


def checkpoint(summary: DataFrame) -> DataFrame:
    """Checkpoint a summary so that downstream consumers do not each rescan the purchases."""
    shared_folder(summary.sparkSession)
    return summary.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a large result as Parquet, so it is computed once and reads can prune columns.

    The files are deleted when the enclosing ``freeing_stages`` block exits, or at application exit
    if there is no such block.
    """
    return _through_parquet(
        rows, _create_staging_folder(rows.sparkSession), compression
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate files it staged."""
    folder = _create_staging_folder(spark)
    with freeing_stages():
        return _through_parquet(compute(), folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so streams do not accumulate scratch files."""
    with freeing_stages():
        yield materialize(rows)


@contextmanager
def freeing_stages() -> Iterator[None]:
    """Delete all files staged within a ``with`` block or decorated function when it exits."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_STAGING_SCOPE.reset, _STAGING_SCOPE.set(cleanup_stack))
        yield


def _create_staging_folder(spark: SparkSession) -> str:
    folder = TemporaryFolder(spark, shared_folder(spark))
    if (cleanup_stack := _STAGING_SCOPE.get()) is not None:
        cleanup_stack.enter_context(closing(folder))
    return folder.path


def _through_parquet(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    path = child(folder, "rows")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
