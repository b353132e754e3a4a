"""Read corpus tables and select documents for model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.session import estimate_size_bytes
from shelflift.sources.files import child

_FOLDS = 5
_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(child(corpus_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if needed for parallel text processing."""
    return repartition_if_small(read_table(spark, corpus_dir, "documents"))


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition stored documents that fit in one input split. Larger tables are unchanged.

    Processing text is far slower than reading it, and a single row group would use only one core.
    """
    spark = documents.sparkSession
    size_bytes = estimate_size_bytes(documents)
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if (
        num_partitions < 2
        or size_bytes
        > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        return documents
    return documents.repartition(num_partitions, "doc_id").sortWithinPartitions(
        "doc_id"
    )


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout excluded from training; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is non-null and not held out."""
    return df.filter(~is_held_out())


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows of ``doc_id``, ``text`` and ``quality`` by hash.

    Null ids and null labels are dropped, and multiple labels for one id are averaged. The ids are
    sampled first, so only the sampled texts are shuffled.
    """
    hash_order = F.xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(*hash_order)
        .limit(max_rows)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.distinct().orderBy(*hash_order, "text").limit(max_rows)
