"""Pipeline that turns raw documents into a packed training corpus.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage
except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.llm.corpus import filter_training_rows, repartition_if_small, read_table
from shelflift.llm.jaccard import drop_near_duplicates
from shelflift.llm.language import fit_language_model, filter_known_languages
from shelflift.llm.packing import packing_manifest
from shelflift.llm.quality_classifier import fit_quality_classifier, filter_by_quality
from shelflift.llm.secret_scan import redact_secrets
from shelflift.sources.scratch import materialize, materialize_with_cleanup


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keeps all rows if there are no labels."""
    labels = filter_training_rows(read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, fit_quality_classifier(docs, labels))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, and fill in a missing ``lang``."""
    return filter_known_languages(docs, fit_language_model(filter_training_rows(docs)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingles, 0.8 similarity), keeping each group's smallest id."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("language_id", drop_unknown_languages),
    ("jaccard_join", drop_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, repartition_if_small(docs), sf_dir))
        return STAGES[-1][1](spark, repartition_if_small(docs), sf_dir)

    return materialize_with_cleanup(spark, run_stages)
