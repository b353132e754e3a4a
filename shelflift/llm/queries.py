"""Queries that run each operator on a full table in a corpus folder and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.llm.bpe import round_trip
from shelflift.llm.corpus import (
    filter_training_rows,
    is_held_out,
    read_documents,
    read_table,
)
from shelflift.llm.jaccard import jaccard_components
from shelflift.llm.language import fit_language_model, identify_languages
from shelflift.llm.licenses import scan_licenses
from shelflift.llm.packing import packing_manifest
from shelflift.llm.quality_classifier import fit_quality_classifier, score_quality
from shelflift.llm.quality_rules import apply_quality_rules, fit_line_model
from shelflift.llm.top_k import quantize, top_k
from shelflift.llm.warc import parse_page_id, read_warc, write_warc
from shelflift.sources.files import child
from shelflift.sources.scratch import create_scratch_folder


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece in 2,048-token sequences."""
    return packing_manifest(read_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors_df = quantize(read_table(spark, folder, "embeddings"))
    return top_k(vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return jaccard_components(read_documents(spark, folder), words=4, threshold=0.85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on the training split."""
    model = fit_language_model(filter_training_rows(read_documents(spark, folder)))
    predictions_df = identify_languages(_read_texts(spark, folder), model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a classifier fitted on the training split."""
    texts_df = _read_texts(spark, folder)
    network = fit_quality_classifier(
        texts_df, filter_training_rows(read_table(spark, folder, "labels"))
    )
    scored_df = score_quality(texts_df, network)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return round_trip(_read_texts(spark, folder)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and ``kept`` flag."""
    texts_df = _read_texts(spark, folder)
    model = fit_line_model(
        texts_df, filter_training_rows(read_table(spark, folder, "labels"))
    )
    return apply_quality_rules(texts_df, model).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in scratch space and read the record metadata back."""
    archive_dir = child(create_scratch_folder(spark), "archives")
    write_warc(read_table(spark, folder, "pages"), archive_dir)
    error_message = F.concat_ws(
        " ", "error", F.lit("at byte"), "offset", F.lit("of"), "archive"
    )
    assert_no_error = F.assert_true(F.col("error").isNull(), error_message).isNull()
    return (
        read_warc(spark, archive_dir)
        .filter(assert_no_error)
        .select(
            parse_page_id("record_id").alias("page_id"),
            "payload_bytes",
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            parse_page_id("refers_to").alias("refers_to"),
        )
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document as comma-separated identifiers."""
    return scan_licenses(_read_texts(spark, folder)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "whole_text",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")
