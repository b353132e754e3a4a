"""Test the pipeline on a corpus seeded with low-quality documents, duplicates and a fake secret."""

import zlib

import numpy as np

import corpus_pipeline
from shelflift.llm.corpus import read_table
from shelflift.llm.tokenizing import load_tokenizer
from shelflift.session import run_concurrently
from shelflift.sources.scratch import materialize
from tests.llm.support import generate_text, write_corpus
from tests.support import index_by_key

CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
    for doc_id in range(100, 115)
}
EDGE_CASE_DOCS = {
    200: "12, 34. 56 78.",
    201: CLEAN_DOCS[1],
    202: CLEAN_DOCS[2] + " Thed aner.",
    203: f'{generate_text(203, 80)} token = "{"0123abcd" * 5}" {generate_text(204, 80)}',
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | EDGE_CASE_DOCS
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en" if doc_id else None, "web", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id not in LOW_QUALITY_DOCS)) for doc_id in texts],
    )
    docs_df = read_table(spark, corpus_dir, "documents")
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(index_by_key(docs_df, "doc_id"))

    quality_filtered, lang_filtered, deduplicated, masked, packed = stage_outputs
    assert quality_filtered.keys() == texts.keys() - LOW_QUALITY_DOCS.keys()
    assert (
        quality_filtered.keys() - lang_filtered.keys(),
        lang_filtered[0]["lang"],
    ) == ({200}, "en")
    assert lang_filtered.keys() - deduplicated.keys() == {201, 202}
    assert [
        doc_id for doc_id in deduplicated if masked[doc_id] != deduplicated[doc_id]
    ] == [203]
    masked_text = EDGE_CASE_DOCS[203].replace("0123abcd" * 5, "[SECRET]")
    assert masked[203] == deduplicated[203] | {
        "text": masked_text,
        "n_chars": len(masked_text),
    }
    assert packed.keys() == masked.keys()
    token_ids = load_tokenizer().encode(masked_text, add_special_tokens=False).ids
    assert packed[203]["ids_crc32"] == zlib.crc32(
        np.array([*token_ids, 0], "<u4").tobytes()
    )


def test_every_stage_handles_edge_cases_and_keeps_valid_document(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus, "documents")

    def make_stage_task(stage):
        return lambda: stage(spark, docs_df, odd_corpus).toArrow()["doc_id"].to_pylist()

    for doc_ids in run_concurrently(
        spark, *(make_stage_task(stage) for _, stage in corpus_pipeline.STAGES)
    ):
        assert doc_ids.count(9) >= 1


def test_empty_corpus_produces_empty_output(spark, no_corpus):
    packed_df = corpus_pipeline.run(spark, no_corpus)
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
