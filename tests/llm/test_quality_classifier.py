"""Test the byte-level quality classifier's gradients, input coverage and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from shelflift.llm import queries
from shelflift.llm.corpus import labelled_sample
from shelflift.llm.quality_classifier import ByteNetwork, fit_quality_classifier
from shelflift.session import create_literal_df
from tests.llm.support import create_documents_df, generate_text, read_table_rows
from tests.support import index_by_key, column

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return ByteNetwork(
        *(w + rng.normal(0, 0.1, w.shape) for w in ByteNetwork.untrained(rng))
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    chunks = rng.integers(256, size=(3, 128))
    labels = np.array([1, 0, 1])
    texts = pa.array([chunk.astype(np.uint8).tobytes() for chunk in chunks])
    deltas = [1e-4 * rng.normal(size=weights.shape) for weights in network]

    def compute_loss(sign):
        perturbed = ByteNetwork(
            *(w + sign * delta for w, delta in zip(network, deltas, strict=True))
        )
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()

    gradient_delta_pairs = zip(network.gradients(chunks, labels), deltas, strict=True)
    predicted_change = sum(
        (gradient * delta).sum() for gradient, delta in gradient_delta_pairs
    )
    assert predicted_change == pytest.approx(
        (compute_loss(1) - compute_loss(-1)) / 2, rel=0.02
    )


def test_score_uses_full_text_and_ignores_other_texts_in_batch(network):
    baseline = "a" * 1000
    variants = [
        baseline[:pos] + "#" + baseline[pos + 1 :]
        for pos in (0, 119, 127, 128, 500, 999)
    ]
    scores = network.probabilities(pa.array([baseline, "", "short", *variants]))
    assert (np.abs(scores[3:] - scores[0]) > 1e-6).all()
    unbatched_scores = [
        network.probabilities(pa.array([text]))[0] for text in (baseline, "", "short")
    ]
    assert scores[:3] == pytest.approx(unbatched_scores)


def test_sample_respects_limit_and_excludes_unlabelled_documents(spark):
    docs_df = create_documents_df(spark, map(str, range(50)))
    label_rows = [
        (1, 0),
        (1, 1),
        (2, None),
        (3, 1),
        (None, 1),
        *((i, 1) for i in range(100, 200)),
    ]
    labels_df = create_literal_df(spark, label_rows, LABELS_SCHEMA)
    sample_df = labelled_sample(docs_df.union(docs_df), labels_df, 2)
    assert column(sample_df, "doc_id", "quality") == {1: 0.5, 3: 1}
    assert labelled_sample(docs_df, labels_df, 1).count() == 1


def test_training_does_not_depend_on_partitioning(spark):
    docs_df = create_documents_df(
        spark,
        [
            generate_text(i, 900).upper() if i % 2 else generate_text(i, 30)
            for i in range(20)
        ],
    )
    labels_df = create_literal_df(
        spark, [(i, 1 - i % 2) for i in range(20)], LABELS_SCHEMA
    )
    first_model, second_model = (
        fit_quality_classifier(docs_df.repartition(n), labels_df, steps=5)
        for n in (1, 5)
    )
    assert all(map(np.array_equal, first_model, second_model))


def test_held_out_recall_per_class_on_sample_corpus(spark, medium):
    actual = index_by_key(queries.document_quality_scores(spark, medium), "doc_id")
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in actual.values())
    held_out = [
        row
        for row in read_table_rows(medium, "labels")
        if actual[row["doc_id"]]["held_out"]
    ]
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        predictions = [
            actual[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)
