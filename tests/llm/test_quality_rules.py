"""Test count-based quality rules and CRF line labelling against brute-force results."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from shelflift.llm import queries
from shelflift.llm.crf import ChainModel
from shelflift.llm.quality_rules import apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import index_by_key

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([6, 0, 1, 5])
    model = ChainModel(rng.normal(size=3), rng.normal(0, 2, (2, 2)))
    features = rng.normal(size=(lengths.sum(), 3))
    expected_labels, expected_marginals = [], []
    for scores in np.split(features @ model.weights, lengths.cumsum()[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(scores))), int)
        path_weights = np.exp(
            [
                p @ scores + sum(model.transitions[pair] for pair in pairwise(p))
                for p in paths
            ]
        )
        expected_labels += paths[path_weights.argmax()].tolist()
        expected_marginals += (path_weights @ paths / path_weights.sum()).tolist()
    assert model.viterbi(features, lengths).tolist() == expected_labels
    assert model.expectations(features, lengths)[0] == pytest.approx(expected_marginals)


def test_fitted_crf_outperforms_pointwise_baseline_on_noisy_features():
    rng = np.random.default_rng(0)
    lengths = np.full(50, 40)
    states = rng.integers(2, size=200).repeat(10)
    features = (2 * states - 1 + rng.normal(0, 1.2, len(states)))[:, None]
    model = ChainModel(np.zeros(1), np.zeros((2, 2))).refit(features, lengths, states)
    assert np.mean((features[:, 0] > 0) == states) < 0.82
    assert np.mean(model.viterbi(features, lengths) == states) > 0.9


def test_edge_case_counts_match_brute_force(spark):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        f"{ngram}\n{ngram}\r\n \n \n{ngram}",
        "x " * 8,
        "x " * 9,
        "<a> & $|#",
    ]
    texts += [
        " ".join([*"abcdefghi", *map(str, range(n)), *"abcdefghi"]) for n in (41, 42)
    ]
    actual = index_by_key(
        apply_quality_rules(create_documents_df(spark, texts)), "doc_id"
    )
    assert [
        tuple(map(actual[doc_id].get, COUNT_COLUMNS)) for doc_id in sorted(actual)
    ] == list(map(counted, texts))


def test_rejects_documents_with_low_content_line_ratio(spark):
    menu = [f"Home | Shop {i} | About us" for i in range(30)]
    article = [
        *menu[:2],
        "",
        generate_text(1, 80),
        "It was so.",
        generate_text(2, 80),
        "Share",
        "© 2024",
    ]
    texts = ["\n".join(article), "\n".join([*menu, generate_text(3, 30)])]
    actual = index_by_key(
        apply_quality_rules(create_documents_df(spark, texts)), "doc_id"
    )
    assert (actual[0]["boilerplate_lines"], actual[0]["kept"]) == ([0, 1, 6, 7], True)
    assert (actual[1]["base_failed"], actual[1]["kept"]) == (False, False)


def test_sample_corpus_counts_are_exact_and_low_quality_documents_are_rejected(
    spark, medium
):
    actual = index_by_key(queries.document_rule_verdicts(spark, medium), "doc_id")
    for row in read_table_rows(medium):
        assert tuple(map(actual[row["doc_id"]].get, COUNT_COLUMNS)) == counted(
            row["text"]
        )
    labels = read_table_rows(medium, "labels")
    base_passed_rows = [
        row for row in labels if not actual[row["doc_id"]]["base_failed"]
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        predictions = [
            actual[row["doc_id"]]["kept"]
            for row in base_passed_rows
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)
