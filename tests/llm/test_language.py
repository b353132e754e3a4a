"""Test hyperdimensional language profiles against their definition and on held-out documents."""

import re
import zlib

import numpy as np

from shelflift.llm import language, queries
from shelflift.session import create_literal_df
from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import index_by_key, column

SYLLABLES = {"en": "th an er ing", "el": "κα λη μέ ρα ος", "ja": "か な 日 本 の"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def test_bundle_equals_sum_of_bound_trigram_vectors(monkeypatch):
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 5)
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", 17)
    texts = ["Größe, 42 MAL so groß!", "", "?", "a", generate_text(1, 30)]
    expected = np.zeros((len(texts), 64), int)
    for row, text in zip(expected, texts, strict=True):
        letters = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        vectors = [language.letter_vector(letter, 64) for letter in letters]
        for first, second, third in zip(
            vectors, vectors[1:], vectors[2:], strict=False
        ):
            row += np.roll(first, 2) * np.roll(second, 1) * third
    assert (
        language.bundle_trigrams(texts, np.arange(5), 5, 64).tolist()
        == expected.tolist()
    )


def test_identification_uses_full_text_and_rejects_unknown_scripts(spark):
    rows = [
        (0, generate_text(1, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    model = language.fit_language_model(
        create_literal_df(spark, [*rows, (0, "x", None)], LABELLED_SCHEMA)
    )
    greek_with_english_prefix = generate_text(
        2, 2_000, SYLLABLES["en"]
    ) + generate_text(3, 20_000, SYLLABLES["el"])
    texts = [
        generate_text(4, 40, SYLLABLES["ja"]),
        greek_with_english_prefix,
        None,
        "",
        "12 + 3 🧺",
    ]
    predictions = index_by_key(
        language.identify_languages(create_documents_df(spark, texts), model), "doc_id"
    )
    assert [predictions[i]["lang_pred"] for i in range(5)] == [
        "ja",
        "el",
        "und",
        "und",
        "und",
    ]
    assert [predictions[i]["score"] > 0.5 for i in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]

    rows = [
        (0, texts[0], None),
        (1, generate_text(5, 99, "да не то ли"), "en"),
        (2, None, "en"),
    ]
    filtered_df = language.filter_known_languages(
        create_literal_df(spark, rows, LABELLED_SCHEMA), model
    )
    assert column(filtered_df, "doc_id", "lang") == {0: "ja"}


def test_held_out_accuracy_on_sample_corpus(spark, medium):
    predictions = index_by_key(queries.document_languages(spark, medium), "doc_id")
    held_out = [
        row for row in read_table_rows(medium) if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )


def test_training_excludes_held_out_documents(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(30)
    }
    lang_by_id = {
        doc_id: "el" if is_held_out else "en"
        for doc_id, is_held_out in held_out.items()
    }
    rows = [
        (doc_id, generate_text(doc_id, 20, SYLLABLES[lang]), lang, None, None)
        for doc_id, lang in lang_by_id.items()
    ]
    predictions = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).toArrow()
    assert column(predictions, "doc_id", "held_out") == held_out
    assert set(predictions["lang_pred"].to_pylist()) == {"en"}
