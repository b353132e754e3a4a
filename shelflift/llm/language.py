"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of 1 and -1. A trigram is encoded by binding its letter
vectors: each is rotated according to its position, then they are multiplied element-wise. A text's
profile is the bundle (sum) of its trigram vectors, and a language's prototype is the bundle of all
its texts. Each text is assigned the language whose prototype has the highest cosine similarity.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.llm.texts import (
    map_batches,
    slice_by_bytes,
    whole_text,
    with_kernel_columns,
)

UNDETERMINED = "und"

_NGRAM_SIZE = 3

# Batch sizes that bound per-task memory usage.
_TEXT_BATCH_SIZE = 512
_GRAMS_AT_ONCE = 2048
_LETTERS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their unit-length prototype vectors."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between independent random vectors."""
        return 3 / self.prototypes.shape[1] ** 0.5


def fit_language_model(
    documents: DataFrame, dimensions: int = 2048, max_languages: int = 1024
) -> LanguageModel:
    """Fit one prototype per ``lang`` from the ``text`` column, ignoring nulls and ``und``.

    Sums use integer arithmetic, so the model does not depend on partitioning. To bound the model
    size, an error is raised if there are more than ``max_languages`` distinct labels.
    """

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            if len(labels.dictionary) > max_languages:
                raise ValueError(f"more than {max_languages} languages")
            sums = np.zeros((len(labels.dictionary), dimensions), np.int64)
            offset = 0
            for texts in slice_by_bytes(batch["text"]):
                label_ids = labels.indices[offset : offset + len(texts)].to_numpy()
                sums += bundle_trigrams(
                    texts.to_pylist(), label_ids, len(sums), dimensions
                )
                offset += len(texts)
            yield pa.record_batch({"lang": labels.dictionary, "sums": list(sums)})

    labelled = documents.filter(F.col("lang") != UNDETERMINED)
    ordered_sums = F.array_sort(F.collect_list(F.struct("pos", "col")))["col"]
    texts = labelled.select("lang", whole_text().alias("text"))
    language_sums = (
        map_batches(texts, bundle_by_language, "lang string, sums array<long>")
        .select("lang", F.posexplode("sums"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("col"))
        .groupBy("lang")
        .agg(ordered_sums.alias("sums"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(language_sums) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    prototypes = {language: sums for language, sums in language_sums if any(sums)}
    sums = np.array(list(prototypes.values()), float).reshape(-1, dimensions)
    return LanguageModel(
        tuple(prototypes), sums / np.linalg.norm(sums, axis=1, keepdims=True)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score``, based only on the full ``text``.

    Ties resolve to the first language in model order. Text that is null or contains no letters gets
    ``und`` with score 0, as does every row if the model is empty.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    dimensions = model.prototypes.shape[1]

    def predict(texts: pa.Array) -> list[np.ndarray]:
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if model.languages else 0, _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE].to_pylist()
            profiles = bundle_trigrams(
                batch, np.arange(len(batch)), len(batch), dimensions
            ).astype(float)
            norms = np.linalg.norm(profiles, axis=1)
            nonzero_rows = np.flatnonzero(norms)
            similarities = (
                profiles[nonzero_rows] @ model.prototypes.T / norms[nonzero_rows, None]
            )
            label_ids[start + nonzero_rows] = similarities.argmax(1)
            scores[start + nonzero_rows] = similarities.max(1).clip(0, 1).round(9)
        return [labels[label_ids], scores]

    return with_kernel_columns(
        documents, whole_text(), predict, "lang_pred string, score double"
    )


def filter_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep rows scoring at least ``model.chance_score`` and fill null ``lang`` with the prediction.

    Rows whose text is null or contains no letters are dropped. An empty model drops only those.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        documents.select(F.struct("*").alias("document"), "text"), model
    )
    labelled = F.col("document").withField(
        "lang", F.coalesce("document.lang", "lang_pred")
    )
    matched = predictions.filter(F.col("score") >= model.chance_score)
    return matched.select(labelled.alias("document")).select("document.*")


def bundle_trigrams(
    texts: list[str], group_ids: np.ndarray, count: int, dimensions: int
) -> np.ndarray:
    """Sum trigram vectors into ``count`` groups, where ``group_ids`` maps each text to its group.

    Trigrams are counted first, so each is encoded once and bundling is a matrix multiplication.
    """
    alphabet, letters, text_ids = _encode_letters(texts)
    vectors = np.array([letter_vector(letter, dimensions) for letter in alphabet])
    rotated = [
        np.roll(vectors, _NGRAM_SIZE - 1 - pos, axis=1) for pos in range(_NGRAM_SIZE)
    ]
    shape = (len(alphabet),) * _NGRAM_SIZE

    sums = np.zeros((count, dimensions), np.int64)
    for start in range(0, len(letters) - _NGRAM_SIZE + 1, _LETTERS_AT_ONCE):
        stop = min(start + _LETTERS_AT_ONCE, len(letters) - _NGRAM_SIZE + 1)
        windows = [slice(start + pos, stop + pos) for pos in range(_NGRAM_SIZE)]
        is_same_text = text_ids[windows[0]] == text_ids[windows[-1]]
        keys = np.ravel_multi_index([letters[window] for window in windows], shape)[
            is_same_text
        ]
        encoded = pa.array(keys).dictionary_encode()
        flat_indices = (
            encoded.indices.to_numpy() * np.int64(count)
            + group_ids[text_ids[windows[0]][is_same_text]]
        )
        flat_indices, frequencies = np.unique(flat_indices, return_counts=True)
        for offset in range(0, len(encoded.dictionary), _GRAMS_AT_ONCE):
            ngrams = encoded.dictionary[offset : offset + _GRAMS_AT_ONCE].to_numpy()
            ngram_vectors = np.ones((len(ngrams), dimensions), np.int8)
            for letter_vectors, letter in zip(
                rotated, np.unravel_index(ngrams, shape), strict=True
            ):
                ngram_vectors *= letter_vectors[letter]
            batch_slice = slice(
                *np.searchsorted(
                    flat_indices, [offset * count, (offset + len(ngrams)) * count]
                )
            )
            counts = np.zeros((len(ngrams), count), np.float32)
            counts.ravel()[flat_indices[batch_slice] - offset * count] = frequencies[
                batch_slice
            ]
            sums += (counts.T @ ngram_vectors.astype(np.float32)).astype(np.int64)
    return sums


def letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Return a letter's pseudorandom vector, derived from its hash so all tasks agree on it."""
    digest = hashlib.shake_128(letter.encode()).digest(-(-dimensions // 8))
    return (
        np.unpackbits(np.frombuffer(digest, np.uint8), count=dimensions).view(np.int8)
        * 2
        - 1
    )


def _encode_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet, the letters as indices into it, and each letter's source text index.

    Texts are lowercased and padded with a space on each side. Runs of non-letters collapse to a
    single space.
    """
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), "<u4")
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    alphabet_index = np.bincount(code_points).astype(np.int32)
    unique_code_points = np.flatnonzero(alphabet_index)
    normalized = [
        chr(cp).lower()[0] if chr(cp).isalpha() else " " for cp in unique_code_points
    ]
    alphabet, alphabet_index[unique_code_points] = np.unique(
        normalized, return_inverse=True
    )
    letters = alphabet_index[code_points]
    keep_mask = np.append(
        True, (letters[1:] + letters[:-1] > 0) | (text_ids[1:] != text_ids[:-1])
    )
    return alphabet, letters[keep_mask], text_ids[keep_mask]
