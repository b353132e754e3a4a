"""Hashed word shingles, and the set size bounds implied by a Jaccard similarity threshold."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflift.llm.texts import sizes_to_offsets, hash_words, window_hashes


class Similarity:
    """Match criterion for ``words``-word shingle sets: Jaccard similarity >= ``threshold``.

    Uses integer arithmetic only, so a pair exactly at the threshold matches.
    """

    def __init__(self, words: int = 5, threshold: float = 0.8) -> None:
        if words < 1 or not 0.001 <= threshold <= 1:
            raise ValueError(
                "need shingles of 1 word or more, and a threshold from 0.001 to 1"
            )
        self.words = words
        self._shared, self._of = (
            Fraction(threshold).limit_denominator().as_integer_ratio()
        )

    def links(self, intersection_size, union_size):
        """Return whether the given intersection and union sizes meet the threshold."""
        return intersection_size * self._of >= union_size * self._shared

    def largest_partner(self, size: int) -> int:
        """Return the size of the largest set that can match a set of ``size`` shingles."""
        return size * self._of // self._shared

    def greatest_difference(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return (
            (size + other_size) * (self._of - self._shared) // (self._of + self._shared)
        )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    word_hashes, counts = hash_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still produces one full shingle.
    padded = np.insert(word_hashes, sizes_to_offsets(counts)[1:].repeat(width - 1), 0)
    shingles = window_hashes(padded, width)
    starts = sizes_to_offsets(counts + width - 1)[:-1]
    stops = starts + np.maximum(counts - width + 1, counts > 0)
    for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
        sorted_hashes = np.sort(shingles[start:stop])
        is_first_occurrence = np.ones(len(sorted_hashes), bool)
        np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first_occurrence[1:])
        yield sorted_hashes[is_first_occurrence]


def assign_shingle_groups(
    shingles: np.ndarray, num_groups: int | np.ndarray
) -> np.ndarray:
    """Bucket shingle hashes into groups. Sorted input produces sorted group ids."""
    return (shingles >> 33).astype(np.int64) * num_groups >> 31
