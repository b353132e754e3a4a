"""Test document splitting and best-two-fit sequence packing."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelflift.llm import queries
from shelflift.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_sequences,
)
from shelflift.llm.tokenizing import load_tokenizer
from shelflift.session import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, read_table_rows
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same,
    column,
    collect_rows,
    session_with,
)


def encode_token_bytes(texts) -> list[bytes]:
    encodings = load_tokenizer().encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


def test_best_two_fit_swaps_smallest_item_for_better_fitting_pair():
    # Greedy packing alone needs three bins: 5 + 4, then 4 + 3 + 2, then 2.
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


def test_packing_plan_size_does_not_grow_with_item_counts():
    assert list(best_two_fit({6: 10**12, 2: 2 * 10**12}, 10)) == [([6, 2, 2], 10**12)]


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_packs_every_item_once_within_bin_capacity(counts):
    packed_counts = Counter()
    for lengths, num_bins in best_two_fit(counts, 40):
        assert sum(lengths) <= 40
        packed_counts.update(lengths * num_bins)
    assert packed_counts == counts


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    packed_df = pack_sequences(
        tokenize_and_split(create_documents_df(spark, EDGE_CASE_TEXTS), capacity=64),
        capacity=64,
    )
    sequences = column(assemble_sequences(packed_df), "sequence_id", "token_ids")
    reconstructed = [b""] * len(EDGE_CASE_TEXTS)
    for piece in collect_rows(packed_df.sort("doc_id", "piece")):
        assert (
            4 * piece["start"]
            == len(reconstructed[piece["doc_id"]])
            == 4 * 64 * piece["piece"]
        )
        token_bytes = sequences[piece["sequence_id"]][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        reconstructed[piece["doc_id"]] += token_bytes
    assert reconstructed == encode_token_bytes(EDGE_CASE_TEXTS)


def test_sample_corpus_packing_is_contiguous_and_near_optimal(spark, medium):
    rows = read_table_rows(medium)
    pieces = collect_rows(queries.packed_documents(spark, medium))
    assert sorted((p["doc_id"], p["start"], p["ids_crc32"]) for p in pieces) == sorted(
        (
            row["doc_id"],
            offset // 4,
            zlib.crc32(token_bytes[offset : offset + 4 * 2048]),
        )
        for row, token_bytes in zip(
            rows, encode_token_bytes(row["text"] for row in rows), strict=True
        )
        for offset in range(0, len(token_bytes), 4 * 2048)
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 1


def test_packing_skewed_lengths_does_not_depend_on_partitioning(spark):
    def run_packing(session, num_partitions):
        pieces_df = session.range(3000, numPartitions=num_partitions)
        length_expr = "if(id % 3 = 0, 7, pmod(hash(id), 50) + 1) AS length"
        return pack_sequences(
            pieces_df.selectExpr(
                "id AS doc_id", "0 AS piece", length_expr, "1 AS rank"
            ),
            50,
        )

    assert_same(
        run_packing(spark, 1), run_packing(session_with(spark, LARGE_INPUT_CONF), 7)
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_literal_df(
        spark, [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_sequences(pieces_df, capacity=10)
