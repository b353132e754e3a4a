"""Pack documents into training sequences by best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed
once from a length histogram, whose size is bounded by the sequence capacity. Pieces are then ranked
by length and assigned to slots. No space is wasted at partition boundaries, and the result does
not depend on how the input is partitioned.
"""

import os
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.llm.texts import (
    sizes_to_offsets,
    from_flat_bytes,
    expand_runs,
    whole_text,
    with_kernel_columns,
)
from shelflift.llm.tokenizing import ID_TYPE, SegmentEncoder, load_tokenizer
from shelflift.operators.ordering import number_rows
from shelflift.session import create_literal_df
from shelflift.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids``, as little-endian unsigned 32-bit integers. A null or empty text yields one
    piece containing only ``eos_id``. Rows with a null or duplicate ``doc_id`` are preserved.
    """
    tokenizer = load_tokenizer(tokenizer_path)

    def encode_segments(segments: list[str]) -> list[bytes]:
        # Each Spark task is allocated one core, regardless of how many the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def encode_words(words: list[str]) -> list[bytes]:
        tokenized = map(tokenizer.model.tokenize, words)
        return [
            array("I", [token.id for token in tokens]).tobytes() for tokens in tokenized
        ]

    encode = SegmentEncoder(tokenizer, encode_segments, encode_words)

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE, copy=False)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        text_idx, piece_idx = expand_runs(piece_counts)
        lengths = np.minimum(token_counts[text_idx] - piece_idx * capacity, capacity)
        pieces = from_flat_bytes(ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize)
        return [pa.ListArray.from_arrays(sizes_to_offsets(piece_counts), pieces)]

    texts_df = documents.select("doc_id", "text")
    split_df = with_kernel_columns(
        texts_df, whole_text(), tokenize_batch, "pieces array<binary>"
    )
    return split_df.select(
        "doc_id", F.posexplode("pieces").alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("token_ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "token_ids",
    )


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Pieces of equal length are assigned in id order.
    """
    spark = pieces.sparkSession
    payload = F.struct("*").alias("carried")
    # A unique row id lets identical rows be spread across range partitions.
    row_id = F.monotonically_increasing_id().alias("row")
    staged_df = materialize(
        pieces.drop("sequence_id", "offset").select(payload, "length", row_id)
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(staged_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    schema = "length long, first long, last long, sequence long, shift long, per_sequence long"
    slots_df = create_literal_df(spark, _allocate_slots(counts, capacity), schema)

    ranked_df = number_rows(
        staged_df, ["length", "carried.doc_id", "carried.piece", "row"], "rank"
    )
    return (
        ranked_df.join(F.broadcast(slots_df), "length")
        .filter(F.col("rank").between(F.col("first"), F.col("last")))
        .selectExpr(
            "carried.*",
            "sequence + (rank - first) div per_sequence AS sequence_id",
            "shift + (rank - first) % per_sequence * length AS offset",
        )
    )


def packing_manifest(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Split and pack documents, replacing each piece's token ids with an ``ids_crc32`` checksum.

    Only a few numbers per piece are stored and shuffled.
    """
    pieces = tokenize_and_split(documents, tokenizer_path)
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``length``, ``token_ids``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    token_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), token_ids.alias("token_ids")
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack ``counts[length]`` items of each length; yield each bin pattern and its repeat count.

    Each bin is filled greedily, longest item first. Its smallest item is then swapped for the
    best-fitting pair of unpacked items, for as long as that reduces free space. The pattern is
    repeated until too few items of some length remain, so the work does not grow with the counts.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(counts)] = list(counts.values())
    while unpacked.any():
        remaining, lengths = unpacked.copy(), []
        gap = _fill_greedily(lengths, remaining, capacity)
        while gap and (
            pair := _find_best_fit_pair(
                remaining, smallest := min(lengths), smallest + gap
            )
        ):
            lengths.remove(smallest)
            lengths.extend(pair)
            remaining[smallest] += 1
            np.subtract.at(remaining, pair, 1)
            gap = _fill_greedily(lengths, remaining, capacity - sum(lengths))
        repeats = int(
            min(unpacked[length] // n for length, n in Counter(lengths).items())
        )
        np.subtract.at(unpacked, lengths, repeats)
        yield sorted(lengths, reverse=True), repeats


def _fill_greedily(lengths: list[int], remaining: np.ndarray, gap: int) -> int:
    """Move the longest items that fit from ``remaining`` to ``lengths``; return the free space."""
    available = np.flatnonzero(remaining).tolist()
    end = len(available)
    while end := bisect_right(available, gap, hi=end):
        end -= 1
        length = available[end]
        num_items = min(int(remaining[length]), gap // length)
        lengths.extend([length] * num_items)
        remaining[length] -= num_items
        gap -= num_items * length
    return gap


def _find_best_fit_pair(
    remaining: np.ndarray, lower_bound: int, upper_bound: int
) -> list[int]:
    """Return the two items with the largest sum in ``(lower_bound, upper_bound]``, or ``[]``."""
    lengths = np.flatnonzero(remaining[:upper_bound])
    max_partner_length = np.minimum(
        upper_bound - lengths, lengths - (remaining[lengths] < 2)
    )
    partner_idx = np.searchsorted(lengths, max_partner_length, side="right") - 1
    sums = np.where(partner_idx >= 0, lengths + lengths[partner_idx], 0)
    if sums.max(initial=0) <= lower_bound:
        return []
    best_idx = sums.argmax()
    return [int(lengths[best_idx]), int(lengths[partner_idx[best_idx]])]


def _allocate_slots(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their placement for each length in each bin pattern."""
    runs, sequence_id = [], 0
    for lengths, repeats in best_two_fit(counts, capacity):
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            runs.append((length, sequence_id, offset, per_sequence, repeats))
            offset += length * per_sequence
        sequence_id += repeats
    last_rank = 0
    for length, sequence_id, offset, per_sequence, repeats in sorted(runs):
        first_rank = last_rank + 1
        last_rank = last_rank + per_sequence * repeats
        yield length, first_rank, last_rank, sequence_id, offset, per_sequence
