"""Assign shingle sets to blocks so that every near-duplicate pair shares at least one block.

Sets are assigned to levels by size, and each pair is matched at the level of its larger set. At
each level, shingles are hashed into more groups than two matching sets can differ in, so matching
sets have at least one identical group. The hash of a group's contents is its signature. A set can
prune one signature per surplus group, provided all sets prune the most frequent ones (prefix
filtering). Boilerplate therefore produces no candidate pairs, and a set with enough unique text is
not assigned to any block.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelflift.llm.shingles import Similarity, assign_shingle_groups, shingle_sets
from shelflift.llm.texts import (
    sizes_to_offsets,
    from_flat_bytes,
    map_batches,
    mix_bits,
    slice_by_bytes,
    expand_runs,
    whole_text,
)
from shelflift.operators.joins import lookup_join
from shelflift.session import get_shuffle_partitions
from shelflift.sources.scratch import materialize

# Hash groups per allowed difference between matching sets. A higher value increases shuffle size,
# but lets sets with less unique text be pruned from all blocks.
_GROUPS_PER_DIFFERENCE = 1.4

# Each set is encoded as one integer: its key, then these low bits for its prunable signature count.
_SPARE_BITS = 16
_MAX_SPARE = (1 << _SPARE_BITS) - 1
_MULTIPLE_OWNERS = -1

_TEXT_BATCH_BYTES = 8 << 20
_MIN_BUCKETS, _BUCKETS_PER_PARTITION = 1024, 8


class _LevelEntry(NamedTuple):
    """A shingle set at one of its size levels."""

    shingles: np.ndarray
    level: int
    groups: int
    needed: int


def level_keys(shingles: np.ndarray, similarity: Similarity) -> dict[int, int]:
    """Return a set's key for each level where it can match. Level n covers sizes up to 2^n."""
    if not len(shingles):
        return {}
    sizes = len(shingles), similarity.largest_partner(len(shingles))
    min_level, max_level = ((size - 1).bit_length() for size in sizes)
    return {
        n: xxh3_64_intdigest(shingles, n) >> _SPARE_BITS + 1
        for n in range(min_level, max_level + 1)
    }


def blocks(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``block`` and ``key`` rows, only for sets that may match a different set.

    ``typical`` is the sum of a set's signature frequencies. Among near-duplicates, it is highest
    for the original.
    """
    shared = materialize(_shared_signatures(documents, similarity))
    signature_stats = shared.groupBy("signature").agg(
        F.count("*").alias("frequency"), F.min("owner").alias("leader")
    )
    # Group signatures with the same minimum owner into one cell to limit the cells per set.
    rarest_first = F.array_sort(
        F.collect_set(F.struct("frequency", "signature", "leader"))
    )
    prefix_length = F.size("ranked") - F.col("owner").bitwiseAND(_MAX_SPARE).cast("int")
    leaders = F.array_distinct(
        F.slice("ranked.leader", 1, F.greatest(prefix_length, F.lit(0)))
    )
    total_frequency = F.expr(
        "aggregate(ranked.frequency, 0L, (sum, one) -> sum + one) AS typical"
    )
    cells = materialize(
        lookup_join(shared, signature_stats, "signature", "inner", spread_by="owner")
        .groupBy("owner")
        .agg(rarest_first.alias("ranked"))
        .select("owner", total_frequency, leaders.alias("leaders"))
        .selectExpr(
            "owner",
            "typical",
            "array_min(leaders) AS home",
            "explode(leaders) AS leader",
        )
    )
    # Run one more merge over cells that share a set, so most sets land in a single block.
    cell_blocks = cells.groupBy("leader").agg(
        F.min("home").alias("block"), F.count("*").alias("sets")
    )
    return (
        lookup_join(
            cells, cell_blocks.filter("sets > 1"), "leader", "inner", spread_by="owner"
        )
        .select("block", F.shiftright("owner", _SPARE_BITS).alias("key"), "typical")
        .distinct()
    )


def _shared_signatures(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``signature`` and ``owner`` rows for signatures shared by multiple distinct sets.

    Signatures are shuffled in packed buffers, at 12 bytes per signature. A signature repeated
    within a slice of texts is sent to its bucket only once, and its owners are routed through a
    separate passthrough bucket. This prevents skew: no bucket grows with a signature's frequency.
    """
    num_buckets = max(
        _MIN_BUCKETS,
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(documents.sparkSession),
    )

    def pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slice_by_bytes(batch["text"], _TEXT_BATCH_BYTES):
                sets = [
                    s
                    for chunk in slice_by_bytes(texts)
                    for s in shingle_sets(chunk, similarity.words)
                ]
                if entries := _build_entries(sets, similarity):
                    yield from _pack_by_bucket(
                        *_compute_signatures(entries), num_buckets
                    )

    texts = documents.select(whole_text().alias("text"))
    return (
        map_batches(
            texts, pack_signatures, "bucket long, signatures binary, owners binary"
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_in_bucket, "signature long, owner long")
    )


def _build_entries(
    sets: Sequence[np.ndarray], similarity: Similarity
) -> dict[int, _LevelEntry]:
    entries = {}
    for shingles in sets:
        for level, key in level_keys(shingles, similarity).items():
            max_size = 1 << level
            num_groups = int(
                _GROUPS_PER_DIFFERENCE
                * (similarity.greatest_difference(max_size, max_size) + 1)
            )
            max_match_size = min(max_size, similarity.largest_partner(len(shingles)))
            prefix_length = (
                similarity.greatest_difference(len(shingles), max_match_size) + 1
            )
            entries[key] = _LevelEntry(shingles, level, num_groups, prefix_length)
    return entries


def _compute_signatures(
    entries: dict[int, _LevelEntry],
) -> tuple[np.ndarray, np.ndarray]:
    """Return all entries' signatures and owners. Empty groups are used only to fill the prefix."""
    sets, *numeric_fields = zip(*entries.values(), strict=True)
    levels, num_groups, prefix_lengths = np.array(numeric_fields)
    sizes = list(map(len, sets))
    shingles = np.concatenate(sets)
    group_offsets = sizes_to_offsets(num_groups)

    group_hashes = np.zeros(group_offsets[-1], np.uint64)
    slots = group_offsets[:-1].repeat(sizes) + assign_shingle_groups(
        shingles, num_groups.repeat(sizes)
    )
    np.add.at(group_hashes, slots, shingles)

    entry, group = expand_runs(num_groups)
    empty_cumsum = sizes_to_offsets(group_hashes == 0)
    surplus = num_groups - np.diff(empty_cumsum[group_offsets]) - prefix_lengths
    emit_mask = (group_hashes != 0) | (
        empty_cumsum[:-1] - empty_cumsum[group_offsets[entry]] < -surplus[entry]
    )
    owners = np.fromiter(entries, np.int64) << _SPARE_BITS | surplus.clip(0, _MAX_SPARE)
    signatures = mix_bits(
        group_hashes + mix_bits((group << 6 | levels[entry]).astype(np.uint64))
    )
    return signatures[emit_mask], owners[entry[emit_mask]]


def _pack_by_bucket(
    signatures: np.ndarray, owners: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each signature to a bucket id plus 32 bits, and pack the rows by bucket."""
    signatures = (signatures % np.uint64(num_buckets << 32)).astype(np.int64)
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    is_first = np.diff(signatures, prepend=-1) != 0
    is_duplicate = ~(is_first & np.append(is_first[1:], True))
    if is_duplicate.any():
        passthrough_bucket = -1 - (xxh3_64_intdigest(owners) >> 1)
        passthrough_offsets = np.array([0, is_duplicate.sum()])
        yield _build_packed_batch(
            [passthrough_bucket],
            passthrough_offsets,
            signatures[is_duplicate],
            owners[is_duplicate],
        )

    signatures = signatures[is_first]
    owners = np.where(is_duplicate, _MULTIPLE_OWNERS, owners)[is_first]
    offsets = np.flatnonzero(np.diff(signatures >> 32, prepend=-1, append=-1))
    yield _build_packed_batch(
        signatures[offsets[:-1]] >> 32, offsets, signatures.astype(np.uint32), owners
    )


def _build_packed_batch(
    buckets: Sequence[int],
    offsets: np.ndarray,
    signatures: np.ndarray,
    owners: np.ndarray,
) -> pa.RecordBatch:
    packed = [
        from_flat_bytes(v, offsets * v.itemsize).cast(pa.binary())
        for v in (signatures, owners)
    ]
    return pa.record_batch(
        [pa.array(buckets), *packed], names=["bucket", "signatures", "owners"]
    )


def _find_shared_in_bucket(packs: pa.Table) -> pa.Table:
    bucket = packs["bucket"][0].as_py()
    signatures, owners = (
        b"".join(packs[name].to_pylist()) for name in ("signatures", "owners")
    )
    owners = np.frombuffer(owners, np.int64)
    if bucket < 0:
        return pa.table(
            {"signature": np.frombuffer(signatures, np.int64), "owner": owners}
        )

    signatures = np.frombuffer(signatures, np.uint32)
    order = np.argsort(signatures)
    signatures = signatures[order].astype(np.int64) | bucket << 32
    owners = owners[order]
    starts = np.flatnonzero(np.diff(signatures, prepend=-1))
    owners_differ = np.minimum.reduceat(owners, starts) < np.maximum.reduceat(
        owners, starts
    )
    is_shared = owners_differ.repeat(np.diff(starts, append=len(owners))) & (
        owners != _MULTIPLE_OWNERS
    )
    return pa.table({"signature": signatures[is_shared], "owner": owners[is_shared]})
