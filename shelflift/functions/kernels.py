"""Vectorized kernels that run in Python workers, each on input of bounded size."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_rows(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``keys``, keeping the first row."""
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "row", [np.arange(len(batch))]
        )
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_indices["row_min"].combine_chunks())


def sums_before(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the exclusive prefix sum of the integers in a partition."""
    total = 0
    for batch in batches:
        values = batch.to_numpy()
        yield pa.array(total + values.cumsum() - values)
        total += values.sum()


def lasts_before(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Return the last non-null value preceding each row in a partition."""
    last = None
    for batch in batches:
        values = pa.concat_arrays(
            [pa.nulls(1, batch.type) if last is None else last, batch]
        )
        indices = np.maximum.accumulate(
            np.arange(len(values)) * values.is_valid().to_numpy(False)
        )
        yield values.take(indices[:-1])
        last = values.take(indices[-1:])


def shared_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute pairwise set intersection sizes per batch. Each row lists the sets it belongs to.

    Each set is encoded as a bitmap over the batch's rows, and the bitmaps are intersected.
    Self-pairs are included and give the set's size. The name that sorts lower comes first.
    """
    for batch in batches:
        memberships = batch.column(0)
        encoded = memberships.flatten().dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        names = encoded.dictionary.take(order)
        rows = np.repeat(
            np.arange(len(memberships), dtype=np.uint64),
            memberships.value_lengths().to_numpy(),
        )
        bitmaps = np.zeros((len(names), len(memberships) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps, (encoded.indices.to_numpy(), rows // 64), 1 << (rows % 64)
        )
        bitmaps = bitmaps[order]
        pairs = []
        for left, bitmap in enumerate(bitmaps):
            words = np.flatnonzero(bitmap)
            overlaps = np.bitwise_count(bitmaps[left:, words] & bitmap[words]).sum(
                1, np.int64
            )
            matches = np.flatnonzero(overlaps)
            pairs.append(
                (np.full(len(matches), left), left + matches, overlaps[matches])
            )
        if pairs:
            left_indices, right_indices, counts = map(
                np.concatenate, zip(*pairs, strict=True)
            )
            columns = [
                names.take(left_indices),
                names.take(right_indices),
                pa.array(counts),
            ]
            yield pa.record_batch(columns, names=["first", "second", "shared"])


def chain_odds(transitions: pd.DataFrame) -> pd.DataFrame:
    """Solve a Markov chain for the probability of converting via each campaign.

    The fundamental matrix (I - Q)^-1 holds the expected visits between any two states, so a single
    inversion covers all campaigns. The null-campaign row holds the overall conversion probability.
    """
    origin, campaigns = pd.factorize(transitions["origin"], sort=True)
    origin = origin + 1
    target = campaigns.get_indexer(transitions["target"]) + 1
    num_states = len(campaigns) + 1
    counts = transitions["moves"].to_numpy()
    outgoing = np.bincount(origin, counts, num_states)
    system = np.eye(num_states)
    is_transient = target > 0
    system[origin[is_transient], target[is_transient]] -= (counts / outgoing[origin])[
        is_transient
    ]
    visits = np.linalg.inv(system)
    success_prob = visits @ (
        np.bincount(origin, transitions["successes"], num_states) / outgoing
    )
    success_prob_via_state = visits[0] / visits.diagonal() * success_prob
    return pd.DataFrame(
        {"campaign_id": [None, *campaigns], "chance": success_prob_via_state}
    )


def resampled_sums(
    values: np.ndarray,
    first_unit: int,
    num_units: int,
    block_size: int,
    num_resamples: int,
    seed: int,
) -> np.ndarray:
    """Compute one block's partial column sums for every bootstrap resample.

    A resample's draws are allocated by bisecting the range of blocks and splitting the draws
    binomially. Each split is seeded by its range, so all blocks compute the same split without
    coordination, and their draws add up to exactly ``num_units``.
    """
    low, high, draws = 0, num_units, np.full(num_resamples, num_units)
    while high - low > block_size:
        block_starts = range(low, high, block_size)
        middle = block_starts[len(block_starts) // 2]
        rng = np.random.default_rng([seed, low, high])
        lower_draws = rng.binomial(draws, (middle - low) / (high - low))
        if first_unit < middle:
            high, draws = middle, lower_draws
        else:
            low, draws = middle, draws - lower_draws
    rng, size = np.random.default_rng([seed, low, high]), len(values)
    draw_counts = (
        np.bincount(rng.integers(size, size=count), minlength=size) for count in draws
    )
    columns = np.ascontiguousarray(values.T)
    return np.array([np.einsum("cu,u->c", columns, weights) for weights in draw_counts])
