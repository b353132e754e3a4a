"""A size-bounded Bloom filter for pruning most rows before the shuffle of an exact join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MiB. Beyond roughly 30 million keys the false positive rate keeps rising,
# which increases shuffle volume but does not affect results.
MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 2

# Each key sets three bits in one word, selected by the 6-bit fields at these offsets in the key.
_BIT_FIELDS = (29, 35, 41)

BloomFilter = Callable[[np.ndarray], np.ndarray]


def build_bloom_filter(df: DataFrame, key: Column) -> BloomFilter:
    """Build a Bloom filter over the ``key`` values of ``df``. Keys must be hashes of 47+ bits."""
    num_words = min(df.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_FIELDS
    )
    nonzero_words = (
        df.select(key.alias("key"))
        .groupBy(F.pmod("key", F.lit(num_words)).alias("word"))
        .agg(F.bit_or(F.expr(mask)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    def check_membership(keys: np.ndarray) -> np.ndarray:
        bits = np.bitwise_or.reduce(
            [1 << (keys >> shift & 63) for shift in _BIT_FIELDS]
        )
        return broadcast_bitset.value[keys % num_words] & bits == bits

    return check_membership


def might_contain(bloom_filter: BloomFilter, key: Column) -> Column:
    """Return whether ``key`` may be in the Bloom filter. The key must not be null."""

    def probe_batch(keys: pa.Array) -> pa.Array:
        return pa.array(bloom_filter(keys.to_numpy()))

    return F.arrow_udf(probe_batch, "boolean")(key)
