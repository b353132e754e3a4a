"""Skew-aware joins to lookup tables of any size, even if one key holds a third of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflift.session import estimate_size_bytes, get_shuffle_partitions

# Spark's broadcast threshold assumes compressed files; decoded rows may be larger by this factor.
_DECODED_SIZE_FACTOR = 6

# Skip the row count when the files are smaller than the threshold by at least this factor.
_BROADCAST_SAFETY_FACTOR = 32

# Any key outside the top 100 holds under 1% of the rows, which adaptive query execution balances.
_MAX_HOT_KEYS = 100
_PROFILE_FRACTION = 0.01
_SALTS_PER_PARTITION = 16

# The Bloom filter uses 16 bits per key, up to 32 MB. More keys only raise the false positive rate.
_KEYS_PER_WORD = 4
_WORDS_PER_CHUNK = 256
_MOST_CHUNKS = 16_384


def is_small(stored_df: DataFrame) -> bool:
    """Return whether a stored or cached DataFrame is too small for avoiding a shuffle to matter."""
    return estimate_size_bytes(stored_df) <= max(_broadcast_threshold(stored_df), 1)


def fits_broadcast(table: DataFrame, row_count: int | None = None) -> bool:
    """Whether a table is small enough by ``spark.sql.autoBroadcastJoinThreshold``.

    The size of the table's files decides clear cases. Near the threshold the rows are counted,
    since files can compress very well. For generated rows, which no file bounds, pass their count.
    """
    threshold = _broadcast_threshold(table)
    if row_count is None:
        size_bytes = estimate_size_bytes(table)
        if size_bytes > threshold or size_bytes * _BROADCAST_SAFETY_FACTOR <= threshold:
            return size_bytes <= threshold
        # Spark's size estimate assumes one element per array, so count each element as a row.
        array_sizes = [
            F.array_size(name)
            for name, dtype in table.dtypes
            if dtype.startswith("array")
        ]
        row_weight = sum((F.coalesce(size, F.lit(0)) for size in array_sizes), F.lit(1))
        row_count = table.agg(F.sum(row_weight)).first()[0] or 0
    return (
        row_count * table._jdf.schema().defaultSize()
        <= threshold * _DECODED_SIZE_FACTOR
    )


class KeyProfile:
    """Sampled hot key frequencies. They affect only load balancing, never query results.

    All key columns are sampled lazily in a single pass, the first time a join needs one of them.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self._rows, self._keys = rows, keys
        self._busiest = None

    def shares(self, key: str) -> dict[int, float]:
        """Map the fingerprint of each frequent ``key`` value to its estimated share of rows."""
        if self._busiest is None:
            hashed_cols = (_fingerprint(name).alias(name) for name in self._keys)
            sample_df = self._rows.select(*hashed_cols).sample(
                _PROFILE_FRACTION, seed=0
            )
            unpivoted_df = sample_df.unpivot([], list(self._keys), "key", "value")
            counts = unpivoted_df.groupingSets(
                [["key", "value"], ["key"]], "key", "value"
            ).count()
            rank = F.row_number().over(
                Window.partitionBy("key").orderBy(F.desc("count"), "value")
            )
            # Each column's total appears as the row with a null value and the highest count.
            top_values = counts.withColumn("place", rank).filter(
                F.col("place") <= _MAX_HOT_KEYS + 2
            )
            self._busiest = top_values.drop("place").collect()
        value_counts = [
            (value, count) for name, value, count in self._busiest if name == key
        ]
        total = max((count for _, count in value_counts), default=0)
        return {
            value: count / total for value, count in value_counts if value is not None
        }


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    profile: KeyProfile | None = None,
    spread_by: Column | str = "transaction_id",
    table_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``table``; ``how`` is left, inner, semi or anti.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled: rows whose
    first join key is hot or null are salted by ``spread_by``, and the table's rows for a hot key
    are replicated for each salt. Hot keys come from ``profile``, or are sampled from ``rows``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table, table_rows):
        return rows.join(F.broadcast(table), join_keys, how)

    first_key = join_keys[0]
    if fits_broadcast(rows):
        # A small batch matches little of a large table, so prefilter the table before the shuffle.
        table = table.join(
            F.broadcast(rows.select(first_key).distinct()), first_key, "semi"
        )

    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    num_salts = _salts_by_share(
        first_key,
        (profile or KeyProfile(rows, first_key)).shares(first_key),
        total_salts,
    )
    # The partition ID separates exact duplicates, which no column can. A retried task reads the
    # same rows under the same ID, so unlike a random salt this is stable after executor loss.
    salt_hash = F.xxhash64(spread_by, F.spark_partition_id())
    salt = F.pmod(
        salt_hash, F.when(F.col(first_key).isNull(), total_salts).otherwise(num_salts)
    )
    salted_df = rows.withColumn("_salt", salt.cast("int"))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join_summary(summary: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter a summary with few rows per ``key`` to the keys present in ``table``.

    For a plain semi join, Spark would rely on file size, broadcast millions of highly compressible
    keys and probe them with every pre-aggregation row. A sort-merge join needs no hash table.
    """
    keys = table.select(key)
    if estimate_size_bytes(keys) * _BROADCAST_SAFETY_FACTOR <= _broadcast_threshold(
        keys
    ):
        return summary.join(F.broadcast(keys), key, "semi")
    # Unlike a semi join, an inner join is not pushed below the aggregate, where keys may be skewed.
    return summary.join(keys.distinct().hint("merge"), key)


def collapse_hot_key_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Partially deduplicate rows, adding ``copies``: the number of input rows each represents.

    Duplicates with a hot ``key`` are combined map-side, so the result can be shuffled by key.
    Other duplicates in a large table remain, since removing them would also require a shuffle.
    """
    should_collapse = F.lit(True)
    if not is_small(rows):
        min_share = 1 / (
            _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        )
        shares = KeyProfile(rows, key).shares(key)
        hot_keys = [value for value, share in shares.items() if share > min_share]
        should_collapse = _fingerprint(key).isin(hot_keys)
    collapsed_df = (
        rows.filter(should_collapse)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("copies"))
    )
    return collapsed_df.union(
        rows.filter(~should_collapse).withColumn("copies", F.lit(1))
    )


def bloom_filtered_join(
    stored_df: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Join stored rows with a low match rate, using a Bloom filter to shuffle only candidates.

    ``how`` is left, inner, semi or anti.
    """
    if is_small(stored_df) or fits_broadcast(table):
        return stored_df.join(table, key, how)
    candidate_df, unmatched_df = split_by_bloom_filter(stored_df, table, key)
    joined_df = candidate_df.join(table, key, how)
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys`` and definite non-matches.

    The keys are aggregated into a broadcast Bloom filter, so ``rows`` is not shuffled.
    """
    num_chunks = min(
        keys.count() // (_KEYS_PER_WORD * _WORDS_PER_CHUNK) + 1, _MOST_CHUNKS
    )
    hash_sql = f"xxhash64(string(`{key}`))"
    num_words = num_chunks * _WORDS_PER_CHUNK
    word_index = F.expr(f"pmod({hash_sql} >> 24, {num_words})")
    bitmask = F.expr(
        " | ".join(
            f"(1L << int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
    )
    zero_words = rows.sparkSession.range(num_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = (
        zero_words.union(keys.select(word_index, bitmask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bloom_filter = words.groupBy(
        F.floor(F.col("word") / _WORDS_PER_CHUNK).alias("_chunk")
    ).agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("_words")
    )
    chunked_df = rows.withColumn("_chunk", F.floor(word_index / _WORDS_PER_CHUNK))
    probed_df = chunked_df.join(F.broadcast(bloom_filter), "_chunk", "left")
    filter_word = F.get("_words", (word_index % _WORDS_PER_CHUNK).cast("int"))
    # A null-tolerant predicate preserves the outer join, so no later join is reordered ahead of it.
    may_match = F.coalesce(filter_word.bitwiseAND(bitmask) == bitmask, F.lit(True))
    return probed_df.filter(may_match).select(*rows.columns), probed_df.filter(
        ~may_match
    ).select(*rows.columns)


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _salts_by_share(key: str, shares: dict[int, float], total_salts: int) -> Column:
    """Return each key's salt count: at least 1, and proportional to its share to limit replication."""
    hot_shares = {
        value: share for value, share in shares.items() if share * total_salts > 1
    }
    num_salts = F.when(~_fingerprint(key).isin(list(hot_shares)), 1)
    for value, share in hot_shares.items():
        num_salts = num_salts.when(
            _fingerprint(key) == value, math.ceil(share * total_salts)
        )
    return num_salts.otherwise(1)


def _fingerprint(key: str) -> Column:
    """Hash a key of any type to a bigint. Colliding keys just get the same salt count."""
    return F.xxhash64(F.col(key).cast("string"))
