"""Merge incoming record versions into a stored table, rewriting as little data as possible."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.operators.joins import is_small, bloom_filtered_join, lookup_join
from shelflift.operators.ordering import number_rows
from shelflift.operators.star import max_surrogate_key
from shelflift.schemas import Dimension
from shelflift.sources.scratch import materialize
from shelflift.sources.store import DEFAULT_PARTITION, Transaction, get_quarantine_name

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def get_latest_records(
    df: DataFrame, key: str, *aggs: Column, by: str = "delivery_id"
) -> DataFrame:
    """Return the row with the highest ``by`` for each key, plus any aggregates in ``aggs``."""
    return _select_record_per_key(df, key, F.max_by, by, aggs)


def get_earliest_records(
    df: DataFrame, key: str, *aggs: Column, by: str = "delivery_id"
) -> DataFrame:
    """Return the row with the lowest ``by`` for each key, plus any aggregates in ``aggs``."""
    return _select_record_per_key(df, key, F.min_by, by, aggs)


def _select_record_per_key(
    df: DataFrame,
    key: str,
    select_fn: Callable[..., Column],
    by: str,
    aggs: tuple[Column, ...],
) -> DataFrame:
    # Unlike a window, an aggregate reduces a key with many versions map-side, before the shuffle.
    version = F.struct(*(name for name in df.columns if name != key))
    selected_df = df.groupBy(key).agg(select_fn(version, by).alias("_version"), *aggs)
    return selected_df.select(key, "_version.*", *selected_df.columns[2:])


def read_stored_versions(
    change: Transaction, name: str, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Read the stored rows whose key appears in ``incoming_df`` (one row per key).

    A small key set is broadcast, so the table is not shuffled. With a large key set, only the
    stored rows that may match are shuffled.
    """
    return bloom_filtered_join(change.read(name), incoming_df.select(key), key, "semi")


def read_rows_by_key(
    change: Transaction, name: str, keys: DataFrame, partition: Column
) -> DataFrame:
    """Read the stored rows that match ``keys``, using partition pruning.

    The table's ``partition`` must be derivable from the key columns.
    """
    stored_df = change.read(name, collect_partitions(keys, partition))
    return lookup_join(
        stored_df, keys, keys.columns, "semi", spread_by=F.struct(*stored_df.columns)
    )


def drop_superseded_versions(
    change: Transaction, name: str, versions: DataFrame, key: str
) -> DataFrame:
    """Drop those of a feed's latest ``versions`` for which ``name`` already has a later delivery.

    Applied deliveries are recorded in the table's delivery log.
    """
    log_name = delivery_log_name(name)
    change.create(log_name, versions.select(key, "delivery_id").schema)
    latest_df = (
        change.read(log_name).groupBy(key).agg(F.max("delivery_id").alias("_latest"))
    )
    is_current = F.coalesce(F.col("delivery_id") >= F.col("_latest"), F.lit(True))
    current_df = materialize(versions.join(latest_df, key, "left").filter(is_current))
    unlogged_df = current_df.filter(~F.col("delivery_id").eqNullSafe(F.col("_latest")))
    change.append(log_name, unlogged_df.select(key, "delivery_id"))
    return current_df.drop("_latest")


def delivery_log_name(name: str) -> str:
    """Return the name of the table that records which deliveries were applied to ``name``."""
    return f"{name}_deliveries"


def set_aside(change: Transaction, feed: str, rejected: DataFrame) -> None:
    """Append rejected deliveries to the feed's quarantine table, skipping any already there."""
    quarantine_name = get_quarantine_name(feed)
    change.create(quarantine_name, rejected.schema)
    change.append(
        quarantine_name,
        rejected.join(change.read(quarantine_name), "delivery_id", "anti"),
    )


def detect_changes(
    stored_versions: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return incoming rows that are new or differ from the output of ``read_stored_versions``.

    Adds ``change`` and the stored row as the ``previous`` struct. The comparison is null-safe.
    """
    previous_df = stored_versions.select(
        key, F.struct(*stored_versions.columns).alias("previous")
    )
    is_new = F.col("previous").isNull()
    previous_values = F.struct(
        *(F.col("previous")[name].alias(name) for name in incoming_df.columns)
    )
    changed_df = incoming_df.join(previous_df, key, "left").filter(
        is_new | ~F.struct(*incoming_df.columns).eqNullSafe(previous_values)
    )
    return materialize(
        changed_df.withColumn("change", F.when(is_new, INSERTED).otherwise(UPDATED))
    )


def collect_partitions(df: DataFrame, partition: Column) -> list[int]:
    """Collect the distinct partition values of ``df``, mapping null to the default partition."""
    partitions = df.select(F.coalesce(partition, F.lit(DEFAULT_PARTITION))).distinct()
    return [row[0] for row in partitions.collect()]


def swap_rows(
    change: Transaction,
    name: str,
    old: DataFrame,
    new: DataFrame,
    key: str,
    partition: Column,
    regroup: bool = True,
) -> None:
    """Delete the ``old`` rows from a partitioned table and insert the ``new`` rows.

    Only files containing a deleted row are rewritten. If those are large, their rows are not
    reshuffled, as they are already partitioned. Otherwise ``regroup`` is passed to
    ``Transaction.append``.
    """
    keys = old.select(key)
    affected_df = change.take_out(name, keys, collect_partitions(old, partition))
    retained_df = bloom_filtered_join(affected_df, keys, key, "anti")
    change.append(
        name, retained_df.unionByName(new), partition, regroup and is_small(affected_df)
    )


def upsert(
    change: Transaction, name: str, incoming_df: DataFrame, key: str, partition: Column
) -> DataFrame:
    """Upsert whole rows into a partitioned table and return the ``detect_changes`` result."""
    changed_df = detect_changes(
        read_stored_versions(change, name, incoming_df, key), incoming_df, key
    )
    swap_rows(
        change,
        name,
        get_replaced_records(changed_df),
        changed_df.select(*incoming_df.columns),
        key,
        partition,
    )
    return changed_df


def merge_dimension(
    change: Transaction, dimension: Dimension, incoming_df: DataFrame
) -> DataFrame:
    """Upsert whole rows into a dimension and return the ``detect_changes`` result."""
    stored_df = change.read(dimension.name)
    stored_versions = read_stored_versions(
        change, dimension.name, incoming_df, dimension.key
    )
    changed_df = detect_changes(stored_versions, incoming_df, dimension.key)
    keyed_df = with_surrogate_keys(
        changed_df, stored_df, dimension.key, dimension.surrogate_key
    )
    unchanged_df = stored_df.join(
        changed_df.select(dimension.key), dimension.key, "anti"
    )
    change.replace(dimension.name, keyed_df.unionByName(unchanged_df))
    return changed_df


def with_surrogate_keys(
    changed_df: DataFrame, stored_df: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Assign surrogate keys to ``detect_changes`` output, using the columns of ``stored_df``.

    Updates keep their existing key; inserts get sequential keys after the current maximum.
    """
    value_cols = [name for name in stored_df.columns if name != surrogate_key]
    is_new = F.col("change") == INSERTED
    inserted_df = number_rows(
        changed_df.filter(is_new).select(*value_cols),
        [key],
        surrogate_key,
        after=max_surrogate_key(stored_df, surrogate_key),
    )
    updated_df = changed_df.filter(~is_new).select(
        f"previous.{surrogate_key}", *value_cols
    )
    return inserted_df.unionByName(updated_df).select(*stored_df.columns)


def get_replaced_records(changed_df: DataFrame) -> DataFrame:
    """Return the previous versions of the rows that ``detect_changes`` marked as updated."""
    return changed_df.filter(F.col("change") == UPDATED).select("previous.*")


def with_change_type(table: DataFrame, changed_df: DataFrame, key: str) -> DataFrame:
    """Add ``change`` to a merged table, marking each row as inserted, updated or unchanged."""
    joined_df = bloom_filtered_join(
        table, changed_df.select(key, "change"), key, "left"
    )
    return joined_df.select(
        *table.columns, F.coalesce("change", F.lit(UNCHANGED)).alias("change")
    )
