"""Raking (iterative proportional fitting): reweight a baseline to match other groups' marginals.

A row's weight is the product of the multipliers for its level in each margin. Only the multipliers
change between iterations, and there is just one per level. Each step is a single aggregation over a
checkpointed cube of the baseline, which is never rewritten or collected into one task.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.money import ratio
from shelflift.sources.scratch import checkpoint


def raked_means(
    df: DataFrame, baseline: str, margins: Sequence[str], sweeps: int
) -> DataFrame:
    """Return ``n``, ``mean`` amount and the baseline's ``raked_mean`` per non-baseline ``group``.

    Each sweep scales the baseline weights to match the group's counts, one margin at a time.
    """
    cube = checkpoint(
        df.groupBy("group", *margins).agg(
            F.count("amount").alias("n"), F.sum("amount").alias("amount")
        )
    )
    target_cells = cube.filter(F.col("group") != baseline)

    # Each (group, margin, level) gets a multiplier slot. JSON keys preserve null as a level.
    slot_keys = [
        F.to_json(F.struct("group", F.array(name).alias(name))) for name in margins
    ]
    cells_by_slot = target_cells.select(
        "group", F.explode(F.array(*slot_keys)).alias("slot"), "n"
    )
    marginals = (
        cells_by_slot.groupBy("group", "slot").agg(F.sum("n").alias("n")).collect()
    )
    # The first slots, one per margin, are reserved for levels missing from a group.
    slot_indices = {row.slot: i for i, row in enumerate(marginals, len(margins))}
    slot_map = _collection_literal(slot_indices, "map<string, int>")
    targets = np.array([0] * len(margins) + [row.n for row in marginals], float)

    group_names = _collection_literal(
        sorted({row.group for row in marginals}), "array<string>"
    )
    slots = F.array(
        *(F.coalesce(slot_map[key], F.lit(i)) for i, key in enumerate(slot_keys))
    )
    baseline_cells = checkpoint(
        cube.filter(F.col("group") == baseline)
        .withColumn("group", F.explode(group_names))
        .select("group", "n", "amount", slots.alias("slots"))
    )

    def compute_weight(multipliers: np.ndarray) -> Column:
        multiplier_array = _collection_literal(multipliers.tolist(), "array<double>")
        return math.prod(
            multiplier_array[F.col("slots")[i]] for i in range(len(margins))
        )

    multipliers = np.ones(len(targets))
    for i in list(range(len(margins))) * sweeps:
        weighted_counts = baseline_cells.groupBy(F.col("slots")[i]).agg(
            F.sum(F.col("n") * compute_weight(multipliers))
        )
        for slot, current in weighted_counts.collect():
            multipliers[slot] *= targets[slot] / current if current else 0

    final_weight = compute_weight(multipliers)
    raked_df = baseline_cells.groupBy("group").agg(
        ratio(
            F.sum(final_weight * F.col("amount")), F.sum(final_weight * F.col("n"))
        ).alias("raked_mean")
    )
    unweighted_df = target_cells.groupBy("group").agg(
        F.sum("n").alias("n"), ratio(F.sum("amount"), F.sum("n")).alias("mean")
    )
    return unweighted_df.join(raked_df, "group", "left")


def _collection_literal(value: list | dict, dtype: str) -> Column:
    """Encode a collection as a single literal, so generated code does not change with its values."""
    return F.from_json(F.lit(json.dumps(value)), dtype)
