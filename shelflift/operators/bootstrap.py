"""Exact bootstrap resampling of sums, computed per block without replicating rows."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions import kernels
from shelflift.operators.ordering import number_rows
from shelflift.session import get_shuffle_partitions

BLOCK_SIZE = 8_192

# Resample id of the original sample, which includes every unit exactly once.
ORIGINAL_SAMPLE_ID = -1


def bootstrap_sums(
    units: DataFrame,
    key: str,
    columns: Sequence[str],
    num_resamples: int,
    seed: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Sum the integer ``columns`` for each ``resample``, sampling units with replacement.

    Each resample is the same size as the input. Units are numbered in ``key`` order and split into
    fixed-size blocks, so the result depends on ``seed`` but not on row order or cluster size.
    """
    value_cols = list(columns)
    numbered_df = number_rows(units.select(key, *value_cols), [key], "unit", after=-1)
    num_units = numbered_df.count()

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        values = block.sort_values("unit")[value_cols].to_numpy(np.int64)
        first_unit = int(block["unit"].min())
        sums = kernels.resampled_sums(
            values, first_unit, num_units, block_size, num_resamples, seed
        )
        block_sums = pd.DataFrame(
            np.vstack([values.sum(axis=0), sums]), columns=value_cols
        )
        return block_sums.assign(
            resample=np.arange(ORIGINAL_SAMPLE_ID, num_resamples, dtype=np.int32)
        )

    # Resampling is expensive relative to its input size, so AQE must not coalesce these partitions.
    num_partitions = min(
        num_units // block_size + 1, get_shuffle_partitions(units.sparkSession)
    )
    blocks_df = numbered_df.drop(key).withColumn(
        "block", F.expr(f"int(unit div {block_size})")
    )
    schema = ", ".join([*(f"{name} bigint" for name in value_cols), "resample int"])
    partial_sums = (
        blocks_df.repartitionById(num_partitions, "block")
        .groupBy("block")
        .applyInPandas(resample_block, schema)
    )
    return partial_sums.groupBy("resample").agg(
        *(F.sum(F.col(name).cast("decimal(20,0)")).alias(name) for name in value_cols)
    )
