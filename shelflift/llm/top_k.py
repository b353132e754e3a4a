"""Exact top-k inner product search using histogram-based selection.

Queries and candidates are hash-partitioned into blocks, and each task scores a query block against
a candidate block. Each pass merges the partial histograms into one per query and narrows the
query's score range to the bin containing its k-th best score. Once every range is a single value,
a final pass keeps the candidates that meet that threshold. No vectors are broadcast or collected,
and the score matrix is never stored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflift.llm.texts import expand_runs
from shelflift.sources.scratch import materialize, materialize_with_cleanup

# Doubles add integers exactly up to the first limit. Up to the second, a score range fits a long.
_MAX_EXACT_DOUBLE_INT = 1 << 53
_MAX_SCORE = 1 << 61

_SCORES_PER_BATCH = 1 << 20


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Map each component x of ``embedding`` to floor(scale * x), or to null if it is not finite."""

    def quantize_component(value):
        value = value.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return embeddings.withColumn(
        "embedding", F.transform("embedding", quantize_component)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    bins: int = 512,
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return the ``k`` highest-scoring candidates for each query.

    Both inputs need a ``vec_id`` and an integer ``embedding``. The output columns are ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. A query never matches its own id, ties go to the
    smaller id, and all candidates are returned if there are fewer than ``k``. Rows with a null id,
    vector or component are ignored. Shorter vectors are treated as zero-padded. Neither input is
    deduplicated: each query row gets its own results and each candidate row its own rank.

    Raises ``ValueError`` if scores could exceed 2^61.
    """
    if k < 1 or bins < 2:
        raise ValueError("need k of 1 or more, and 2 or more bins")

    def search() -> DataFrame:
        query_vecs = _build_vector_blocks(queries, query_block)
        candidate_vecs = _build_vector_blocks(candidates, candidate_block)
        score_bound = (
            math.ceil(query_vecs.longest * candidate_vecs.longest * (1 + 1e-9)) + 1
        )
        if score_bound > _MAX_SCORE:
            raise ValueError("the vectors are too long for their scores to fit 64 bits")
        grid = _BlockGrid(query_vecs.blocks, candidate_vecs, score_bound)

        ranges = query_vecs.rows.withColumn("low", F.lit(-score_bound).cast("long"))
        span = 2 * score_bound + 1
        while span > 1:
            span = -(-span // bins)
            ranges = materialize(_narrow_score_ranges(ranges, grid, k, bins, span))

        rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        schema = "row long, query_id long, vec_id long, score long"
        return (
            grid.scan(ranges, lambda *tile: _select_top_candidates(*tile, k), schema)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )

    return materialize_with_cleanup(queries.sparkSession, search)


@dataclass(frozen=True)
class _BlockedVectors:
    rows: DataFrame
    blocks: int
    longest: float


def _build_vector_blocks(vectors: DataFrame, block_size: int) -> _BlockedVectors:
    """Materialize the valid vectors with a row id, and compute their block count and max norm."""
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull()
    )
    valid_df = materialize(
        vectors.filter(is_valid).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            F.col("embedding").cast("array<long>"),
        )
    )
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x.cast("double"))
    )
    count, max_norm = valid_df.agg(F.count("*"), F.max(norm)).first()
    return _BlockedVectors(
        valid_df, max(math.ceil(count / block_size), 1), max_norm or 0.0
    )


@dataclass(frozen=True)
class _BlockGrid:
    """The Cartesian product of query blocks and candidate blocks."""

    query_blocks: int
    candidates: _BlockedVectors
    reach: int

    def scan(
        self, queries: DataFrame, summarize: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Score every block pair and apply ``summarize(queries, ids, scores)`` to each batch."""
        block_counts = {
            "query_block": self.query_blocks,
            "candidate_block": self.candidates.blocks,
        }
        score_bound = self.reach

        def group_by_tile(df: DataFrame, block_col: str, other_col: str):
            return (
                df.withColumn(
                    block_col,
                    F.pmod(F.xxhash64("row"), F.lit(block_counts[block_col])).cast(
                        "int"
                    ),
                )
                .withColumn(
                    other_col,
                    F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_col] - 1))),
                )
                .groupBy(*block_counts)
            )

        def score_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            batches = _score_batches(query_table, candidate_table, score_bound)
            return pa.concat_tables(pa.table(summarize(*batch)) for batch in batches)

        left = group_by_tile(queries, "query_block", "candidate_block")
        right = group_by_tile(self.candidates.rows, "candidate_block", "query_block")
        return left.cogroup(right).applyInArrow(score_tile, schema)


def _narrow_score_ranges(
    ranges: DataFrame, grid: _BlockGrid, k: int, bins: int, width: int
) -> DataFrame:
    """Raise each query's ``low`` to the lower edge of the bin containing its k-th best score."""
    schema = "row long, bin long, scores long"
    histograms = (
        grid.scan(
            ranges,
            lambda queries, _, scores: _score_histograms(
                queries, scores, k, bins, width
            ),
            schema,
        )
        .groupBy("row", "bin")
        .agg(F.sum("scores").alias("scores"))
    )
    cumulative_count = F.sum("scores").over(
        Window.partitionBy("row").orderBy(F.desc("bin"))
    )
    kth_bins = (
        histograms.withColumn("reached", cumulative_count)
        .filter(F.col("reached") >= k)
        .groupBy("row")
        .agg(F.max("bin").alias("bin"))
    )
    low = F.col("low") + F.coalesce("bin", F.lit(0)) * width
    return ranges.join(kth_bins, "row", "left").withColumn("low", low).drop("bin")


def _score_batches(
    queries: pa.Table, candidates: pa.Table, score_bound: int
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each batch of queries with the sorted candidate ids and their score matrix.

    Self-matches are masked with a score below every search range.
    """
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64
    query_matrix, candidate_matrix = (
        _to_matrix(table["embedding"], dtype) for table in (queries, candidates)
    )
    dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
    batch_size = max(_SCORES_PER_BATCH // max(len(ids), 1), 1)
    for start in range(0, max(len(queries), 1), batch_size):
        batch = queries.slice(start, batch_size)
        scores = (
            query_matrix[start : start + batch_size, :dim] @ candidate_matrix[:, :dim].T
        ).astype(np.int64)
        scores[batch["vec_id"].to_numpy()[:, None] == ids] = -score_bound - 1
        yield batch, ids, scores


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), dtype)
    matrix[expand_runs(sizes)] = vectors.flatten().to_numpy()
    return matrix


def _score_histograms(
    queries: pa.Table, scores: np.ndarray, k: int, bins: int, width: int
) -> dict:
    """Count each query's scores per bin, with an overflow bin for scores above the range.

    Bins with at least k higher scores in this tile cannot contain the k-th best, so are pruned.
    """
    bin_idx = (
        np.clip((scores - queries["low"].to_numpy()[:, None]) // width, -1, bins) + 1
    )
    flat_idx = (bin_idx + np.arange(len(queries))[:, None] * (bins + 2)).ravel()
    counts = np.bincount(flat_idx, minlength=len(queries) * (bins + 2)).reshape(
        -1, bins + 2
    )[:, 1:]
    counts_above = counts.sum(1, keepdims=True) - counts.cumsum(1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < k))
    return {
        "row": queries["row"].take(query_idx),
        "bin": bin_idx,
        "scores": counts[query_idx, bin_idx],
    }


def _select_top_candidates(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, k: int
) -> dict:
    """Select candidates above each query's k-th best score, plus the k smallest ids tied at it."""
    kth_score = queries["low"].to_numpy()[:, None]
    is_tied = scores == kth_score
    query_idx, candidate_idx = np.nonzero(
        (scores > kth_score) | (is_tied & (is_tied.cumsum(1) <= k))
    )
    return {
        "row": queries["row"].take(query_idx),
        "query_id": queries["vec_id"].take(query_idx),
        "vec_id": ids[candidate_idx],
        "score": scores[query_idx, candidate_idx],
    }
