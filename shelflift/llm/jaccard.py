"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Document text is never shuffled. The first pass assigns candidate sets to blocks, and the second
materializes their shingles; identical sets are deduplicated. Each block is self-joined using a
count-vector R-tree, which emits only the edges needed to preserve connectivity. Connected
components are then computed from those edges.

A block too large for one task is split into chunks. Every chunk is first compared with chunk 0,
which holds the block's most representative set. This connects most of a large cluster of
near-duplicates in linear time. Only the sets outside the block's largest component then need to be
compared with all other chunks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelflift.llm.blocking import blocks, level_keys
from shelflift.llm.components import connected_components
from shelflift.llm.count_tree import CountTree
from shelflift.llm.shingles import Similarity, shingle_sets
from shelflift.llm.sieve import BloomFilter, build_bloom_filter, might_contain
from shelflift.llm.texts import whole_text, with_kernel_columns
from shelflift.operators.joins import lookup_join
from shelflift.sources.scratch import materialize, materialize_with_cleanup

CHUNK_SHINGLES = 1 << 19

# Fixed per-set overhead, in shingles. It also bounds the number of sets in a chunk.
_SET_WEIGHT = 256


def jaccard_components(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's min id).

    Text is tokenized on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``words`` words produces one shingle. Null or blank text produces none and matches nothing. Rows
    with duplicate or null ids are matched like any other; a component whose ids are all null has a
    null ``component_id``. Shingles are compared by 64-bit hashes.
    """

    def label_components() -> DataFrame:
        rows, representatives = _assign_components(
            documents, Similarity(words, threshold), chunk_shingles
        )
        component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
        labelled = lookup_join(rows, representatives, "root", spread_by="identity")
        return labelled.select("doc_id", "n_shingles", component_id)

    return materialize_with_cleanup(documents.sparkSession, label_components)


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each of the ``jaccard_components``.

    Rows with the same id and text are always deduplicated. A Bloom filter lets most documents
    without duplicates bypass the shuffle.
    """

    def compute_keep_flags() -> DataFrame:
        rows, representatives = _assign_components(
            documents, Similarity(words, threshold), chunk_shingles
        )
        should_keep = (F.col("identity") == F.col("first.identity")).alias("stays")
        duplicates = lookup_join(
            rows, representatives, "root", "inner", spread_by="identity"
        )
        return duplicates.select("identity", should_keep).distinct()

    keep_flags = materialize_with_cleanup(documents.sparkSession, compute_keep_flags)
    is_candidate = might_contain(
        build_bloom_filter(keep_flags, F.xxhash64("identity")), F.xxhash64("identity")
    )
    rows = documents.select(F.struct("*").alias("document"), _row_identity())
    deduplicated = (
        rows.filter(is_candidate)
        .dropDuplicates(["identity"])
        .join(keep_flags, "identity", "left")
        .filter(F.coalesce("stays", F.lit(True)))
    )
    return (
        rows.filter(~is_candidate)
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )


def _row_identity() -> Column:
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("identity")


def _assign_components(
    documents: DataFrame, similarity: Similarity, chunk_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return rows with their component ``root``, and each multi-row component's ``first`` row."""
    block_keys = materialize_with_cleanup(
        documents.sparkSession, lambda: blocks(documents, similarity)
    )
    sets = materialize(
        _sets(documents, similarity, build_bloom_filter(block_keys, F.col("key")))
    )
    members = materialize(
        sets.select("digest", "n_shingles", "node", F.explode("keys").alias("key"))
        .groupBy("digest", "key", (F.col("n_shingles") + _SET_WEIGHT).alias("weight"))
        .agg(F.min("node").alias("node"))
        .join(block_keys, "key")
        .select("block", "node", "weight", "typical")
    )
    roots = _BlockJoin(sets, similarity, chunk_shingles).components(members)

    digest_roots = materialize(
        sets.groupBy("digest")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
        .join(roots, "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("digest", F.coalesce("root", "node").alias("root"))
    )
    metadata = sets.select("digest", "node", "doc_id", "identity", "n_shingles")
    with_roots = lookup_join(metadata, digest_roots, "digest", spread_by="node")
    rows = materialize(
        with_roots.withColumn("root", F.coalesce("root", "node")).drop("digest", "node")
    )
    first_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "identity")
    )
    representatives = rows.groupBy("root").agg(
        first_row.alias("first"), F.count("*").alias("rows")
    )
    return rows, representatives.filter("rows > 1").drop("rows")


def _sets(
    documents: DataFrame, similarity: Similarity, block_key_filter: BloomFilter
) -> DataFrame:
    """Return a ``node`` id and set digest per row, plus its shingles if it may be in a block."""

    def compute_set_columns(texts: pa.Array) -> list:
        sets = list(shingle_sets(texts, similarity.words))
        keys = pa.array(
            [[*level_keys(s, similarity).values()] for s in sets], pa.list_(pa.int64())
        )
        row_indices = keys.value_parent_indices().to_numpy()
        candidates = set(
            row_indices[block_key_filter(keys.flatten().to_numpy())].tolist()
        )
        return [
            list(map(xxh3_128_digest, sets)),
            list(map(len, sets)),
            [
                keys[row].as_py() if row in candidates else None
                for row in range(len(sets))
            ],
            [
                shingles.tobytes() if row in candidates else None
                for row, shingles in enumerate(sets)
            ],
        ]

    schema = "digest binary, n_shingles long, keys array<long>, shingles binary"
    rows = documents.select("doc_id", "text", _row_identity())
    shingled = with_kernel_columns(
        rows, whole_text(), compute_set_columns, schema
    ).drop("text")
    # Empty sets must not match each other, so use the row identity as their digest.
    digest = F.expr("if(n_shingles > 0, digest, binary(identity))")
    return shingled.withColumns(
        {"digest": digest, "node": F.monotonically_increasing_id()}
    )


class _BlockJoin:
    """Similarity self-join within each block, run in tiles of at most two chunks."""

    def __init__(
        self, sets: DataFrame, similarity: Similarity, chunk_shingles: int
    ) -> None:
        self._shingles = sets.filter(F.col("shingles").isNotNull()).select(
            "node", "shingles"
        )
        self._similarity = similarity
        self._chunk_shingles = chunk_shingles

    def components(self, members: DataFrame) -> DataFrame:
        """Return the ``root`` of each ``node`` that is transitively connected to a smaller node."""
        n_chunks = self._chunks(F.sum("weight"))
        center_node = F.max_by("node", "typical")
        block_stats = materialize(
            members.groupBy("block").agg(
                n_chunks.alias("chunks"), center_node.alias("centre")
            )
        )
        with_stats = lookup_join(
            members, block_stats, "block", "inner", spread_by="node"
        )
        chunk = F.expr("if(node = centre, 0, pmod(xxhash64(node), chunks))")
        all_tiles = F.sequence(F.lit(1), F.greatest(F.col("chunks") - 1, F.lit(1)))
        tile = F.explode(F.when(chunk == 0, all_tiles).otherwise(F.array(chunk))).alias(
            "tile"
        )
        tiles = with_stats.select("block", "node", F.col("node").alias("root"), tile)
        roots = connected_components(self._links(tiles))
        if block_stats.filter("chunks > 2").isEmpty():
            return roots
        pending = with_stats.filter("chunks > 2").join(roots, "node", "left")
        with_roots = materialize(pending.withColumn("root", F.coalesce("root", "node")))
        return connected_components(
            roots.unionByName(self._links(self._remaining_tiles(with_roots)))
        )

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Build a tile per chunk pair in a block, skipping pairs within its largest component."""
        components = members.groupBy("block", "root").agg(
            F.sum("weight").alias("weight")
        )
        layout = components.groupBy("block").agg(
            F.max(F.struct("weight", "root"))["root"].alias("largest"),
            self._chunks(F.max("weight")).alias("inside"),
            self._chunks(F.sum("weight") - F.max("weight")).alias("outside"),
        )
        n_inner = F.col("inside")
        n_outer = F.col("outside")
        node_hash = F.xxhash64("node")
        in_largest = F.col("root") == F.col("largest")
        inner_chunk = n_outer + F.pmod(node_hash, n_inner)
        outer_chunk = F.pmod(node_hash, n_outer)
        chunk = F.when(in_largest, inner_chunk).otherwise(outer_chunk)
        paired_chunks = F.sequence(
            F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        )
        tile = F.least(chunk, "partner") * (n_outer + n_inner) + F.greatest(
            chunk, "partner"
        )
        return (
            lookup_join(
                members, layout.filter(n_outer > 0), "block", "inner", spread_by="node"
            )
            .withColumn("partner", F.explode(F.array_remove(paired_chunks, chunk)))
            .select("block", "node", "root", tile.alias("tile"))
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        similarity = self._similarity

        def join_tile(tile: pa.Table) -> pa.Table:
            sets = [
                np.frombuffer(shingles, np.uint64)
                for shingles in tile["shingles"].to_pylist()
            ]
            roots = tile["root"].to_numpy()
            new_roots = CountTree(sets, similarity).components(roots)
            return pa.table(
                {
                    "node": roots[roots != new_roots],
                    "root": new_roots[roots != new_roots],
                }
            )

        with_shingles = tiles.join(self._shingles.hint("merge"), "node")
        return with_shingles.groupBy("block", "tile").applyInArrow(
            join_tile, "node long, root long"
        )

    def _chunks(self, weight: Column) -> Column:
        return F.ceil(weight / self._chunk_shingles)
