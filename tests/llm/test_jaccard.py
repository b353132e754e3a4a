"""Test the Jaccard similarity join and its building blocks against brute-force results."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelflift.llm import jaccard
from shelflift.llm.blocking import blocks, level_keys
from shelflift.llm.components import connected_components
from shelflift.llm.count_tree import CountTree
from shelflift.llm.jaccard import drop_near_duplicates, jaccard_components
from shelflift.llm.shingles import Similarity, shingle_sets
from shelflift.llm.sieve import build_bloom_filter, might_contain
from shelflift.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components_by_brute_force,
    create_documents_df,
    generate_text,
    get_shingles,
)
from tests.support import (
    LARGE_INPUT_CONF,
    index_by_key,
    column,
    collect_rows,
    session_with,
)


def generate_near_duplicates(
    seed: int, num_words: int, num_copies: int, max_edits: int
) -> list[str]:
    """Generate copies of one text with random word substitutions, deletions and insertions."""
    rng, texts = random.Random(seed), []
    for _ in range(num_copies):
        words = generate_text(seed, num_words).split()
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "vwxyz", k=rng.randint(0, 2)
            )
        texts.append(" ".join(words))
    return texts


def generate_similarity_corpus() -> list[str]:
    """Generate clusters at each level boundary, a large cluster and overlapping text windows."""
    clusters = [
        generate_near_duplicates(n, n, 8, 1 + n // 30)
        for n in (2, 5, 8, 11, 19, 35, 66, 130, 260)
    ]
    words = generate_text(99, 400).split()
    windows = [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    texts = [
        *sum(clusters, []),
        *generate_near_duplicates(7, 120, 150, 6),
        *windows,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 40), (2, 100)])
def test_similar_pairs_share_a_block_and_count_tree_matches_brute_force(
    spark, words, percent
):
    texts, similarity = [
        text or "" for text in generate_similarity_corpus()
    ], Similarity(words, percent / 100)
    texts = [text for text in texts if text.strip()]
    hashed_shingles = list(shingle_sets(pa.array(texts), words))
    raw_shingles = [get_shingles(text, words) for text in texts]
    block_rows = collect_rows(blocks(create_documents_df(spark, texts), similarity))
    doc_keys = [
        set(level_keys(shingles, similarity).values()) for shingles in hashed_shingles
    ]
    doc_blocks = [
        {row["block"] for row in block_rows if row["key"] in keys} for keys in doc_keys
    ]
    for i, left in enumerate(raw_shingles):
        for j, right in enumerate(raw_shingles[:i]):
            if left != right and 100 * len(left & right) >= percent * len(left | right):
                assert doc_blocks[i] & doc_blocks[j]
    labels = CountTree(hashed_shingles, similarity).components(np.arange(len(texts)))
    assert labels.tolist() == components_by_brute_force(raw_shingles, percent)


def test_components_match_brute_force_with_chunked_blocks(spark):
    texts = generate_similarity_corpus()
    raw_shingles = [get_shingles(text, 4) for text in texts]
    docs_df = create_documents_df(session_with(spark, LARGE_INPUT_CONF), texts)
    actual = index_by_key(
        jaccard_components(docs_df, 4, 0.85, chunk_shingles=3000), "doc_id"
    )
    assert [actual[doc_id]["n_shingles"] for doc_id in sorted(actual)] == list(
        map(len, raw_shingles)
    )
    assert [
        actual[doc_id]["component_id"] for doc_id in sorted(actual)
    ] == components_by_brute_force(raw_shingles, 85)


def test_near_duplicates_linked_only_via_original_need_no_second_pass(
    spark, monkeypatch
):
    words = generate_text(1, 100).split()
    variants = [
        [*words[:pos], f"edit{pos}", *words[pos + 1 :]] for pos in range(4, 96, 4)
    ]
    tile_counts = []
    original_remaining_tiles = jaccard._BlockJoin._remaining_tiles

    def spy_remaining_tiles(join, members):
        tile_counts.append(original_remaining_tiles(join, members).count())
        return original_remaining_tiles(join, members)

    monkeypatch.setattr(jaccard._BlockJoin, "_remaining_tiles", spy_remaining_tiles)
    docs_df = create_documents_df(spark, map(" ".join, [*variants, words]))
    components_df = jaccard_components(docs_df, 4, 0.9, chunk_shingles=1000)
    assert (
        set(column(components_df, "doc_id", "component_id").values()),
        tile_counts,
    ) == ({0}, [0])


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:17]).upper(), " ".join(words[4:])]
    tree = CountTree(list(shingle_sets(pa.array(texts), 1)), Similarity(1, 0.85))
    assert tree.components(np.arange(3)).tolist() == [0, 0, 2]


def test_shared_boilerplate_produces_no_blocks(spark):
    texts = [
        f"{generate_text(0, 80)}\n{generate_text(seed, 100)}" for seed in range(1, 200)
    ]
    assert blocks(create_documents_df(spark, texts), Similarity()).isEmpty()


def test_deduplication_keeps_one_row_per_cluster_without_clustering_blank_texts(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [(5, text), (3, f"{text} More."), (3, f"{text} More."), (None, text.upper())]
    rows += [
        (3, other_text),
        (8, None),
        (9, None),
        (9, None),
        (10, ""),
        (None, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_literal_df(spark, rows, "doc_id long, text string")
    )
    assert sorted(
        (tuple(row.values()) for row in collect_rows(deduplicated_df)), key=str
    ) == sorted(
        [
            (3, f"{text} More."),
            (3, other_text),
            (8, None),
            (9, None),
            (10, ""),
            (None, "alone"),
        ],
        key=str,
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 300)), (7000, 7000)]
    roots_df = connected_components(
        create_literal_df(spark, edges, "node long, root long")
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )
    assert column(roots_df, "node", "root") == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(1000), F.xxhash64("id"))
    filtered_df = spark.range(20_000).filter(
        might_contain(bloom_filter, F.xxhash64("id"))
    )
    ids = {row["id"] for row in collect_rows(filtered_df)}
    assert ids >= set(range(1000)) and len(ids) < 1200
