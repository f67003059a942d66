"""Tests for near-duplicate detection and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from pulsemart.llm import candidates
from pulsemart.llm.components import connected_components
from pulsemart.llm.minhash import MinHash
from pulsemart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_groups_match_brute_force(spark, texts, width=5, percent=80):
    words = [text.split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} for w in words
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert 1 < len(set(expected.values())) < len(texts)
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), MinHash(width, percent)
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == expected


def make_adversarial_corpus() -> list[str]:
    """Build a chain of edits, a cluster near the threshold, and pairs that all share a passage."""
    chain = [generate_text("chain", 150)]
    for step in range(40):
        chain.append(replace_words(chain[-1], step, 3))
    cluster = [replace_words(generate_text("cloud", 120), i, i % 4) for i in range(120)]
    cluster += [replace_words(text, "again", 1) for text in cluster[::3]]
    overlapping_pairs = [
        f"{generate_text('passage', 100)} {generate_text(i // 2, 20)} {i}"
        for i in range(60)
    ]
    texts = chain + cluster + overlapping_pairs
    return random.Random(0).sample(texts, len(texts))


def test_jaccard_threshold_is_exact(spark):
    words = [f"w{i}" for i in range(102)]
    at_threshold = " ".join(words[:87])
    below_threshold = " ".join(words[16:])
    assert_groups_match_brute_force(
        spark, [at_threshold, " ".join(words), below_threshold], width=3, percent=85
    )


@pytest.mark.parametrize("block_sets", [candidates.BLOCK_SETS, 8])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_sets
):
    monkeypatch.setattr(candidates, "BLOCK_SETS", block_sets)
    assert_groups_match_brute_force(spark, make_adversarial_corpus())


def test_joins_shingle_sets_only_for_oversized_groups(spark, monkeypatch):
    large_group = [replace_words(generate_text("crowd", 200), i, 1) for i in range(20)]
    pairs = [replace_words(generate_text(i // 2, 200), i, 1) for i in range(100)]
    df_class = type(spark.range(0))
    original_join = df_class.join
    joined_row_counts = []

    def spy_join(left, right, *args):
        if "shingles" in right.columns:
            joined_row_counts.append(right.count())
        return original_join(left, right, *args)

    monkeypatch.setattr(df_class, "join", spy_join)
    monkeypatch.setattr(candidates, "BLOCK_SETS", 8)
    assert_groups_match_brute_force(spark, large_group + pairs)
    assert joined_row_counts == [len(large_group)]


def test_handles_edge_case_rows_inside_and_outside_oversized_group(spark, monkeypatch):
    monkeypatch.setattr(candidates, "BLOCK_SETS", 8)
    ids = [None, None, 5, 5, *range(6, 22)]
    large_group = [
        (doc_id, replace_words(generate_text("crowd", 200), i, 1))
        for i, doc_id in enumerate(ids)
    ]
    rows = [*large_group, *large_group[:3], (1, None), (2, "")]
    groups_df = group_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    actual = Counter(
        (row.component_id, row.group_size, row.kept) for row in groups_df.collect()
    )
    assert actual == {
        (5, 23, True): 3,
        (5, 23, False): 20,
        (1, 1, True): 1,
        (2, 1, True): 1,
    }


def test_boilerplate_overlap_yields_no_shared_rare_shingles(spark, monkeypatch):
    shingle_sets = [
        [*range(70), *range(1000 * node, 1000 * node + 30)] for node in range(1, 20)
    ]
    shingle_sets.append(shingle_sets[0][1:])
    shingles_df = spark.createDataFrame(
        [(shingles,) for shingles in shingle_sets], "shingles array<long>"
    )
    monkeypatch.setattr(candidates, "MAX_COMMON_SHINGLES", 80)
    common = candidates.find_common_shingles(shingles_df)
    assert common.to_pylist() == list(range(70))
    rare = MinHash().rare_shingles(pa.array(shingle_sets), common).to_pylist()
    assert [
        (a, b) for a, b in combinations(range(20), 2) if {*rare[a]} & {*rare[b]}
    ] == [(0, 19)]


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash()
    assert (1 - 0.8**6) ** minhash.n_bands < 1e-6
    errors = []
    for seed in range(100):
        texts = pa.array(
            [generate_text(seed, 200), replace_words(generate_text(seed, 200), seed, 8)]
        )
        a, b = minhash.shingle_sets(texts)
        similarity = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        errors.append(
            np.mean(minhash.signature(a) == minhash.signature(b)) - similarity
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035


def test_keeps_one_edge_case_document_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert_columns_preserved(deduplicated_df, odd_docs, [])
    expected = [1, 4, 4, None, None, 7, 8, 9, 10, 11, 13, 14, 15, -(2**62), 2**62]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.usefixtures("crowded")
class TestWithHotKeys:
    def test_finds_components_of_chain_star_and_isolated_edges(self, spark):
        chain = random.Random(0).sample(range(40), 40)
        edges = [
            *pairwise(chain),
            *((150, leaf) for leaf in range(100, 200)),
            (7000, 7001),
        ] * 2
        edges_df = spark.createDataFrame(
            [*edges, (None, 3), (9000, 9000)], "node long, parent long"
        )
        roots = reference_connected_components(
            {node for edge in edges for node in edge}, edges
        )
        expected = sorted((node, root) for node, root in roots.items() if node != root)
        assert sorted(connected_components(edges_df).collect()) == expected

    def test_groups_many_exact_and_near_duplicates(self, spark):
        near_duplicates = [
            replace_words(generate_text("near", 200), i, 1) for i in range(30)
        ]
        assert_groups_match_brute_force(
            spark,
            [*[generate_text("same", 50)] * 30, *near_duplicates, generate_text(0, 50)],
        )
