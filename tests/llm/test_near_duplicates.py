"""Near-duplicate clusters match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from offermill.frames import create_literal_df
from offermill.llm import hyperminhash
from offermill.llm.components import connected_components
from offermill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from offermill.llm.queries import near_duplicate_report
from offermill.llm.words import RaggedArray, lengths_to_offsets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_random_words, prose
from tests.support import assert_same_rows, interrupt, fetch_sql_rows


def shingle_set(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_clusters(rows, shingle_size):
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    min_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def sketches(*hash_sets):
    return hyperminhash.sketch(
        RaggedArray(
            np.concatenate(hash_sets), lengths_to_offsets(list(map(len, hash_sets)))
        )
    )


def test_near_duplicate_report_matches_brute_force(spark, medium_dir):
    rows = fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        near_duplicate_report(spark, medium_dir), brute_force_clusters(rows, 2)
    )


def test_edge_cases_chains_and_large_borderline_cluster_match_brute_force(spark):
    base, chain = prose(1, 150), [prose(2, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 6))
    texts = [
        *(replace_random_words(base, seed, 2 + seed % 9) for seed in range(150)),
        *[base] * 40,
        *chain,
        *(f"{prose(3, 100)} {prose(seed, 40)}" for seed in range(10, 50)),
        "a b c d e f",
        "a b c d e",
        "p q r s t",
        "p q r s",
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    clusters_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(2, cell_bytes=100_000)
    )
    assert_same_rows(clusters_df, brute_force_clusters(rows, 2))


def test_shared_passage_alone_does_not_trigger_cross_cell_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr("offermill.llm.near_duplicates._links_across_cells", interrupt)
    rows = [(seed, f"{prose(1000, 170)} {prose(seed, 30)}") for seed in range(400)]
    clusters_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(cell_bytes=100_000)
    )
    assert clusters_df.where("kept").count() == len(rows)


def test_variants_similar_only_to_original_form_one_cluster(spark):
    original = prose(1000, 170)
    rows = [
        *((seed, f"{original} {prose(seed, 30)}") for seed in range(400)),
        (400, original),
    ]
    clusters_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(cell_bytes=100_000)
    )
    assert_same_rows(clusters_df.groupBy("component_id").count(), [(0, len(rows))])


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 300)
    expected_rows = [
        (1, replace_random_words(text, 0, 2)),
        (5, prose(2)),
        (6, None),
        (6, None),
        (7, ""),
        (None, "z"),
    ]
    duplicate_rows = [
        (2, text),
        (3, text.upper()),
        (None, text),
        (5, prose(2)),
        (None, "z"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows)
    )
    assert_same_rows(deduplicated_df, documents(spark, expected_rows))


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 400)), (7, 7)]
    components_df = connected_components(
        create_literal_df(spark, edges, "node long, peer long")
    )
    expected = [(node, 0) for node in range(1, 40)]
    assert_same_rows(
        components_df, expected + [(node, 100) for node in (*range(101, 400), 500)]
    )


@pytest.mark.parametrize("size", [10, 200, 5000])
def test_pairs_at_threshold_share_lsh_band_and_have_unbiased_jaccard_estimates(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(200):
        union = rng.integers(0, 2**64, size, np.uint64)
        left = union[size // 10 :]
        right = union[: -size // 10]
        registers = sketches(left, right)
        bands = hyperminhash.compute_band_keys(
            registers, hyperminhash.choose_band_width(0.8)
        )
        assert (bands[0] == bands[1]).any()
        sizes = len(left), np.array([len(right)])
        estimates.append(
            hyperminhash.estimate_jaccard(registers[0], registers[1:], *sizes)
        )
    assert np.mean([estimate for estimate, _ in estimates]) == pytest.approx(
        0.8, abs=0.006
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketches(
        *np.random.default_rng(0).integers(0, 2**64, (400, 2000), np.uint64)
    )
    pairs = combinations(registers, 2)
    observed = [np.count_nonzero((left == right) & (left > 0)) for left, right in pairs]
    expected = hyperminhash.expected_collisions(2000, np.array([2000]))[0]
    assert np.mean(observed) == pytest.approx(expected, rel=0.1)
