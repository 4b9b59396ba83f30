"""Test graph-based near-duplicate embedding search against a brute-force reference."""

import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import flat_graph, queries, vector_duplicates
from ebbwatch.llm.clusters import Clusters, codebook_sizes
from ebbwatch.llm.tables import read_corpus_table
from ebbwatch.llm.vector_duplicates import (
    GraphSettings,
    find_vector_duplicates,
    estimate_required_overlap,
)
from ebbwatch.llm.vectors import Vectors
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import find_connected_components, write_table

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def brute_force_deduplicate(rows):
    ids, matrix, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = find_connected_components(ids[np.argwhere(adjacency)].tolist())
    link_counts = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return sort_rows(
        (vec_id, n, roots.get(vec_id, vec_id), roots.get(vec_id, vec_id) == vec_id)
        for vec_id, n in link_counts
    )


def add_near_threshold_vectors(rng, matrix):
    """Return the normalised rows, then one neighbour per row just above the cosine threshold."""
    unit_vectors = Vectors(matrix).units()
    noise = rng.normal(size=matrix.shape)
    orthogonal = Vectors(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    ).units()
    return np.vstack(
        [unit_vectors, 0.9801 * unit_vectors + math.sqrt(1 - 0.9801**2) * orthogonal]
    )


def make_single_label_rows(*matrices):
    return [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.vstack(matrices).tolist())
    ]


def compute_audit_recall(spark, rows, link_counts):
    """Return the audit's recall estimate, given the number of links found for each id."""
    nodes_df = create_small_dataframe(
        spark, rows, "vec_id bigint, vector array<double>, label int"
    )
    nodes_df = nodes_df.withColumns({"copies": F.expr("1L"), "realm": F.lit("all")})
    degrees_df = create_small_dataframe(
        spark, link_counts.items(), "vec_id bigint, n_links bigint"
    )
    return vector_duplicates._estimate_recall(
        nodes_df, nodes_df.limit(0), degrees_df, GraphSettings()
    )


@pytest.fixture(scope="module")
def planted():
    """Return random vectors, near-threshold pairs, a chain, a dense cluster and exact duplicates.

    The dense cluster holds about a third of the rows.
    """
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(700, 24))
    neighbours = random_vectors[:200] + rng.normal(size=(200, 24)) * rng.uniform(
        0.1, 0.3, (200, 1)
    )
    angles = np.arange(20)[:, None] * 0.15
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((20, 22))])
    dense_cluster = random_vectors[300] + rng.normal(size=(500, 24)) * 0.11
    matrix = np.vstack(
        [
            random_vectors,
            neighbours,
            chain,
            dense_cluster,
            dense_cluster[:30],
            random_vectors[:5],
        ]
    )
    labels = rng.random(len(matrix)) < 0.15
    ids = rng.permutation(len(matrix)) - 50
    return list(zip(ids.tolist(), matrix.tolist(), map(int, labels), strict=True))


def test_robust_prune_drops_candidate_occluded_by_closer_neighbour():
    angles = np.array([0, 0.1, 0.2, -0.3])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[3, flat_graph.NO_NODE, 2, 1]])
    neighbours = flat_graph.robust_prune(
        unit_vectors, np.array([0]), candidates, degree=3, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 3, flat_graph.NO_NODE]]


def test_search_from_medoid_finds_originals_of_unindexed_near_duplicates():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1000, 32))
    unit_vectors = Vectors(matrix).units(np.float32)
    query_vectors = Vectors(matrix + 0.1 * rng.normal(size=matrix.shape)).units(
        np.float32
    )
    edges = flat_graph.build_graph(
        unit_vectors, degree=16, beam_width=12, alpha=1.2, seed=0
    )
    matches = flat_graph.range_search(
        unit_vectors, edges, query_vectors, beam_width=12, min_cosine=0.97
    )
    assert matches.sum() == matches.trace() >= 950


def test_self_search_avoids_full_scan_for_most_nodes(monkeypatch):
    comparison_masks = []
    original_in_range = flat_graph._in_range
    rng = np.random.default_rng(1)
    monkeypatch.setattr(
        flat_graph,
        "_in_range",
        lambda *args: comparison_masks.append(args[2]) or original_in_range(*args),
    )
    unit_vectors = add_near_threshold_vectors(rng, rng.normal(size=(500, 32))).astype(
        np.float32
    )
    edges = flat_graph.build_graph(
        unit_vectors, degree=16, beam_width=12, alpha=1.2, seed=0
    )
    matches = flat_graph.range_search(
        unit_vectors, edges, None, beam_width=12, min_cosine=0.98
    )
    assert (matches | matches.T).trace(500) >= 495
    assert sum(map(np.count_nonzero, comparison_masks)) < matches.size / 10


def test_near_duplicates_share_a_cluster_at_high_cluster_counts():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(8000, 64))
    unit_vectors = Vectors(matrix).units()
    near_duplicates = Vectors(matrix + 0.19 * rng.normal(size=matrix.shape)).units()
    clusters = Clusters.fit(
        unit_vectors[:4096], codebook_sizes(4096, 256), min_distance=0.2
    )
    original_clusters = clusters.nearest(unit_vectors, 3)
    duplicate_clusters = clusters.nearest(near_duplicates, 3)
    assert len(np.unique(original_clusters)) > 3500
    assert (original_clusters[:, :, None] == duplicate_clusters[:, None]).any(
        axis=(1, 2)
    ).mean() > 0.95


@pytest.mark.parametrize("shape", [{}, {"shard_rows": 100, "max_centres": 8}])
def test_links_and_components_match_brute_force(spark, planted, shape):
    rows = find_vector_duplicates(
        make_embeddings_df(spark, planted), GraphSettings(**shape)
    ).collect()
    assert sort_rows(row[:4] for row in rows) == brute_force_deduplicate(planted)
    assert {row.audited_recall for row in rows} == {1.0}


def test_threshold_pairs_near_oversized_cluster_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=64)
    dense_cluster = centre + 0.16 * rng.normal(size=(4500, 64))
    rows = make_single_label_rows(
        dense_cluster,
        add_near_threshold_vectors(rng, centre + 0.3 * rng.normal(size=(300, 64))),
    )
    assert collect_sorted_rows(
        find_vector_duplicates(make_embeddings_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_deduplicate(rows)


def test_link_found_by_only_some_shards_is_grouped_and_counted_once(spark, monkeypatch):
    def search_even_shards_only(shard, settings):
        return original_search(shard, settings)[
            : 0 if shard["cluster"][0].as_py() % 2 else None
        ]

    rng = np.random.default_rng(5)
    original_search = vector_duplicates._search_graph
    monkeypatch.setattr(vector_duplicates, "_search_graph", search_even_shards_only)
    rows = make_single_label_rows(
        add_near_threshold_vectors(rng, rng.normal(size=(600, 32)))
    )
    low_recall_settings = GraphSettings(
        shard_rows=300, degree=3, beam_width=1, min_recall=0.0
    )
    results = find_vector_duplicates(
        make_embeddings_df(spark, rows), low_recall_settings
    ).collect()
    component_sizes = Counter(row.component_id for row in results)
    assert {(row.n_links, component_sizes[row.component_id]) for row in results} == {
        (0, 1),
        (1, 2),
    }


def test_audit_raises_when_recall_is_below_minimum(spark, planted, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "ATTEMPTS", 1)
    no_overlap_settings = GraphSettings(
        overlap=1, min_shared=0, shard_rows=30, min_recall=1.0
    )
    with pytest.raises(RuntimeError, match="sampled links"):
        find_vector_duplicates(make_embeddings_df(spark, planted), no_overlap_settings)


def test_dense_cluster_does_not_mask_missed_pairs_in_audit(spark):
    rng = np.random.default_rng(6)
    dense_cluster = rng.normal(size=32) + 0.01 * rng.normal(size=(500, 32))
    rows = make_single_label_rows(
        dense_cluster, add_near_threshold_vectors(rng, rng.normal(size=(4, 32)))
    )
    assert (
        compute_audit_recall(
            spark, rows, dict.fromkeys(range(500), 499) | {500: 1, 504: 1}
        )
        == 0.25
    )


@pytest.mark.parametrize("size", [300, 1500])
def test_audit_measures_recall_with_fixed_probe_count_when_no_links_exist(
    spark, monkeypatch, size
):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda v: broadcast_values.append(v) or original_broadcast(v),
    )
    rows = make_single_label_rows(np.random.default_rng(7).normal(size=(size, 32)))
    small_audit_settings = GraphSettings(audit_sample_rows=40, audit_planted_rows=60)
    results = find_vector_duplicates(
        make_embeddings_df(spark, rows), small_audit_settings
    ).collect()
    assert sort_rows(row[:4] for row in results) == brute_force_deduplicate(rows)
    assert 0.95 <= results[0].audited_recall <= 1
    assert [
        len(value) for value in broadcast_values if isinstance(value, pa.Table)
    ] == [100]


def test_split_shard_has_no_links_and_zero_recall_without_graph_search(
    spark, monkeypatch
):
    def search_without_graph_matches(shard, settings):
        no_matches = np.zeros((len(shard), len(shard)), bool)
        with mock.patch.object(flat_graph, "range_search", return_value=no_matches):
            return original_search(shard, settings)

    rng = np.random.default_rng(8)
    original_search = vector_duplicates._search_graph
    rows = make_single_label_rows(
        add_near_threshold_vectors(rng, rng.normal(size=(200, 32)))
    )
    split_shard_settings = GraphSettings(
        shard_rows=100, audit_planted_rows=20, min_recall=0
    )
    monkeypatch.setattr(
        vector_duplicates, "_nearest_clusters", lambda *_: F.expr("array(0L)")
    )
    embeddings_df = make_embeddings_df(spark, rows)
    assert collect_sorted_rows(
        find_vector_duplicates(embeddings_df, split_shard_settings), *RESULT_COLUMNS
    ) == brute_force_deduplicate(rows)
    monkeypatch.setattr(
        vector_duplicates, "_search_graph", search_without_graph_matches
    )
    result_df = find_vector_duplicates(embeddings_df, split_shard_settings)
    assert set(collect_sorted_rows(result_df, "n_links", "kept", "audited_recall")) == {
        (0, True, 0.0)
    }


def test_dense_cluster_links_are_counted_without_cross_joining_partitions(
    spark, monkeypatch
):
    comparison_dfs = []
    original_fn = vector_duplicates._meetings
    rng = np.random.default_rng(9)

    def record_comparisons(*args):
        comparison_dfs.append(original_fn(*args))
        return comparison_dfs[-1]

    monkeypatch.setattr(vector_duplicates, "_meetings", record_comparisons)
    dense_cluster = rng.normal(size=32) + 0.02 * rng.normal(size=(3000, 32))
    rows = make_single_label_rows(
        dense_cluster,
        dense_cluster[:5],
        add_near_threshold_vectors(rng, dense_cluster[:9])[9:],
    )
    small_shard_settings = GraphSettings(shard_rows=50, audit_planted_rows=20)
    result_df = find_vector_duplicates(
        make_embeddings_df(spark, rows), small_shard_settings
    )
    unit_vectors = Vectors(np.array([vector for _, vector, _ in rows])).units()
    expected = [
        (vec_id, n - 1, 0)
        for vec_id, n in enumerate((unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1))
    ]
    assert sorted(result_df.select(*RESULT_COLUMNS[:3]).collect()) == expected
    # Comparing all thirty partitions pairwise would shuffle every vector thirty times.
    assert sum(df.count() for df in comparison_dfs) < 3 * len(rows)


def test_required_overlap_increases_with_cluster_count():
    unit_vectors = Vectors(np.random.default_rng(10).normal(size=(4096, 64))).units(
        np.float32
    )
    coarse_clusters, fine_clusters = (
        Clusters.fit(unit_vectors[:2048], [64] * levels, min_distance=0.2)
        for levels in (1, 4)
    )
    assert (
        estimate_required_overlap(coarse_clusters, unit_vectors, GraphSettings()) == 3
    )
    assert estimate_required_overlap(fine_clusters, unit_vectors, GraphSettings()) > 5


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    expected_unlinked = [(row[0], 0, row[0], True) for row in rows]
    rows += [*[(30, [1.0, 0.0], 1)] * 2, (31, [1.0, 0.0], 1), (32, [1e300, 1e298], 1)]
    rows += [(40, [1.0, 0.0, 0.0, 0.0], 3), (41, [49.0, 7.0, 7.0, 1.0], 3)]
    expected_linked = [*[(30, 2, 30, True)] * 2, (31, 2, 30, False), (32, 2, 30, False)]
    expected_linked += [(40, 1, 40, True), (41, 1, 40, False)]
    embeddings_df = make_embeddings_df(spark, rows).withColumns(
        {"vector": F.lit(0), "n_links": F.lit(7)}
    )
    assert collect_sorted_rows(
        find_vector_duplicates(embeddings_df), *RESULT_COLUMNS
    ) == sort_rows(expected_unlinked + expected_linked)


def test_float32_pairs_at_threshold_are_compared_in_double_precision(spark):
    start_angles = np.random.default_rng(3).uniform(0, 6, 60)
    angles = np.column_stack([start_angles, start_angles + math.acos(0.98)]).ravel()
    matrix = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    rows = [
        (vec_id, vector, vec_id // 2) for vec_id, vector in enumerate(matrix.tolist())
    ]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )
    expected = brute_force_deduplicate(rows)
    assert {row[1] for row in expected} == {0, 1}
    assert (
        collect_sorted_rows(find_vector_duplicates(embeddings_df), *RESULT_COLUMNS)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_vector_duplicates(make_embeddings_df(spark, [])).collect() == []


def test_sample_with_injected_near_duplicates_matches_brute_force(
    spark, sample_dir, tmp_path
):
    rows = read_corpus_table(spark, sample_dir, "embeddings").collect()
    rng = np.random.default_rng(0)
    for vec_id, vector, label in rows[::5]:
        near_duplicate = vector + rng.uniform(0, 0.3) * np.std(vector) * rng.normal(
            size=len(vector)
        )
        rows.append((-1 - vec_id, near_duplicate.astype(np.float32).tolist(), label))
    result_df = queries.near_duplicate_embeddings(
        spark, write_table(tmp_path, "embeddings", rows)
    )
    expected = brute_force_deduplicate(rows)
    assert (
        collect_sorted_rows(result_df, *RESULT_COLUMNS) == expected
        and sum(row[1] for row in expected) > 20
    )
