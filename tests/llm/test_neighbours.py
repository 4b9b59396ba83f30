"""Tests for vantage-point tree search, using brute-force k-NN as the reference."""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from ebbwatch.llm import neighbours, queries
from ebbwatch.llm.tables import read_corpus_table
from ebbwatch.llm.vantage_tree import TopKNeighbours, VantageTree
from ebbwatch.llm.vectors import Vectors, chord_distance
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import assert_same_rows, collect_sorted_rows


def make_embeddings_df(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    results = []
    for i in np.flatnonzero(np.isin(ids, query_ids)):
        scores = (matrix * matrix[i]).sum(axis=1) / (norms * norms[i])
        top_k = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        results += [
            (int(ids[i]), rank + 1, int(ids[j]), float(scores[j]))
            for rank, j in enumerate(top_k)
        ]
    return results


def test_larger_approximation_factor_reduces_comparisons_within_error_bound():
    ids = np.arange(5000)
    matrix = np.random.default_rng(0).normal(size=(5000, 5))
    tree = VantageTree.build(ids, matrix, leaf_rows=16, seed=0)
    full_scan, exact, approximate = (
        TopKNeighbours(ids[:200], Vectors(matrix[:200]), 5) for _ in range(3)
    )
    tree.scan(full_scan, ids[:200])
    tree.search(exact, 1.0, ids[:200])
    tree.search(approximate, 3.0, ids[:200])
    assert (exact.ids == full_scan.ids).all()
    assert 2 * approximate.comparisons < exact.comparisons < full_scan.comparisons / 5
    assert (approximate.ids != full_scan.ids).any()
    assert (
        chord_distance(approximate.scores) <= 3 * chord_distance(full_scan.scores)
    ).all()


def test_factor_one_is_exact_across_shards_and_blocks_with_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 40)
    matrix = np.random.default_rng(1).normal(size=(900, 7))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), start=-100))
    embeddings_df = make_embeddings_df(spark, rows)
    index = neighbours.build_index(embeddings_df, shard_rows=200, leaf_rows=8)
    query_df = embeddings_df.where("vec_id % 7 = 0")
    expected = brute_force_neighbours(rows, range(-98, 800, 7), 5)
    assert_same_rows(index.search(query_df, 5).collect(), expected, 1e-14)
    recall_by_factor = index.measure_recall(query_df, 5, [1.0, 1000.0])
    assert recall_by_factor[1.0] == 1 > recall_by_factor[1000.0]


def test_clustered_queries_prune_most_shards_and_stay_exact(spark, monkeypatch):
    rng = np.random.default_rng(3)
    routed_counts = []
    original_map_batches = neighbours.map_batches

    def spy_map_batches(*args):
        df = original_map_batches(*args)
        if "group" in df.columns:
            routed_counts.append(df.count())
        return df

    monkeypatch.setattr(neighbours, "map_batches", spy_map_batches)
    matrix = (
        rng.choice(rng.normal(size=(20, 32)), 4000) + rng.normal(size=(4000, 32)) / 4
    )
    rows = list(enumerate(matrix.tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    expected = brute_force_neighbours(rows, range(0, 4000, 20), 5)
    index = neighbours.build_index(embeddings_df, shard_rows=200, leaf_rows=16)
    query_df = embeddings_df.where("vec_id % 20 = 0")
    num_shards = index.trees.count()
    for shards_per_group in (1, num_shards):
        result_df = replace(index, group_shards=shards_per_group).search(query_df, 5)
        assert_same_rows(result_df.collect(), expected, 1e-14)
    home_shard_routes, per_shard_routes, _, single_group_routes = routed_counts
    assert (
        home_shard_routes == single_group_routes == 200
        and per_shard_routes < 200 * num_shards / 5
    )


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1.0, 0.0]), (20, [1.0, 2.0, 3.0])]
    rows += [
        (10, [1e300, 0.0]),
        (11, [3e-300, 4e-300]),
        *[(12, [-1.0, 0.0])] * 2,
        (12, [5.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(spark, rows).withColumns(
        {"vector": F.lit(1), "shard": F.lit("x")}
    )
    expected = [
        (10, 1, 11, 0.6),
        (10, 2, 12, -1.0),
        (11, 1, 10, 0.6),
        (11, 2, 12, -0.6),
    ]
    expected += [(12, 1, 11, -0.6), (12, 2, 10, -1.0)]
    assert_same_rows(
        neighbours.build_index(embeddings_df).search(embeddings_df, 5).collect(),
        expected,
    )


def test_float32_vectors_are_stored_as_float32_and_scored_in_float64(spark):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(120, 6)) * 10.0 ** rng.integers(-36, 37, (120, 1))
    ).astype("f4")
    rows = list(enumerate(matrix.tolist()))
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    index = neighbours.build_index(embeddings_df, shard_rows=50, leaf_rows=8)
    assert index.trees.agg(F.sum(F.octet_length("vectors"))).first()[0] == matrix.nbytes
    assert_same_rows(
        index.search(embeddings_df, 5).collect(),
        brute_force_neighbours(rows, range(120), 5),
        1e-14,
    )


def test_empty_input_returns_no_neighbours(spark):
    embeddings_df = make_embeddings_df(spark, [])
    index = neighbours.build_index(embeddings_df)
    assert (
        index.search(embeddings_df, 5, index.choose_factor(embeddings_df, 5)).collect()
        == []
    )


def test_sample_recall_is_at_least_95_percent(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir, "embeddings").collect()
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(rows, range(0, len(rows), 50), 5)
    }
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)
