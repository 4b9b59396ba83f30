"""Tests for Sainte-Lague apportionment and the invariants of source mixing."""

import json
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.llm import mixing, queries
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import evaluate_expression, collect_sorted_rows
from tests.llm.corpus import write_table

DOC_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS = {"big": 1, "small": 5, "middle": 2, None: 1}


@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=7).filter(any), st.integers(0, 80)
)
@settings(max_examples=300, deadline=None)
def test_apportion_matches_sequential_sainte_lague(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)), key=lambda i: Fraction(votes[i], 2 * expected[i] + 1)
            )
        ] += 1
    assert mixing.apportion([Fraction(vote) for vote in votes], seats) == expected


def test_excess_over_cap_is_fully_redistributed():
    assert mixing.allocate_capped_shares(100, [3, 2, 1, 1, 0], [3, 40, 500, 0, 9]) == [
        3,
        40,
        57,
        0,
        0,
    ]


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [None, "", " \x0b ", "a\u00a0b", " a\tb\x0cc\r\nd "]
    assert evaluate_expression(
        spark, mixing.word_count("text"), "text string", texts
    ) == [0, 0, 0, 1, 4]


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(3)
    sources = (
        ["big"] * 400
        + ["small"] * 6
        + ["middle"] * 120
        + [None] * 60
        + ["unweighted"] * 9
    )
    rows = [
        (doc_id, source, rng.randint(1, 300)) for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "big", 50),
        (900, "big", None),
        (901, "middle", 0),
        *[(902, "middle", 70)] * 3,
    ]
    return create_small_dataframe(spark, rows, DOC_SCHEMA)


def test_every_shard_gets_its_quota_of_whole_blocks(sized):
    plan = mixing.plan_mix(
        mixing.measure_sources(sized), WEIGHTS, block_tokens=32, shards=5
    )
    rows = mixing.mix(sized, plan).collect()
    assert len(rows) == sized.count()
    shard_tokens = Counter()
    sampled_tokens = Counter()
    partial_doc_counts = Counter()
    for row in rows:
        assert (
            row.taken
            == sum(piece.n_tokens for piece in row.pieces)
            <= 3 * (row.size or 0)
        )
        sampled_tokens[row.source] += row.taken
        partial_doc_counts[row.source] += row.taken != row.copies * (row.size or 0)
        for shard, first_token, n_tokens in row.pieces:
            assert 0 <= first_token < first_token + n_tokens <= row.size
            shard_tokens[row.source, shard] += n_tokens

    assert plan.targets["small"] == 3 * plan.supplies["small"].tokens
    assert sampled_tokens["unweighted"] == 0 and max(partial_doc_counts.values()) <= 2
    for source, target in plan.targets.items():
        assert abs(sampled_tokens[source] - target) <= 32
        assert all(abs(32 * quota - target / 5) <= 64 for quota in plan.quotas[source])
        for shard, quota in enumerate(plan.quotas[source][:-1]):
            assert shard_tokens[source, shard] == 32 * quota


def test_sampling_depends_on_seed_but_not_partitioning(sized, settings):
    plan = mixing.plan_mix(mixing.measure_sources(sized), WEIGHTS)
    baseline = collect_sorted_rows(mixing.mix(sized, plan), "doc_id", "taken")
    settings({"spark.sql.shuffle.partitions": "9"})
    assert (
        collect_sorted_rows(mixing.mix(sized.repartition(7), plan), "doc_id", "taken")
        == baseline
    )
    assert (
        collect_sorted_rows(mixing.mix(sized, plan, seed=1), "doc_id", "taken")
        != baseline
    )


def test_extra_columns_pass_through_and_rows_repeat_by_copy_count(sized):
    extra_columns = ("row", "cell", "draw", "tokens", "name", "a.b")
    docs_df = sized.withColumns(
        {name: F.lit("mine") for name in (*extra_columns, "Taken")}
    )
    mixed_df = mixing.mix(
        docs_df, mixing.plan_mix(mixing.measure_sources(docs_df), WEIGHTS)
    )
    assert mixed_df.columns[3:] == [
        *extra_columns,
        "source_size",
        "target",
        "pieces",
        "taken",
        "copies",
    ]
    repeated_rows = mixing.repeat_documents(mixed_df).collect()
    assert {row[3:9] for row in repeated_rows} == {("mine",) * 6}
    assert len(repeated_rows) == mixed_df.agg(F.sum("copies")).first()[0]


@pytest.mark.parametrize("rows", [[], [(1, None, "en", "a"), (2, " ", "en", None)]])
def test_corpus_without_words_yields_no_tokens(spark, tmp_path, rows):
    mixed_df = queries.source_mix(spark, write_table(tmp_path, "documents", rows))
    assert collect_sorted_rows(mixed_df, "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ] * len(rows)


def test_sample_mix_follows_cyclic_source_weights(spark, sample_dir):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        rows_by_source[row.source].append(row)
    total_size = sum(row.size for rows in rows_by_source.values() for row in rows)
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(rows_by_source))}
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert rows[0].target == pytest.approx(
            total_size * weights[source] / sum(weights.values())
        )
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 64


def test_source_mix_meets_targets_with_capped_sources_and_long_document(
    spark, tmp_path
):
    sizes_by_source = {
        "A": [300_000, 7, 0],
        "b": [40, 40, 9],
        "c": [900] * 60,
        None: [35_000] * 3,
    }
    doc_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "word\t" * size, "en", source)
        for doc_id, (source, size) in enumerate(doc_sizes)
    ]
    mixed_rows = sorted(
        queries.source_mix(spark, write_table(tmp_path, "documents", rows)).collect()
    )
    assert [(row.source, row.size) for row in mixed_rows] == doc_sizes

    # With weights 1, 2, 3 and 1, "b" and "c" reach their caps and the others split the remainder.
    source_sizes = {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    remainder = sum(source_sizes.values()) - 3 * (source_sizes["b"] + source_sizes["c"])
    targets = {
        "A": remainder / 2,
        "b": 3 * source_sizes["b"],
        "c": 3 * source_sizes["c"],
        None: remainder / 2,
    }
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (source_sizes[source], target)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 64
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_skewed_doc_id_is_split_without_changing_the_mix(spark, monkeypatch):
    docs_df = spark.range(0, 1200, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 4 > 0 THEN id END AS doc_id",
        "CASE WHEN id % 3 < 2 THEN 'web' WHEN id % 4 > 0 THEN 'books' ELSE 'other' END AS source",
        "IF(id % 3 = 0 OR id % 4 = 0, 10, id % 41) AS size",
        "'clash' AS part",
    )
    source_stats = mixing.measure_sources(docs_df.where("source <> 'other'"))
    plan = mixing.plan_mix(source_stats, {"web": 1, "books": 1})
    baseline = mixing.mix(docs_df, plan).collect()

    materialized_dfs = []
    original_materialize = mixing.materialize_table

    def spy_materialize_table(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(mixing, "materialize_table", spy_materialize_table)
    monkeypatch.setattr(mixing, "ROWS_PER_CELL", 20)
    assert sorted(map(str, mixing.mix(docs_df, plan).collect())) == sorted(
        map(str, baseline)
    )
    [skewed_df] = materialized_dfs
    part_counts = (
        skewed_df.where("row.doc_id = 7 AND tokens = 10")
        .groupBy("part")
        .count()
        .collect()
    )
    assert len(part_counts) == 6 and max(row["count"] for row in part_counts) <= 67


def make_weighted_planner(weights, **options):
    return lambda sizes_df: mixing.plan_mix(
        mixing.measure_sources(sizes_df), weights, **options
    )


def assert_matches_full_sort_mix(docs_df, make_plan, seed=0):
    """Assert that the in-place mix matches the reference mix, which sorts every row."""
    full_sort_df = mixing.repeat_documents(
        mixing.mix(docs_df, make_plan(docs_df), seed=seed)
    )
    in_place_df = mixing.mix_documents(docs_df, make_plan, seed=seed)
    assert in_place_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(in_place_df) == collect_sorted_rows(
        full_sort_df, *docs_df.columns
    )


@pytest.mark.parametrize(
    "seed, total", [(0, None), (1, 100), (2, 20_000), (3, 10**6), (4, 0)]
)
def test_in_place_mix_matches_full_sort_mix(sized, seed, total):
    assert_matches_full_sort_mix(
        sized, make_weighted_planner(WEIGHTS, total_tokens=total), seed
    )


def test_in_place_mix_handles_cutoff_within_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_CELL", 20)
    docs_df = spark.range(0, 900, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 7, id) AS doc_id",
        "CASE id % 6 WHEN 1 THEN 'wordless' WHEN 2 THEN 'unplanned' ELSE 'web' END AS source",
        "CASE WHEN id % 3 = 0 THEN 500 WHEN id % 6 = 1 THEN 0 ELSE id % 7 END AS size",
    )
    make_plan = make_weighted_planner({"web": 1, "wordless": 1}, total_tokens=200_000)
    assert_matches_full_sort_mix(
        docs_df, lambda sizes_df: make_plan(sizes_df.where("source <> 'unplanned'"))
    )


def test_in_place_mix_handles_column_name_collisions_and_empty_input(sized):
    colliding_columns = (
        "row",
        "cell",
        "draw",
        "tokens",
        "name",
        "a.b",
        "copies",
        "pieces",
    )
    docs_df = sized.withColumns({name: F.lit("mine") for name in colliding_columns})
    mixed_df = mixing.mix_documents(docs_df, make_weighted_planner(WEIGHTS))
    assert mixed_df.columns == docs_df.columns
    assert {row[3:] for row in mixed_df.collect()} == {
        ("mine",) * len(colliding_columns)
    }
    assert mixing.mix_documents(
        docs_df.limit(0), make_weighted_planner(WEIGHTS)
    ).isEmpty()


def test_in_place_mix_shuffles_small_fraction_of_rows(spark, new_events):
    num_rows = 60_000
    docs_df = spark.range(num_rows).selectExpr(
        "id AS doc_id", "string(id % 2) AS source", "9L AS size"
    )
    mixed_df = mixing.mix_documents(docs_df, make_weighted_planner({"0": 1, "1": 2}))
    assert mixed_df.count() == pytest.approx(num_rows, abs=16)
    tasks = [
        json.loads(event)
        for event in new_events()
        if "SparkListenerTaskEnd" in event[:40]
    ]
    shuffle_metrics = [task["Task Metrics"]["Shuffle Write Metrics"] for task in tasks]
    assert (
        0
        < sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)
        < num_rows / 10
    )
