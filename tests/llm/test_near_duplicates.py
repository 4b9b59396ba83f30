"""Tests for near-duplicate detection, using all-pairs Jaccard similarity as the reference."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import near_duplicates, queries
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.near_duplicates import (
    MinHashSettings,
    compute_bucket_keys,
    drop_near_duplicates,
    find_near_duplicates,
)
from ebbwatch.llm.shingles import hamming_distances
from ebbwatch.llm.tables import read_corpus_table
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    find_connected_components,
    words,
)


def extract_shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_deduplicate(rows):
    doc_shingles = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    roots = find_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(
            [doc for doc in doc_shingles if doc[0] is not None and doc[1]], 2
        )
        if not a.isdisjoint(b) and 100 * len(a & b) >= 75 * len(a | b)
    )
    return sort_rows(
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in doc_shingles
    )


def apply_random_edits(original_words, num_edits, rng):
    edited_words = list(original_words)
    for i in rng.sample(range(len(edited_words)), num_edits):
        edited_words[i] = f"edit{rng.random()}"
    return " ".join(edited_words)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    edges_df = create_small_dataframe(
        spark, [*edges, (None, 3), (800, 800)], "a bigint, b bigint"
    )
    expected = [
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == sort_rows(expected)


@pytest.mark.parametrize("errors", [1, 2])
def test_signatures_within_guaranteed_distance_share_a_bucket(spark, errors):
    settings = MinHashSettings(chunk_errors=errors)
    rng = np.random.default_rng(errors)
    base_signature = rng.integers(
        0, 2**16, (settings.chunks, settings.chunk_symbols)
    ).astype("<u2")
    rows = [(0, base_signature.tobytes())]
    for doc_id in range(1, 50):
        # Worst case: all chunks but one exceed the allowed number of mismatches by one.
        mismatch_mask = np.argsort(rng.random(base_signature.shape)) <= errors
        rows.append(
            (-doc_id, (base_signature + doc_id * mismatch_mask.astype("<u2")).tobytes())
        )
        mismatch_mask[tuple(rng.choice(np.argwhere(mismatch_mask)))] = False
        assert mismatch_mask.sum() == settings.guaranteed_distance
        rows.append(
            (doc_id, (base_signature + doc_id * mismatch_mask.astype("<u2")).tobytes())
        )
    buckets_by_doc = defaultdict(set)
    signatures_df = create_small_dataframe(
        spark, rows, "text_id bigint, signature binary"
    )
    for doc_id, bucket in compute_bucket_keys(signatures_df, settings).collect():
        buckets_by_doc[doc_id].add(bucket)
    assert {
        doc_id
        for doc_id, buckets in buckets_by_doc.items()
        if buckets & buckets_by_doc[0]
    } == set(range(50))


def test_hamming_distances_match_brute_force():
    signatures = np.random.default_rng(0).integers(0, 3, (300, 120)).astype("<u2")
    expected = (signatures[:, None] != signatures[:90]).sum(axis=2)
    assert (hamming_distances(signatures, signatures[:90]) == expected).all()


def test_rejects_settings_that_would_miss_duplicate_pairs():
    with pytest.raises(ValueError, match="more chunks"):
        MinHashSettings(threshold_percent=50)


@pytest.mark.parametrize(
    "limits",
    [{}, {"block_rows": 6, "bucket_rows": 25}, {"block_rows": 1, "crowd_rows": 0}],
)
def test_clusters_match_brute_force_regardless_of_tiling(spark, settings, limits):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(2)
    texts = [
        apply_random_edits(words(160, 1), rng.randint(0, 9), rng) for _ in range(150)
    ]
    texts += [
        " ".join(words(700, 2)[start : start + 150]) for start in range(0, 500, 17)
    ]
    texts += [
        f"{make_text(60, 3)} {make_text(rng.randint(5, 40), seed)}"
        for seed in range(10, 90)
    ]
    for seed in range(100, 140):
        # Exactly at the similarity threshold for even seeds, and one shingle short for odd seeds.
        texts += [make_text(44, seed), " ".join(words(44, seed)[: 34 - seed % 2])]
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), texts, strict=True))
    result_df = find_near_duplicates(documents(spark, rows), MinHashSettings(**limits))
    assert collect_sorted_rows(result_df) == brute_force_deduplicate(rows)


def test_large_cluster_scales_linearly_with_bounded_tile_sizes(spark, monkeypatch):
    text_tile_sizes = []
    signature_tile_sizes = []
    original_map_tiles = near_duplicates.map_tiles
    rng = random.Random(4)

    def spy_map_tiles(tiles_df, *args):
        tile_sizes = (
            text_tile_sizes if "text" in tiles_df.columns else signature_tile_sizes
        )
        tile_sizes.extend(
            num_rows for _, num_rows in tiles_df.groupBy("tile").count().collect()
        )
        return original_map_tiles(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "map_tiles", spy_map_tiles)
    original_words = words(100, 1)
    # The IDs are also skewed: a third of the rows share one doc_id.
    docs_df = documents(
        spark,
        [
            (max(i, 2000), apply_random_edits(original_words, 1, rng))
            for i in range(6000)
        ],
    )
    result_df = find_near_duplicates(docs_df, MinHashSettings(block_rows=300))
    assert collect_sorted_rows(result_df, "component_id") == [(2000,)] * 6000
    assert (
        max(text_tile_sizes) < 2.5 * 300
        and max(signature_tile_sizes, default=0) < 1.25 * 2048
    )
    # Comparing all pairs of the 20 blocks would shuffle each text 20 times.
    assert sum(text_tile_sizes) < 4 * 6000


def test_shared_boilerplate_needs_few_comparisons_per_document(spark, monkeypatch):
    comparisons = []
    original_map_tiles = near_duplicates.map_tiles
    rng = random.Random(6)

    def spy_map_tiles(tiles_df, *args):
        comparisons[-1] += sum(
            num_rows**2 for _, num_rows in tiles_df.groupBy("tile").count().collect()
        )
        return original_map_tiles(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "map_tiles", spy_map_tiles)
    for num_docs in (2000, 8000):
        comparisons.append(0)
        doc_words = [words(120, 0) + words(80, seed) for seed in range(1, num_docs + 1)]
        duplicates = [
            (num_docs + i, apply_random_edits(doc_words[i], 4, rng))
            for i in range(0, num_docs, 100)
        ]
        docs_df = documents(spark, [*enumerate(map(" ".join, doc_words)), *duplicates])
        dropped_df = find_near_duplicates(
            docs_df, MinHashSettings(block_rows=128)
        ).where("NOT kept")
        expected = [(doc_id, doc_id - num_docs) for doc_id, _ in duplicates]
        assert collect_sorted_rows(dropped_df, "doc_id", "component_id") == sort_rows(
            expected
        )
    assert comparisons[1] < 5 * comparisons[0] and comparisons[1] < 8000 * 500


def test_deduplicates_edge_case_documents(spark):
    long_doc = words(60_000, 4)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, "ONE"),
        (31, "one one"),
        (32, "\u00c9"),
        (33, "\u00e9"),
    ]
    rows += [(34, "a b c d"), (35, "A  b\nc d "), (36, "a b c d e"), (37, "d c b a")]
    rows += [
        (40, " ".join(long_doc)),
        (41, " ".join(long_doc[5000:])),
        (42, " ".join(long_doc[:30_000])),
    ]
    rows += [(None, "one"), (50, "x"), (50, "x"), (51, "x"), (51, "y"), (52, "y")]
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit(0) for name in ("kept", "family", "count")}
    )
    assert collect_sorted_rows(
        find_near_duplicates(docs_df)
    ) == brute_force_deduplicate(rows)

    retained_ids = {row[0] for row in brute_force_deduplicate(rows) if row[3]}
    expected = {(*row, 0, 0, 0) for row in rows if row[0] in retained_ids}
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark, tiny_dir):
    rows = (
        read_corpus_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force_deduplicate(rows)
    assert not all(is_retained for *_, is_retained in expected)
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, tiny_dir))
        == expected
    )


def test_tie_break_for_duplicate_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "one text", source) for source in "cab"]
    rows += [(2, "another text", source) for source in "bca"]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, row string"
    ).coalesce(1)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(deduplicated_rows) == [(1, "one text", "a"), (2, "another text", "a")]
