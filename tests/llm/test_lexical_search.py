"""Tests for BM25 top-k search, using brute-force scoring as the reference."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import queries
from ebbwatch.llm.interval_search import DOCUMENT_BITS, IntervalSearch, PostingLists
from ebbwatch.llm.lexical_search import TERM_PATTERN, Bm25, LexicalIndex, build_index
from ebbwatch.llm.queries_sql import BENCHMARK_MATCHES
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text


def extract_terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_bm25(docs, items, k=10, k1=8, b=90):
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    doc_term_freqs = [(doc_id, tf) for doc_id, tf in doc_term_freqs if tf]
    num_docs = len(doc_term_freqs)
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    idf = {
        t: int(1000 * math.log((2 * num_docs + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))
    query_terms.pop(None, None)

    def score_document(terms, tf):
        length_norm = 100 - b + b * tf.total() * num_docs // total_terms
        matched_terms = terms & tf.keys()
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
            for t in matched_terms
        )

    rows = []
    for item_id, terms in query_terms.items():
        top_k = sorted(
            (-score_document(terms, tf), doc_id) for doc_id, tf in doc_term_freqs
        )[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sort_rows(rows)


def make_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


def make_search(impacts, query_terms):
    """Build posting lists and a search from a term-document matrix sorted by document frequency."""
    term_ids, doc_ids = np.nonzero(impacts)
    postings = PostingLists(
        np.count_nonzero(impacts, axis=1), doc_ids, impacts[term_ids, doc_ids]
    )
    return postings, IntervalSearch(
        postings, np.array([*map(len, query_terms)]), np.concatenate(query_terms)
    )


def make_random_impacts(rng, num_terms, num_docs, max_impact):
    is_present = (
        rng.random((num_terms, num_docs)) < 1 / np.arange(1, num_terms + 1)[:, None]
    )
    impacts = is_present * rng.integers(1, max_impact + 1, (num_terms, num_docs))
    return impacts[np.argsort(-is_present.sum(axis=1))]


def test_sparse_tables_return_maximum_of_every_range():
    impacts = make_random_impacts(np.random.default_rng(0), 6, 37, 1000)
    postings, _ = make_search(impacts, [[0]])
    low, high = np.triu_indices(38)
    for term, row in enumerate(impacts):
        term = np.full_like(low, term)
        actual = (
            postings.maximum(postings.find(term, low), postings.find(term, high))
            >> DOCUMENT_BITS
        )
        assert actual.tolist() == [
            row[start:end].max(initial=0) for start, end in zip(low, high, strict=True)
        ]


@pytest.mark.parametrize(
    ("size", "levels", "k"), [(1, 5, 3), (300, 2, 7), (900, 10**9, 1)]
)
def test_interval_search_returns_top_k_documents(size, levels, k):
    rng = np.random.default_rng(size)
    impacts = make_random_impacts(rng, 40, size, levels)
    query_terms = [
        rng.choice(40, rng.integers(1, 12), replace=False) for _ in range(60)
    ]
    min_scores = rng.integers(1, 2 * levels, len(query_terms))
    hits = make_search(impacts, query_terms)[1].best(size, k, min_scores)
    expected = []
    for query_id, terms in enumerate(query_terms):
        scores = impacts[terms].sum(axis=0)
        top_k = np.argsort(-scores, kind="stable")[:k]
        expected += [
            (query_id, i, scores[i]) for i in top_k if scores[i] >= min_scores[query_id]
        ]
    assert list(zip(hits.query, hits.low, hits.bound, strict=True)) == expected


@pytest.mark.parametrize("levels", [1, 1000])
def test_search_prunes_most_documents_even_if_all_are_duplicates(levels):
    impacts = np.random.default_rng(1).integers(1, levels + 1, (1, 1 << DOCUMENT_BITS))
    _, search = make_search(np.vstack([impacts, impacts]), [[0, 1]])
    hits = search.best(1 << DOCUMENT_BITS, 10, np.ones(1, np.int64))
    assert hits.low.tolist() == np.argsort(-impacts[0], kind="stable")[:10].tolist()
    assert search.scored_documents < 500


def test_search_handles_ties_edge_case_texts_and_duplicate_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 - n, "Same words, SAME score_") for n in range(14)),
    ]
    docs += [
        (-5, "one one two"),
        (-5, "one one two"),
        (-5, "two"),
        (None, "one"),
        (7, "?!"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "same SAME words"),
        (51, "unheard"),
        (None, "one"),
    ]
    items += [
        (52, "one"),
        (52, "one"),
        (52, "two"),
        (53, "\u00e9cole"),
        (54, "\u00c9COLE"),
    ]
    actual = collect_sorted_rows(
        build_index(documents(spark, docs)).search(make_benchmark_df(spark, items))
    )
    assert actual == brute_force_bm25(docs, items)
    assert sorted(doc_id for item_id, _, doc_id, _ in actual if item_id == 50) == list(
        range(87, 97)
    )
    assert {51, 53, 54} & {item_id for item_id, *_ in actual} == {54}


def test_shards_blocks_and_score_thresholds_do_not_affect_results(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(300)]
    zipf_weights = [1 / n for n in range(1, 301)]

    def make_random_text(max_words):
        return " ".join(
            rng.choices(vocabulary, zipf_weights, k=rng.randint(1, max_words))
        )

    docs = [(doc_id, make_random_text(8)) for doc_id in rng.sample(range(10**12), 1500)]
    items = [(item_id, make_random_text(6)) for item_id in range(40)]
    build_index(documents(spark, docs), str(tmp_path / "index"), shard_bytes=600)
    index = LexicalIndex(spark, str(tmp_path / "index"))
    result_df = index.search(
        make_benchmark_df(spark, items), 3, Bm25(k1=12, b=75), block_terms=60
    )
    assert collect_sorted_rows(result_df) == brute_force_bm25(
        docs, items, k=3, k1=12, b=75
    )


def test_long_documents_and_queries_are_not_truncated(spark):
    docs = [
        (1, "filler " * 1_500_000 + "needle"),
        (2, make_text(30_000, seed=1)),
        (3, "thread"),
    ]
    items = [(1, "needle filler"), (2, make_text(30_000, seed=2) + " thread")]
    actual = collect_sorted_rows(
        build_index(documents(spark, docs)).search(make_benchmark_df(spark, items))
    )
    assert actual == brute_force_bm25(docs, items) and len(actual) == 3


def test_search_handles_empty_inputs_and_column_name_collisions(spark):
    colliding_columns = dict.fromkeys(
        ["term", "shard", "score", "rank", "weight"], F.lit("own")
    )
    docs = [(1, "red fox"), (2, "red")]
    items = [(9, "fox")]
    query_df = make_benchmark_df(spark, items).withColumns(
        {**colliding_columns, "doc_id": F.lit(0)}
    )
    index = build_index(
        documents(spark, docs).withColumns({**colliding_columns, "item_id": F.lit(0)})
    )
    assert collect_sorted_rows(index.search(query_df)) == brute_force_bm25(docs, items)
    assert index.search(make_benchmark_df(spark, [])).collect() == []
    for docs_without_terms in ([], [(1, "..."), (2, None)]):
        assert (
            build_index(documents(spark, docs_without_terms)).search(query_df).collect()
            == []
        )


def test_sample_benchmark_matches_agree_with_sql_and_brute_force(spark, sample_dir):
    def read_id_text_pairs(table_name, id_column):
        columns = pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pydict()
        return list(zip(columns[id_column], columns["text"], strict=True))

    result_df = queries.benchmark_matches(spark, sample_dir)
    assert_matches_sql(
        result_df, sample_dir, BENCHMARK_MATCHES, ["documents", "benchmark"]
    )
    expected = brute_force_bm25(
        read_id_text_pairs("documents", "doc_id"),
        read_id_text_pairs("benchmark", "item_id"),
    )
    assert collect_sorted_rows(result_df) == expected


def test_index_segments_rank_as_a_single_corpus(spark, tmp_path):
    docs = list(
        enumerate(
            [*(make_text(5 + n % 40, n % 90) for n in range(150)), *EDGE_CASE_TEXTS]
        )
    )
    segments = {"first": docs[::3], "empty": [], "later": docs[1::3] + docs[2::3]}
    for name, rows in segments.items():
        build_index(documents(spark, rows), f"{tmp_path}/{name}")
    index = LexicalIndex(spark, *(f"{tmp_path}/{name}" for name in segments))
    items = [(n, make_text(12, n)) for n in range(10)]
    assert collect_sorted_rows(
        index.search(make_benchmark_df(spark, items))
    ) == brute_force_bm25(docs, items)


def test_deleted_documents_do_not_affect_scores(spark):
    docs = list(
        enumerate(
            [*(make_text(5 + n % 40, n % 90) for n in range(150)), *EDGE_CASE_TEXTS]
        )
    )
    docs += [(3, "only here"), (3, make_text(30, 4))]
    items = [*((n, make_text(12, n)) for n in range(10)), (10, "only here")]
    full_index = build_index(documents(spark, docs), shard_bytes=900)
    deleted_ids = [3, 3, 5, 95, 150, None, 10**9]
    filtered_index = full_index.without(
        documents(spark, [(doc_id, "ignored") for doc_id in deleted_ids])
    )
    remaining_docs = [
        (doc_id, text) for doc_id, text in docs if doc_id not in deleted_ids
    ]
    assert collect_sorted_rows(
        filtered_index.search(make_benchmark_df(spark, items))
    ) == brute_force_bm25(remaining_docs, items)
    assert (
        full_index.without(documents(spark, [])).documents
        == full_index.documents
        == filtered_index.documents + 5
    )

    empty_index = filtered_index.without(documents(spark, docs))
    assert (empty_index.documents, empty_index.occurrences) == (0, 0)
    assert empty_index.search(make_benchmark_df(spark, items)).collect() == []
