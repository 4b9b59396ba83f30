"""Tests for shard balance, ordering and completeness."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import queries
from ebbwatch.llm.sharding import assign_shards, shard_documents
from ebbwatch.llm.tables import read_corpus_table
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, write_table


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(rows, num_shards):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    mean = sizes.total() / num_shards
    tolerance = max(mean / 16, *(row.size for row in rows))
    assert all(abs(sizes[shard] - mean) <= tolerance for shard in range(num_shards))


@pytest.mark.parametrize("hot", ["nothing", "key", "row"])
def test_shards_are_ordered_and_balanced_by_size_regardless_of_skew(spark, hot):
    rng = random.Random(1)
    rows = [(key, key, 1 + abs(key) // 10) for key in range(-2000, 2000)]
    rows += {
        "nothing": [],
        "key": [(7, tiebreaker, rng.randint(1, 200)) for tiebreaker in range(2000)],
        "row": [(None, None, 100)] * 2000,
    }[hot]
    df = create_small_dataframe(
        spark, rows, "key bigint, tie bigint, size bigint"
    ).repartition(3)
    sharded_df = assign_shards(df, 5, F.col("size"), F.col("key"), F.col("tie"))
    actual = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(rows)
    assert_contiguous_slots(actual)
    assert_balanced(actual, 5)
    assert len({row.task for row in actual}) == 4
    keys = [
        row[:2]
        for row in sorted(actual, key=lambda row: row[3:5])
        if row.key is not None
    ]
    assert keys == sorted(keys)


def test_sharding_colocates_duplicates_and_is_independent_of_partitioning(
    spark, settings
):
    docs = documents(
        spark, [(doc_id, make_text(20, doc_id % 700)) for doc_id in range(2100)]
    )
    assignments = collect_sorted_rows(shard_documents(docs, 4))
    assert len({(text, shard) for _, text, shard, _ in assignments}) == 700
    settings({"spark.sql.shuffle.partitions": "7"})
    assert collect_sorted_rows(shard_documents(docs.repartition(5), 4)) == assignments


def test_shards_match_global_sort_except_near_boundaries(spark, tmp_path):
    rng = random.Random(2)
    rows = [(doc_id, make_text(rng.randint(1, 60), doc_id)) for doc_id in range(6000)]
    corpus_dir = write_table(tmp_path, "documents", rows)
    actual = sorted(
        queries.document_shards(spark, corpus_dir).collect(), key=lambda row: row[4:6]
    )
    keys = collect_sorted_rows(
        documents(spark, rows), F.xxhash64(F.lit(0), "text"), "doc_id"
    )
    assert [row.doc_id for row in actual] == [doc_id for _, doc_id in sorted(keys)]

    end_offsets = list(accumulate(len(rows[row.doc_id][1]) + 1 for row in actual))
    for row, end in zip(actual, end_offsets, strict=True):
        assert row.shard - 1 / 16 < 16 * end / end_offsets[-1] <= row.shard + 1 + 1 / 16


def test_preserves_extra_columns(spark):
    names = ("row", "key", "range", "task", "size")
    docs = documents(spark, [(1, "a")]).withColumns(
        {n: F.lit(n) for n in (*names, "Shard")}
    )
    assert collect_sorted_rows(shard_documents(docs, 1)) == [(1, "a", *names, 0, 0)]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "x"),
            (3, "y"),
            (3, "y"),
            (99, "z" * 10**6),
        ],
    ],
)
def test_writes_all_edge_case_documents(spark, tmp_path, rows):
    actual = queries.document_shards(
        spark, write_table(tmp_path, "documents", rows)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert_contiguous_slots(actual)


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    actual = queries.document_shards(spark, sample_dir).collect()
    docs = read_corpus_table(spark, sample_dir, "documents")
    assert sort_rows(row[:1] for row in actual) == collect_sorted_rows(docs, "doc_id")
    assert_contiguous_slots(actual)
    assert_balanced(actual, 16)
