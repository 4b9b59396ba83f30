"""Tests for Simple-8b encoding and for token files against the reference tokenizer."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ebbwatch.llm import queries, simple8b
from ebbwatch.llm.pieces import TOKEN_IDS_TYPE, PieceCache
from ebbwatch.llm.tables import read_corpus_table, tokenizer_path
from ebbwatch.llm.token_files import read_token_files, write_token_files
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


@given(RUNS, st.integers(0, 100))
@settings(max_examples=150, deadline=None)
def test_pack_round_trips_full_array_and_individual_blocks(runs, seed):
    rng = np.random.default_rng(seed)
    ids = np.concatenate(
        [[], *(rng.integers(0, 1 << bits, n) for bits, n in runs)]
    ).astype("u4")
    packed = simple8b.pack(ids)
    assert simple8b.unpack(packed).tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        unpacked_block = simple8b.unpack(packed, block, block + 1)
        assert (
            unpacked_block.tolist() == ids[start : start + simple8b.BLOCK_IDS].tolist()
        )


@pytest.mark.parametrize("selector", range(15))
def test_each_selector_fills_one_word(selector):
    max_value = max((1 << simple8b.WIDTHS[selector]) - 2, 0)
    packed = simple8b.pack(np.full(simple8b.LANES[selector], max_value))
    assert (packed.words >> 60).tolist() == [selector]


def test_outlier_ids_are_escaped_without_increasing_bit_width():
    ids = np.full(600, 14)
    ids[[7, 300]] = 2**32 - 1, 15
    packed = simple8b.pack(ids)
    assert packed.escapes.tolist() == [2**32 - 1, 15]
    assert len(packed.words) == 600 // 15
    assert simple8b.unpack(packed).tolist() == ids.tolist()


def test_piece_cache_reencodes_only_after_eviction():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array([list(piece) for piece in pieces.to_pylist()], TOKEN_IDS_TYPE)

    cache = PieceCache(encode, max_bytes=100)
    for pieces in ([b"ab", b"c"], [b"c", b"", b"ab"], [b"long" * 20], [b"c"]):
        assert cache.ids_of(pa.array(pieces)).to_pylist() == [
            list(piece) for piece in pieces
        ]
    assert cache_misses == [b"ab", b"c", b"", b"long" * 20, b"c"]


def build_stream(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    start = 0
    stream = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stream.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return stream


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_are_stored_in_id_order(
    spark, tmp_path, settings, name, by_word
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, make_text(30_000, 1)),
        *[(60, "again")] * 3,
    ]
    rows += [(2**62, "last id"), (None, "no id")]
    colliding_cols = {
        column: F.lit("x") for column in ("content", "origin", "part", "start")
    }
    docs = documents(spark, rows[::-1]).withColumns(colliding_cols)
    write_token_files(docs, f"{tmp_path}/tokens", tokenizer_path(name), 2, by_word)
    stored = read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert list(map(tuple, stored)) == build_stream(rows, name)


def test_multi_segment_file_with_duplicate_doc_ids(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    docs = documents(spark, [(i // 4, make_text(i, seed=i)) for i in range(14)])
    path = f"{tmp_path}/tokens"
    write_token_files(docs, path, tokenizer_path(queries.WORD_TOKENIZER), 2)
    assert (
        collect_sorted_rows(spark.read.parquet(f"{path}/segments"), "part")
        == [(0,)] * 5
    )
    ordered_rows = docs.orderBy("doc_id", F.xxhash64("text")).collect()
    expected = build_stream(ordered_rows, queries.WORD_TOKENIZER)
    assert read_token_files(spark, path).orderBy("start").collect() == expected


def test_empty_table_round_trips(spark, tmp_path):
    path = f"{tmp_path}/tokens"
    write_token_files(
        documents(spark, []), path, tokenizer_path(queries.WORD_TOKENIZER), 2
    )
    assert read_token_files(spark, path).count() == 0


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    byte_bpe_path = tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            documents(spark, []), f"{tmp_path}/tokens", byte_bpe_path, 2, by_word=True
        )


def test_stored_sample_matches_tokenizer(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    expected = build_stream(sorted(docs.collect()), queries.WORD_TOKENIZER)
    stored = sorted(map(tuple, queries.stored_tokens(spark, sample_dir).collect()))
    assert stored == [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
