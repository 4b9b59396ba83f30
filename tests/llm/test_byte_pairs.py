"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import byte_pairs, queries
from ebbwatch.llm.byte_pairs import BytePairCodec, Vocabulary, read_ranks
from ebbwatch.llm.perfect_hash import PerfectHash
from ebbwatch.llm.pieces import to_byte_buffer
from ebbwatch.llm.pre_tokens import SPLIT_PATTERN, character_classes, split_pre_tokens
from ebbwatch.llm.tables import read_corpus_table, tokenizer_path
from tests.helpers import evaluate_expression, sort_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, words

EDGE_CASE_CHARS = "'' \n\tstrevmldS1.\x1c\u00e9\u00a0\u2003\u0663\u65e5\U0001f600"
# Characters that are stable across Unicode versions; the rest are tested directly against tiktoken.
ASSIGNED_UNICODE_TEXT = st.text(
    st.characters(exclude_categories=["Cn", "Cs"]), max_size=8
)
TEXTS = st.lists(
    st.none() | st.text(EDGE_CASE_CHARS, max_size=14) | ASSIGNED_UNICODE_TEXT,
    max_size=6,
)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_path(queries.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return make_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, tokenizer_path(queries.BYTE_PAIR_RANKS))


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    assert sorted(PerfectHash(hashes).slots(hashes)) == list(range(size))


@given(TEXTS)
@settings(max_examples=1000, deadline=None)
def test_pre_tokenization_matches_split_regex(texts):
    pre_tokens, offsets = split_pre_tokens(
        pa.array(texts, pa.string()), character_classes()
    )
    actual = pa.ListArray.from_arrays(offsets, pre_tokens.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text or "") for text in texts]


@given(st.lists(st.text("aaaeeinnst \u00f1\u65e5=", max_size=60), max_size=5))
@settings(max_examples=200, deadline=None)
def test_merge_order_matches_tiktoken_including_rank_ties(vocabulary, library, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {
        bytes([prefix, byte]): prefix << 8 | byte
        for prefix in b"a1!"
        for byte in range(256)
    }
    probe_encoding = make_tiktoken_encoding(ranks)
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    for prefix in "a1!":
        text = "".join(f"\n{prefix}{character}" for character in characters)
        pre_tokens, _ = split_pre_tokens(pa.array([text]), character_classes())
        # The prefix merges with the next byte if and only if both are in the same pre-token.
        has_merge = pc.and_(
            pc.starts_with(pre_tokens, prefix),
            pc.greater(pc.binary_length(pre_tokens), 1),
        )
        start_offsets = to_byte_buffer(pre_tokens)[1][:-1][
            has_merge.to_numpy(zero_copy_only=False)
        ]
        merged_indices = np.flatnonzero(
            np.array(probe_encoding.encode_ordinary(text)) > 255
        )
        np.testing.assert_array_equal(
            start_offsets, merged_indices + np.arange(len(merged_indices))
        )


def test_rare_letter_token_ids_match_tiktoken(vocabulary, library):
    texts = [f"a{chr(code)}'s" for code in range(0x500, 0x1000)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        *map(library.encode_ordinary, texts)
    ]


@pytest.mark.parametrize("at_once", [1, 5, 4096])
def test_long_pre_tokens_are_merged_in_bounded_batches(
    ranks, library, monkeypatch, at_once
):
    batch_sizes = []
    original_merge = byte_pairs.merge_bytes
    monkeypatch.setattr(byte_pairs, "MERGE_BYTES", at_once)
    monkeypatch.setattr(
        byte_pairs,
        "merge_bytes",
        lambda *args: batch_sizes.append(len(args[0])) or original_merge(*args),
    )
    texts = [
        "".join(words(3000, 1)),
        "a" * 9001,
        "-" * 9001,
        "\u65e5\u672c" * 2000,
        "nation" * 2000,
    ]
    actual = Vocabulary(ranks).encode(pa.array(texts)).to_pylist()
    assert (
        actual == [*map(library.encode_ordinary, texts)]
        and max(batch_sizes) < at_once + 500
    )


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    assert Vocabulary(ranks).encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [300],
        [*b"abcd"],
    ]


def test_edge_case_texts_round_trip(spark, codec, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_text(1000, 2) * 900),
        (7, "twice"),
        (7, "twice"),
    ]
    encoded_df = documents(spark, rows).withColumn("ids", codec.encode("text"))
    actual = encoded_df.select("text", "ids", codec.decode("ids")).collect()
    assert len(actual) == len(rows)
    for text, token_ids, decoded in actual:
        assert token_ids == library.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_unknown_ids_decode_to_null(spark, codec, library):
    id_lists = [None, [], [-1], [10**6], [5, None], library.encode_ordinary("fine")]
    decoded = evaluate_expression(
        spark, codec.decode("ids"), "ids array<int>", id_lists
    )
    assert decoded == [None, b"", None, None, None, b"fine"]


def test_round_trip_of_empty_input_returns_no_rows(spark, codec):
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for doc in read_corpus_table(spark, sample_dir, "documents").collect():
        token_ids = np.array(library.encode_ordinary(doc.text), "<u4")
        digests = sha256(token_ids).hexdigest(), sha256(doc.text.encode()).hexdigest()
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert sort_rows(
        queries.byte_pair_round_trip(spark, sample_dir).collect()
    ) == sort_rows(expected)
