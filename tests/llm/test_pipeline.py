"""Tests for the five pipeline stages with injected cases. All texts and addresses are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ebbwatch.llm.byte_pairs import read_ranks
from ebbwatch.llm.queries import BYTE_PAIR_RANKS
from ebbwatch.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, tokenizer_path
from ebbwatch.runtime import materialize_table
from tests.llm.corpus import make_text, write_table
from tests.llm.test_toxicity import CORPUS

INJECTED_DOCS = [
    (600, CORPUS[0][1]),
    (601, f"{CORPUS[1][1]} more"),
    (602, "write to quill@example.org soon"),
    *[(603, "a repeated row")] * 2,
    (604, None),
    (605, ""),
    (None, "a row without an id"),
    (606, make_text(1500, 606)),
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sources = ["a", "b", None]
    texts = CORPUS + INJECTED_DOCS
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    write_table(
        corpus_dir,
        "labels",
        [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id, _ in CORPUS[:300]],
    )
    docs = read_corpus_table(
        spark, write_table(corpus_dir, "documents", rows), "documents"
    )
    colliding_cols = {
        name: F.lit("x")
        for name in ("score", "kept", "spans", "size", "copies", "trip")
    }
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_table(
            stage(spark, docs.withColumns(colliding_cols), str(corpus_dir))
        )
        assert name == "byte_pairs" or tuple(docs.columns) == DOCUMENT_COLUMNS
        results[name] = docs.collect()
    return results


def get_removed_doc_ids(before, after):
    assert not Counter(after) - Counter(before)
    return sorted(row.doc_id for row in (Counter(before) - Counter(after)).elements())


def test_toxicity_stage_removes_only_toxic_documents(outputs):
    assert get_removed_doc_ids(outputs["input"], outputs["toxicity"]) == list(
        range(5, 500, 5)
    )


def test_deduplication_keeps_one_document_per_group(outputs):
    assert get_removed_doc_ids(outputs["toxicity"], outputs["near_duplicates"]) == [
        600,
        601,
        603,
    ]


def test_redaction_changes_only_personal_data(outputs):
    changed = set(outputs["personal_data"]) - set(outputs["near_duplicates"])
    assert changed == {(602, "write to <EMAIL> soon", None, None, 21)}
    assert len(outputs["personal_data"]) == len(outputs["near_duplicates"])


def test_source_mix_samples_whole_documents_in_target_proportions(outputs):
    assert set(outputs["source_mix"]) <= set(outputs["personal_data"])
    assert max(Counter(outputs["source_mix"]).values()) == 2
    word_counts = Counter()
    for row in outputs["source_mix"]:
        word_counts[row.source] += len(row.text.split())
    shares = {
        source: count / word_counts.total() for source, count in word_counts.items()
    }
    assert shares == pytest.approx({"a": 1 / 6, "b": 2 / 6, None: 3 / 6}, abs=0.04)


def test_token_ids_decode_to_source_mix_texts(outputs):
    id_to_token = {
        rank: token
        for token, rank in read_ranks(tokenizer_path(BYTE_PAIR_RANKS)).items()
    }
    mixed_rows = outputs["source_mix"]
    tokenized_rows = outputs["byte_pairs"]
    assert Counter(row[:4] for row in tokenized_rows) == Counter(
        row[:4] for row in mixed_rows
    )
    for row in tokenized_rows:
        assert b"".join(map(id_to_token.get, row.token_ids)).decode() == row.text
        assert row.n_tokens == len(row.token_ids)


def test_pipeline_processes_long_text_without_truncation(spark, tmp_path):
    long_text = make_text(200_000, 700)
    texts = [
        *CORPUS,
        (700, f"{long_text} quill@example.org"),
        (701, long_text),
        (702, None),
        CORPUS[0],
    ]
    write_table(
        tmp_path, "labels", [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id, _ in CORPUS]
    )
    tokens_df = corpus_pipeline.run(spark, write_table(tmp_path, "documents", texts))
    clean_rows = [(doc_id, text) for doc_id, text in CORPUS if doc_id % 5]
    assert sorted(tokens_df.select("doc_id", "text").collect()) == [
        *clean_rows,
        (700, f"{long_text} <EMAIL>"),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "labels", [])
    assert (
        corpus_pipeline.run(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )
