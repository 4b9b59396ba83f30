"""Tests for PII detection against reference regexes and the label model against ground truth.

All names, addresses, numbers and credentials in these tests are synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import queries, weak_labels
from ebbwatch.llm.personal_data import (
    find_personal_data,
    fit_and_redact,
    fit_span_classifier,
    redact_personal_data,
)
from ebbwatch.llm.tables import read_corpus_table
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, write_table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def assert_high_confidence_spans(result_rows, input_rows):
    expected = []
    for doc_id, text in input_rows:
        spans = find_high_confidence_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in HIGH_CONFIDENCE_RULES
        ]
        expected.append(
            (doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), spans)
        )
    actual = [(*row[:6], row.spans.split(",")[: sum(row[1:5])]) for row in result_rows]
    assert sort_rows(actual) == sort_rows(expected)


def test_high_confidence_spans_in_edge_case_and_random_texts(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        "1",
        "0255",
        "256",
        "1.2.3",
        "\U0001f600",
    ]
    parts += [
        "4111 1111-1111 1111",
        "+49 (30) 123456",
        "\u00e9",
        "\n",
        "\u0663",
        "9" * 400,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "4111111111111111 1",
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    rows = [*enumerate(texts), (None, "x@y.zz"), (1, "10.0.0.1"), (1, "10.0.0.1")]
    actual = queries.personal_data_spans(
        spark, write_table(tmp_path, "documents", rows)
    ).collect()
    assert_high_confidence_spans(actual, rows)


def test_detects_sample_spans_without_python_udf_or_shuffle(
    spark, sample_dir, new_events
):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    spans_df = queries.personal_data_spans(spark, sample_dir)
    actual = spans_df.collect()
    assert_high_confidence_spans(actual, rows)
    clean_doc_ids = {doc_id for doc_id, text in rows if not re.search("[0-9@]", text)}
    assert not any(row.spans for row in actual if row.doc_id in clean_doc_ids)
    assert "Exchange" not in spans_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        re.search("EvalPython|InArrow|InPandas", event) for event in new_events()
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_span_classifier(documents(spark, []))


def test_handles_long_matches_and_many_spans(spark, untrained):
    texts = ["a" * 500_000 + " @1", "1 " * 200_000, "x@" + "y." * 100_000 + "z"]
    texts += ["\u00e9 10.0.0.1, " * 20_000]
    docs = documents(spark, enumerate(texts))
    counts_df = find_personal_data(docs, untrained).select("doc_id", F.size("spans"))
    assert collect_sorted_rows(counts_df) == [(0, 0), (1, 0), (2, 1), (3, 20_000)]
    expected = [*texts[:2], "<EMAIL>", "\u00e9 <IP>, " * 20_000]
    assert collect_sorted_rows(redact_personal_data(docs, untrained)) == list(
        enumerate(expected)
    )


REDACTIONS = {
    "Dear Dr. Quill Fenwick, hello": "Dear <NAME>, hello",
    "signed by Maria Tolvane today": "signed by <NAME> today",
    "call (555) 010-4477 now": "call <LOCAL_PHONE> now",
    "she lives at 12 Plover Hill Road.": "she lives at <ADDRESS>.",
    "born 03.04.1980 there": "born <BIRTH_DATE> there",
    "SSN 219-09-9999": "SSN <NATIONAL_ID>",
    "IBAN DE00 9876 5432 1098 7654 32.": "IBAN <ACCOUNT>.",
    'token = "9f8e7d6c5b4a39281706f5e4"': 'token = "<SECRET>"',
    "write to quill [at] example [dot] org": "write to <MASKED_EMAIL>",
    "host 2001:db8:0:0:0:0:0:1": "host <IPV6>",
    "card 4111111111111111": "card <CARD>",
    "\ufeff\U0001f600 a@10.0.0.1\ufeff+1 555 010 4477": "\ufeff\U0001f600 <EMAIL>\ufeff<PHONE>",
}
NON_PII_TEXTS = [
    "order 9876543210987654 was sent",
    "released on 2024-05-06",
    "commit 9f8e7d6c5b4a39281706f5e4",
    "serial 555-010-4477",
    "The Great Northern Railway",
]


def test_ambiguous_spans_are_classified_by_labeler_votes(spark):
    texts = [*REDACTIONS, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    docs = documents(spark, enumerate(texts)).withColumns(
        {"spans": F.lit(1), "span": F.lit(2)}
    )
    classifier = fit_span_classifier(docs)
    expected = [
        (doc_id, REDACTIONS.get(text, text), 1, 2) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(redact_personal_data(docs, classifier)) == sort_rows(
        expected
    )
    colliding_df = docs.withColumns({"row": F.lit(1), "candidates": F.lit("x")})
    assert collect_sorted_rows(fit_and_redact(colliding_df)) == sort_rows(
        (*row, 1, "x") for row in expected
    )
    card_row = find_personal_data(docs.where("text LIKE 'card%'"), classifier).first()
    assert card_row.spans == [(5, 21, "card")]


def test_detects_rare_secrets_among_many_commit_hashes(spark):
    hashes = [sha256(b"%d" % i).hexdigest()[:40] for i in range(2005)]
    texts = [
        *(f'token = "{value}"' for value in hashes[:5]),
        *map("commit {}".format, hashes[5:]),
    ]
    docs = documents(spark, enumerate(texts))
    spans_df = find_personal_data(docs, fit_span_classifier(docs))
    secrets_df = spans_df.where(F.array_contains("spans.kind", "secret"))
    assert collect_sorted_rows(secrets_df, "doc_id") == [
        (doc_id,) for doc_id in range(5)
    ]


def test_training_corpus_determines_prediction_when_all_labelers_abstain(
    spark, untrained
):
    def fit_with_prefix(prefix):
        texts = [
            f"{prefix} {day % 28 + 1}.04.19{day % 90 + 10} there" for day in range(300)
        ]
        return fit_span_classifier(documents(spark, enumerate(texts)))

    no_context_df = documents(spark, [(1, "Quill, 03.04.1980")])
    classifiers = untrained, fit_with_prefix("born"), fit_with_prefix("invoice of")
    redacted = [
        redact_personal_data(no_context_df, clf).first().text for clf in classifiers
    ]
    assert redacted == ["Quill, 03.04.1980", "Quill, <BIRTH_DATE>", "Quill, 03.04.1980"]


def test_consistently_outvoted_labeler_is_downweighted(spark, untrained):
    texts = [f"order by mail to quill{i}@example.org" for i in range(400)]
    trained = fit_span_classifier(documents(spark, enumerate(texts)))
    assert (
        trained.reliabilities["other_purpose"]
        < 0.6
        < 0.95
        < trained.reliabilities["strict_form"]
    )
    ambiguous_df = documents(spark, [(1, "order at (555) 010-4477")])
    span_counts = [
        len(find_personal_data(ambiguous_df, clf).first().spans)
        for clf in (untrained, trained)
    ]
    assert span_counts == [0, 1]


def test_empty_corpus_keeps_prior_reliability(spark, untrained):
    assert set(untrained.reliabilities.values()) == {weak_labels.PRIOR_RELIABILITY}
    assert redact_personal_data(documents(spark, []), untrained).collect() == []


def test_reliabilities_are_recovered_and_classifier_generalizes_to_rows_without_votes():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    n = 60_000
    y_true = rng.choice([-1, 1], n)
    votes = y_true[:, None] * np.where(rng.random((n, 4)) < reliabilities, 1, -1)
    votes *= rng.random((n, 4)) < 0.5
    estimated = weak_labels.estimate_reliabilities(votes, np.ones(n))
    assert estimated == pytest.approx(reliabilities, abs=0.02)

    feature = (y_true * np.where(rng.random(n) < 0.9, 1, -1))[:, None]
    weights = weak_labels.train_classifier(votes, feature, np.ones(n), estimated)
    all_abstained = ~votes.any(axis=1)
    assert (np.sign(np.hstack([votes, feature]) @ weights) == y_true)[
        all_abstained
    ].mean() > 0.85
    assert weights[-1] > 0.1
