"""Detect and redact personal data (PII) with weak supervision, using only built-in Spark functions.

Valid email addresses, IP addresses, card numbers and international phone numbers are always treated
as PII. Six labeling functions vote on these and on ambiguous spans, such as names, account numbers
and secrets (see :mod:`.personal_data_rules`). A single aggregation counts the vote combinations in
the corpus. From these counts, expectation-maximisation estimates each labeler's reliability, and
the resulting soft labels train the classifier for ambiguous spans. Text is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm import weak_labels
from ebbwatch.llm.personal_data_rules import (
    HIGH_CONFIDENCE_PATTERNS,
    AMBIGUOUS_PATTERNS,
    KINDS,
    LABELERS,
    extract_digits,
    is_certain,
)
from ebbwatch.llm.spans import (
    strip_span_context,
    find_spans,
    let,
    replace_spans,
    with_max_prior_end,
)
from ebbwatch.runtime import collect_bounded, materialize_table

_SPAN_FEATURES = (
    lambda span: F.length(span.value) >= 16,
    lambda span: 2 * F.length(extract_digits(span.value)) > F.length(span.value),
    lambda span: span.before.rlike(r"[:=] ?[\"']?\z"),
)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression weights for span votes, features and kind, plus labeler reliabilities."""

    reliabilities: Mapping[str, float]
    vote_weights: Sequence[float]
    trait_weights: Sequence[float]
    kind_weights: Sequence[float]

    def log_odds(self, span: Column) -> Column:
        """Return the log odds that a span from :func:`.spans.find_spans` is PII.

        The span's kind and features contribute only when the labelers disagree or all abstain.
        """

        def weighted_sum(
            values: Column, weights: Sequence[float], initial: Column
        ) -> Column:
            terms = F.zip_with(
                values, F.lit(list(weights)), lambda value, weight: value * weight
            )
            return F.aggregate(terms, initial, lambda acc, term: acc + term)

        def score_votes(votes: Column) -> Column:
            bias = F.lit(list(self.kind_weights))[kind_index(span)]
            undecided = F.array_contains(votes, 1) == F.array_contains(votes, -1)
            feature_score = F.when(
                undecided,
                weighted_sum(_extract_features(span), self.trait_weights, bias),
            )
            return weighted_sum(votes, self.vote_weights, feature_score.otherwise(0.0))

        return let(_labeler_votes(span), score_votes)


def kind_index(span: Column) -> Column:
    """Return the zero-based index of the span's kind in ``KINDS``."""
    return (F.array_position(F.lit(list(KINDS)), span.kind) - 1).cast("int")


def _labeler_votes(span: Column) -> Column:
    return F.array(*(labeler(span) for labeler in LABELERS))


def _extract_features(span: Column) -> Column:
    return F.array(*(feature(span).cast("int") for feature in _SPAN_FEATURES))


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _find_candidate_spans() -> Column:
    high_confidence = F.filter(
        find_spans(_text_or_empty(), HIGH_CONFIDENCE_PATTERNS), is_certain
    )
    return F.concat(high_confidence, find_spans(_text_or_empty(), AMBIGUOUS_PATTERNS))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the spans in ``text``. With no spans, labelers are weighted equally."""
    return _fit_from_spans(docs, _find_candidate_spans())


def _fit_from_spans(docs: DataFrame, spans: Column) -> SpanClassifier:
    span_vectors = F.transform(
        spans,
        lambda span: F.concat(
            F.array(kind_index(span)), _labeler_votes(span), _extract_features(span)
        ),
    )
    # With a plain explode, Spark would infer a filter and search each text twice.
    combinations = (
        docs.select(F.explode_outer(span_vectors).alias("span")).groupBy("span").count()
    )
    max_combinations = len(KINDS) * 3 ** len(LABELERS) * 2 ** len(_SPAN_FEATURES)
    combination_counts = collect_bounded(
        combinations, max_combinations + 1, "vote combinations"
    )
    rows = sorted([count, *span] for span, count in combination_counts if span)
    matrix = np.array(rows, float).reshape(-1, 2 + len(LABELERS) + len(_SPAN_FEATURES))

    counts = matrix[:, 0]
    kinds = matrix[:, 1].astype(int)
    inputs = matrix[:, 2:]
    votes, features = np.hsplit(
        np.hstack([inputs, np.eye(len(KINDS))[kinds]]), [len(LABELERS)]
    )
    reliabilities = weak_labels.estimate_reliabilities(votes, counts)
    weights = weak_labels.train_classifier(votes, features, counts, reliabilities)
    reliability_by_name = {
        labeler.__name__: float(r)
        for labeler, r in zip(LABELERS, reliabilities, strict=True)
    }
    weight_groups = np.split(weights, [len(LABELERS), -len(KINDS)])
    return SpanClassifier(
        reliability_by_name, *(group.tolist() for group in weight_groups)
    )


def _filter_personal_spans(
    spans: Column, classifier: SpanClassifier, min_probability: float
) -> Column:
    if not 0 < min_probability < 1:
        raise ValueError("the least probability must lie between 0 and 1")
    min_log_odds = float(weak_labels.log_odds(min_probability))

    def is_accepted(span: Column) -> Column:
        return span.kind.isin(*HIGH_CONFIDENCE_PATTERNS) | (
            classifier.log_odds(span) >= min_log_odds
        )

    def is_not_redundant(entry: Column) -> Column:
        return entry.span.kind.isin(*HIGH_CONFIDENCE_PATTERNS) | (
            entry.span.end > entry.reach
        )

    return F.filter(
        with_max_prior_end(strip_span_context(F.filter(spans, is_accepted))),
        is_not_redundant,
    )["span"]


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, min_probability: float = 0.7
) -> DataFrame:
    """Add or replace ``spans``: each PII match's ``start``, ``end`` and ``kind``, sorted by start.

    Offsets are in code points, end exclusive. High-confidence spans are always included and may
    overlap across kinds; an ambiguous span contained in another span is dropped. Null or empty
    text yields no spans. Each row is searched independently and in full, regardless of length.
    """
    return docs.withColumn(
        "spans",
        _filter_personal_spans(_find_candidate_spans(), classifier, min_probability),
    )


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier, min_probability: float = 0.7
) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``<EMAIL>``, preserving other content and nulls."""
    spans = _filter_personal_spans(_find_candidate_spans(), classifier, min_probability)
    return docs.withColumn("text", replace_spans(F.col("text"), spans))


def fit_and_redact(docs: DataFrame, min_probability: float = 0.7) -> DataFrame:
    """Fit a classifier on ``docs`` and redact them as :func:`redact_personal_data` does.

    Each text is searched only once: it is materialized with its candidate spans for the fit to reuse.
    """
    candidates_df = docs.select(
        F.struct("*").alias("row"), _find_candidate_spans().alias("candidates")
    )
    materialized_df = materialize_table(candidates_df)
    row = F.col("row")
    candidates = F.col("candidates")
    spans = _filter_personal_spans(
        candidates, _fit_from_spans(materialized_df, candidates), min_probability
    )
    redacted = replace_spans(row["text"], spans)
    return materialized_df.select(
        [
            (redacted if name.lower() == "text" else row[name]).alias(name)
            for name in docs.columns
        ]
    )
