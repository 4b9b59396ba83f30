"""Tests for periodic run detection against a brute-force reference implementation."""

import hashlib
import random
import re
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.llm import periodic_runs
from ebbwatch.llm.periodic_runs import collapse_runs
from ebbwatch.llm.queries import periodic_run_report
from ebbwatch.llm.suffix_index import NOT_FOUND, SuffixIndex, WaveletTree
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, words


def brute_force_periodic_runs(text, min_words=24, min_repeats=3):
    """Return the (start, length, period) runs and the collapsed text by checking every period."""
    tokens = (text or "").encode().split()
    ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    min_periods = {}
    keep_mask = np.ones(len(tokens), bool)
    for period in range(1, len(ids) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        for start, end in (edges.reshape(-1, 2) + (0, period)).tolist():
            if end - start >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, end), period)
    for (start, end), period in min_periods.items():
        keep_mask[start + period : end] = False
    runs = sorted(
        (start, period, end - start) for (start, end), period in min_periods.items()
    )
    collapsed = b" ".join(
        token for token, keep in zip(tokens, keep_mask, strict=True) if keep
    )
    return [
        (start, length, period) for start, period, length in runs
    ], collapsed.decode()


def make_report_row(doc_id, text):
    runs, collapsed = brute_force_periodic_runs(text)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = (
        hashlib.sha256(part.encode()).hexdigest() for part in (runs_csv, collapsed)
    )
    return doc_id, len(runs), *top_run_stats, *digests


def assert_batch_matches_reference(texts, *thresholds):
    actual = periodic_runs._collapse_batch(
        pa.array(texts, pa.string()), *thresholds
    ).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        runs = [tuple(run.values()) for run in row["runs"]]
        assert (runs, row["collapsed"]) == brute_force_periodic_runs(
            text, *thresholds
        ), text


def make_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(0, 3))
    unit = make_nested_repeats(rng, depth - 1) + make_nested_repeats(
        rng, rng.randrange(depth)
    )
    repeated = unit * rng.randint(1, 7)
    return repeated[
        rng.randint(0, len(unit)) : len(repeated) - rng.randint(0, len(unit))
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 200), min_size=1, max_size=140), st.randoms())
def test_range_successor_matches_linear_scan(values, rng):
    ranges = [sorted(rng.choices(range(len(values) + 1), k=2)) for _ in range(20)]
    lookups = [(low, high, rng.randint(0, 300)) for low, high in ranges]
    expected = [
        min((v for v in values[a:b] if v >= c), default=NOT_FOUND)
        for a, b, c in lookups
    ]
    assert (
        WaveletTree(np.array(values)).successor(*np.array(lookups).T).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=60))
def test_suffix_array_is_sorted(bits):
    symbols = [-1, *bits, -2]
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert SuffixIndex(np.array(symbols)).suffixes.tolist() == expected


@pytest.mark.parametrize("min_words", [3, 6])
def test_all_short_texts_over_two_word_vocabulary_match_reference(min_words):
    texts = [
        " ".join(text) for size in range(13) for text in product("ab", repeat=size)
    ]
    assert_batch_matches_reference(texts, min_words, 3)


@pytest.mark.parametrize("limits", [(24, 3), (3, 3), (11, 4), (50, 3)])
def test_nested_repeats_match_reference(limits):
    rng = random.Random(limits[0])
    texts = [" ".join(make_nested_repeats(rng, rng.randint(1, 4))) for _ in range(600)]
    assert_batch_matches_reference(texts, *limits)


def test_nearly_periodic_units_at_min_repeats_boundary():
    texts = []
    for unit, repeats in product(["a", "ab", "aab"], (4, 7, 15, 16, 22)):
        period = [*unit * repeats, "x"]
        for shift, missing in product(range(len(period)), (0, 1)):
            run = (period * 4)[shift : shift + 3 * len(period) - missing]
            texts += [" ".join(run), " ".join([*unit * 40, *run, *unit * 40])]
    assert_batch_matches_reference(texts, 24, 3)


def test_candidate_generation_uses_wavelet_tree(monkeypatch):
    texts = pa.array(
        [make_text(9, seed=1) + " again" * 30 + f" {make_text(11, seed=2)}" * 3]
    )
    assert len(periodic_runs._collapse_batch(texts, 24, 3)[0]["runs"]) == 2
    monkeypatch.setattr(
        WaveletTree, "successor", lambda _, low, *args: 0 * low + NOT_FOUND
    )
    assert len(periodic_runs._collapse_batch(texts, 24, 3)[0]["runs"]) == 0


def test_report_handles_thresholds_ties_and_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "no " * 23,
        "no\n" * 24,
        "No no " * 12,
        " ".join((words(9, seed=1) * 3)[:-1]),
        "\t".join(words(9, seed=1) * 3),
        "a b " * 24 + "c " * 24 + "d e " * 24,
    ]
    rows = [*enumerate(texts), (None, "x " * 30), (7, "y " * 12), (7, "y " * 12)]
    report = periodic_run_report(documents(spark, rows))
    assert collect_sorted_rows(report) == sort_rows(
        make_report_row(*row) for row in rows
    )
    assert {dtype for _, dtype in report.dtypes} == {"bigint", "string"}


def test_long_text_is_scanned_without_truncation(spark):
    prefix = make_text(100_000, seed=1)
    period = make_text(70_001, seed=2)
    text = f"{prefix} ! {period} {period} {period} ? " + "ha " * 400_000
    [row] = collapse_runs(documents(spark, [(1, text)])).collect()
    assert row.runs == [(100_001, 210_003, 70_001), (310_005, 400_000, 1)]
    assert row.collapsed == f"{prefix} ! {period} ? ha"


def test_empty_input_column_collisions_and_invalid_min_repeats(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
    names = ["runs", "collapsed", "top", "start"]
    docs = documents(spark, [(1, "a " * 30)]).withColumns(
        dict.fromkeys(names, F.lit("own"))
    )
    [row] = collapse_runs(docs).collect()
    assert [row[name] for name in names] == [[(0, 30, 1)], "a", "own", "own"]
    assert collect_sorted_rows(periodic_run_report(docs)) == [
        make_report_row(1, "a " * 30)
    ]
    with pytest.raises(ValueError, match="at least 3 repeats"):
        collapse_runs(docs, min_repeats=2)


def test_plan_has_single_udf_call_and_no_shuffle(spark, tiny_dir):
    report = periodic_run_report(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("periodic_runs(") == 1 and "Exchange" not in plan


def collapse_preserving_whitespace(text, *thresholds):
    runs, _ = brute_force_periodic_runs(text, *thresholds)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    pieces = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
    return "".join(piece for i, piece in enumerate(pieces) if i not in dropped)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("a\u00e9  \n\t", max_size=40), min_size=1, max_size=6)
)
def test_keep_spacing_matches_reference(texts):
    actual = periodic_runs._collapse_batch(
        pa.array(texts, pa.string()), 3, 3, keep_spacing=True
    )
    assert actual.field("collapsed").to_pylist() == [
        collapse_preserving_whitespace(text, 3, 3) for text in texts
    ]


def test_keep_spacing_preserves_text_outside_runs(spark):
    repetitive_text = "Title\n\n" + "  again and\tagain\n" * 20 + "\nThe end\n"
    docs = documents(spark, enumerate([repetitive_text, *EDGE_CASE_TEXTS]))
    expected = [
        "Title\n\n  again and\tagain\n\nThe end\n",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    collapsed = collapse_runs(docs, keep_spacing=True)
    assert collect_sorted_rows(collapsed, "doc_id", "collapsed") == sort_rows(
        enumerate(expected)
    )
