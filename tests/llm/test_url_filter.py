"""Tests for the wildcard automaton against regexes and URL verdicts against reference rules."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.llm import queries
from ebbwatch.llm.tables import read_corpus_table
from ebbwatch.llm.url_filter import ALLOW, BLOCK, SiteRule, WildcardRule, classify_urls
from ebbwatch.llm.wildcards import WildcardAutomaton
from ebbwatch.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows

GLOB_TO_REGEX = {
    "a*": "a[^/]*",
    "b**": "b.*",
    "?": "[^/]",
    "\\*": "\\*",
    "/": "/",
    "\u00e9": "\u00e9",
}
GLOBS = st.lists(
    st.lists(st.sampled_from(sorted(GLOB_TO_REGEX)), max_size=5), max_size=60
)


@given(GLOBS, st.lists(st.text("ab/*\u00e9z", max_size=7), max_size=30))
@settings(max_examples=200, deadline=None)
def test_automaton_finds_first_matching_glob(globs, texts):
    patterns = [re.compile("".join(map(GLOB_TO_REGEX.get, glob))) for glob in globs]
    expected = [
        next((i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), -1)
        for text in texts
    ]
    assert (
        WildcardAutomaton(list(map("".join, globs))).first_match(texts).tolist()
        == expected
    )


def test_glob_state_can_span_multiple_machine_words():
    automaton = WildcardAutomaton(["x" * 63, "*" + "ab" * 100 + "**z"])
    texts = ["x" * 63, "x" * 64, "q" + "ab" * 101 + "/z", "ab" * 99 + "z"]
    assert automaton.first_match(texts).tolist() == [0, -1, 1, -1]


# These URLs are synthetic.
CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.org/es/1": ("", "", None, ALLOW),
    "http://example.org": ("example.org", "", None, ALLOW),
    "http://example.org?x=/es/": ("example.org", "", None, ALLOW),
    "HTTP://A.EXAMPLE.Org/es/x#y": ("a.example.org", "/es/x", "example.org/es/", BLOCK),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://example.org/en/17?a": ("example.org", "/en/17", "example.org/en/1", BLOCK),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://org/": ("org", "/", "org/", ALLOW),
    "http://a.org:80/": ("a.org:80", "/", None, ALLOW),
    "http://a.net/b.com/de/": ("a.net", "/b.com/de/", None, ALLOW),
    "x://\u00c9.com/de/\n://b.org/": (
        "\u00c9.com",
        "/de/\n://b.org/",
        "com/de/",
        BLOCK,
    ),
    "http://best-casino.test/": ("best-casino.test", "/", None, BLOCK),
    "http://best-casino.org/": ("best-casino.org", "/", "org/", ALLOW),
    "http://alphabets.test/casino.html": (
        "alphabets.test",
        "/casino.html",
        None,
        ALLOW,
    ),
    f"http://a.test/{'x/' * 9000}.exe": ("a.test", f"/{'x/' * 9000}.exe", None, BLOCK),
}


def test_classifies_edge_case_urls(spark):
    pages = create_small_dataframe(
        spark, [[url] for url in [*CASES, *CASES]], "url string"
    )
    classified_df = classify_urls(
        pages.withColumns({"Host": F.lit(1), "rule": F.lit(2)}), queries.SITE_RULES
    )
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert len(rows) == 2 * len(CASES)
    assert {row[0]: row[1:] for row in rows} == CASES


def test_rule_precedence(spark):
    urls = [
        "x://a.test/p",
        "x://a.test",
        "x://a.tests/",
        "x://b.test/*",
        "x://b.test/c",
    ]
    site_rules = [SiteRule(ALLOW, "a.test", "/p"), SiteRule(BLOCK, "A.test", "/p")]
    site_rules += [SiteRule(ALLOW, "a.test", ""), SiteRule(ALLOW, "b.test", "/*")]
    wildcard_rules = [WildcardRule(ALLOW, "b.*/?"), WildcardRule(BLOCK, "b**")]
    pages = create_small_dataframe(spark, enumerate(urls), "at int, url string")
    classified_df = classify_urls(pages, site_rules, wildcard_rules, BLOCK)
    assert collect_sorted_rows(classified_df, "at", "rule", "wildcard", "verdict") == [
        (0, "a.test/p", None, BLOCK),
        (1, "a.test", None, ALLOW),
        (2, None, None, BLOCK),
        (3, "b.test/*", None, ALLOW),
        (4, None, "b.*/?", ALLOW),
    ]
    assert classify_urls(pages.limit(0)).collect() == []
    assert (
        collect_sorted_rows(classify_urls(pages, wildcards=()), "verdict")
        == [(ALLOW,)] * 5
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, otherwise="maybe")


def test_sample_urls_use_longest_matching_site_rule_without_shuffle(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    assert (
        classified_df.count() == read_corpus_table(spark, sample_dir, "pages").count()
    )
    for row in classified_df.collect():
        matching_rules = [
            (len(site.host + site.path), site.host + site.path, site.verdict)
            for site in queries.SITE_RULES
            if f".{row.host}".endswith(f".{site.host}")
            and row.path.startswith(site.path)
        ]
        wildcard_fallback = (0, None, BLOCK if row.wildcard else ALLOW)
        assert (row.rule, row.verdict) == max(
            matching_rules, default=wildcard_fallback
        )[1:]
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "html" not in plan and plan.count("judge(") == 1
