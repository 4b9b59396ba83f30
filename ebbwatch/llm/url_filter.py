"""Allow or block pages by URL.

Each URL is canonicalised to its lowercased host followed by its path. Site rules and wildcard rules
are compiled into one automaton (see :mod:`.wildcards`) that matches the URL in a single pass.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.tasks import make_arrow_udf
from ebbwatch.llm.wildcards import WildcardAutomaton, escape

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy-spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "casino poker bets betting jackpot adult porn xxx escort pills viagra spam ads adserver"
).split()
# Extensions of non-text files.
BLOCKED_EXTENSIONS = "exe apk dmg iso zip torrent".split()

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class SiteRule(NamedTuple):
    """Matches a host and all its subdomains when the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class WildcardRule(NamedTuple):
    """Matches the entire canonical URL against a glob, such as ``*.example.com/tag/**``."""

    verdict: str
    glob: str


def _host_word_rules(word: str) -> list[WildcardRule]:
    """Build rules blocking hosts with a dot- or hyphen-delimited ``word``, except as last label."""
    return [
        WildcardRule(BLOCK, f"{prefix}{word}{delimiter}**")
        for prefix in ("", "*.", "*-")
        for delimiter in ".-"
    ]


DEFAULT_WILDCARDS = (
    *(rule for word in BLOCKED_HOST_WORDS for rule in _host_word_rules(word)),
    *(WildcardRule(BLOCK, f"*/**.{extension}") for extension in BLOCKED_EXTENSIONS),
)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def _precedence(site: SiteRule) -> tuple[int, bool]:
    return -len(site.host + site.path), site.verdict != BLOCK


def classify_urls(
    pages: DataFrame,
    sites: Sequence[SiteRule] = (),
    wildcards: Sequence[WildcardRule] = DEFAULT_WILDCARDS,
    otherwise: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``wildcard`` and ``verdict`` columns.

    The longest matching site rule takes precedence and is recorded in ``rule``; block rules win
    ties. If none matches, the first matching wildcard rule applies and is recorded in ``wildcard``.
    The verdict defaults to ``otherwise`` for unmatched URLs and for null or malformed URLs, whose
    host and path are empty. Rows are classified independently without a shuffle, and URLs are never
    truncated. Empty input returns an empty DataFrame.
    """
    if {otherwise, *(rule.verdict for rule in (*sites, *wildcards))} - {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is either {ALLOW} or {BLOCK}")
    globs, outcomes = [], []
    for site in sorted(sites, key=_precedence):
        rule_name = (
            site.host.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
            + site.path
        )
        suffixes = ["**"] if site.path else ["", "/**"]
        for glob in (
            f"{prefix}{escape(rule_name)}{suffix}"
            for prefix in ("", "*.")
            for suffix in suffixes
        ):
            globs.append(glob)
            outcomes.append((rule_name, None, site.verdict))
    globs += [rule.glob for rule in wildcards]
    outcomes += [
        *((None, rule.glob, rule.verdict) for rule in wildcards),
        (None, None, otherwise),
    ]

    fields = ("rule", "wildcard", "verdict")
    outcome_array = pa.array(
        outcomes, pa.struct([(name, pa.string()) for name in fields])
    )
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(
        (WildcardAutomaton(globs), outcome_array)
    )

    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        automaton, glob_outcomes = broadcast_rules.value
        glob_indices = automaton.first_match(canonical_urls.to_pylist())
        return glob_outcomes.take(
            np.where(glob_indices < 0, len(glob_outcomes) - 1, glob_indices)
        )

    host, path = url_host(url_col), url_path(url_col)
    outcome_schema = ", ".join(f"{name} string" for name in fields)
    outcome = make_arrow_udf(pages.sparkSession, match_rules, outcome_schema)(
        F.concat(host, path)
    )
    outcome_columns = {name: outcome[name] for name in fields}
    return pages.withColumns({"host": host, "path": path, **outcome_columns})
