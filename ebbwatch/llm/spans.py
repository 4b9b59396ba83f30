"""Find, filter and replace text spans using only Spark's built-in array functions.

A span is a struct whose first fields are ``start`` and ``end`` (code point offsets, end exclusive)
and ``kind``. All functions scale to texts with a hundred thousand spans.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32

_STRIDE = 256
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


class SpanPattern(NamedTuple):
    """A Java regex and a cheaper prefilter, ``hint``, that matches every text the regex does."""

    pattern: str
    hint: str = ""


def record(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return zero followed by the running ``combine`` of an array of non-negative integers."""

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(items, F.array(initial), append_next)

    def scan_chunks(chunks: Column) -> Column:
        # Appending copies the array, so long arrays use a two-level scan.
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        initial_values = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        scans = F.zip_with(
            chunks,
            initial_values,
            lambda chunk, initial: F.slice(scan(chunk, initial), 2, _STRIDE),
        )
        return F.concat(F.array(F.lit(0)), F.flatten(scans))

    def split_chunks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_STRIDE)
        )
        return F.transform(starts, lambda start: F.slice(items, start, _STRIDE))

    return let(let(values, split_chunks), scan_chunks)


def find_spans(text: Column, patterns: Mapping[str, SpanPattern]) -> Column:
    """Return each pattern's leftmost non-overlapping matches, ordered by pattern and then start.

    Each span includes its ``value`` and its ``before`` and ``after`` context, which stops at the
    adjacent match.
    """
    hints = list(dict.fromkeys(spec.hint for spec in patterns.values()))

    def find_matches(kind: str, spec: SpanPattern) -> Column:
        def with_gaps(values: Column) -> Column:
            matches = record(
                kind=F.lit(kind), values=values, gaps=F.split(text, spec.pattern)
            )
            return F.when(F.size(values) > 0, matches)

        return let(F.regexp_extract_all(text, F.lit(spec.pattern), 0), with_gaps)

    def search(hint_matches: Column) -> Column:
        by_kind = [
            F.when(hint_matches[hints.index(spec.hint)], find_matches(kind, spec))
            for kind, spec in patterns.items()
        ]
        return F.flatten(F.transform(F.array_compact(F.array(*by_kind)), _with_offsets))

    return let(F.array(*(text.rlike(hint) for hint in hints)), search)


def _with_offsets(found: Column) -> Column:
    """Build spans, deriving offsets from the lengths of the alternating gaps and matches."""
    values, gaps = found["values"], found["gaps"]

    def build_spans(ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            return record(
                start=ends[i + 1] - F.length(value),
                end=ends[i + 1],
                kind=found["kind"],
                value=value,
                before=F.right(gaps[i], F.lit(CONTEXT_CHARS)),
                after=F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)),
            )

        return F.transform(values, build_span)

    lengths = F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
    return let(prefix_scan(lengths, lambda acc, length: acc + length), build_spans)


def strip_span_context(spans: Column) -> Column:
    """Keep only the ``start``, ``end`` and ``kind`` fields of each span."""
    return F.transform(
        spans, lambda span: record(start=span.start, end=span.end, kind=span.kind)
    )


def with_max_prior_end(spans: Column) -> Column:
    """Sort by start, longest first, and pair each ``span`` with ``reach``, the max prior end."""

    def sort_key(span: Column, i: Column) -> Column:
        return record(start=span.start, shortness=-span.end, at=i, span=span)

    def add_prior_ends(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            sorted_spans["end"], lambda acc, end: F.greatest(acc, end)
        )
        prior_ends = F.slice(max_ends, 1, F.size(sorted_spans))
        return F.zip_with(
            sorted_spans,
            prior_ends,
            lambda span, prior_end: record(span=span, reach=prior_end),
        )

    return let(F.sort_array(F.transform(spans, sort_key))["span"], add_prior_ends)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``<KIND>`` placeholder, skipping spans contained in others."""

    def rewrite_text(bound: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas UTF-8 must be scanned from the start.
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(bound.wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

        def render_segment(entry: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(entry.span.kind), F.lit(">"))
            return F.concat(slice_text(entry.reach, entry.span.start), placeholder)

        outer_spans = F.filter(
            with_max_prior_end(bound.spans), lambda entry: entry.span.end > entry.reach
        )
        tail = slice_text(F.array_max(bound.spans["end"]), F.length(text))
        return F.concat(
            F.array_join(F.transform(outer_spans, render_segment), ""), tail
        )

    def replace_if_any(found: Column) -> Column:
        replaced = let(record(wide=F.encode(text, "UTF-32"), spans=found), rewrite_text)
        return F.when(F.size(found) > 0, replaced).otherwise(text)

    return let(spans, replace_if_any)
