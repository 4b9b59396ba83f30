"""Batched top-k retrieval on one shard, using best-first search over document intervals.

Each posting list has a sparse table that returns its maximum impact over any range in constant
time. Summing these maxima over a query's terms gives an upper bound on the scores in an interval.
The interval with the highest bound is split at its highest-impact document, which is then scored.
This repeats until no interval can beat the k-th best score. Each step is vectorised across queries.
"""

from typing import NamedTuple

import numpy as np

from ebbwatch.llm.pieces import lengths_to_offsets, expand_run_indices

DOCUMENT_BITS = 16
MAX_DOCUMENTS = 1 << DOCUMENT_BITS
# Budget of (interval, term) pairs per step. One interval per query is always allowed.
STEP_CELLS = 1 << 18
MAX_STEP_INTERVALS = 64

# Break impact ties by permuted document id to keep splits balanced across duplicate documents.
_PERMUTATION_MULTIPLIER = 40503
_INVERSE_PERMUTATION_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, MAX_DOCUMENTS)


class PostingLists:
    """Concatenated posting lists with impacts, longest list first, each sorted by document id."""

    def __init__(self, lengths: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        offsets, (list_ids, _) = lengths_to_offsets(lengths), expand_run_indices(
            lengths
        )
        documents = documents.astype(np.int64)
        self._places = list_ids << DOCUMENT_BITS | documents
        self._impacts = impacts
        levels = [
            impacts << DOCUMENT_BITS
            | documents * _PERMUTATION_MULTIPLIER % MAX_DOCUMENTS
        ]
        # Each sparse table level covers only the lists that are long enough to need it.
        while num_postings := offsets[np.count_nonzero(lengths >> len(levels))]:
            half = 1 << (len(levels) - 1)
            prev_level = levels[-1]
            size = num_postings - 2 * half + 1
            levels.append(np.maximum(prev_level[:size], prev_level[half : half + size]))
        self._maxima = np.concatenate(levels)
        self._level_starts = lengths_to_offsets([*map(len, levels)])

    def find(self, list_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return the index of each list's first posting at or after the given document."""
        return np.searchsorted(self._places, (list_ids << DOCUMENT_BITS) + documents)

    def take(
        self, list_ids: np.ndarray, documents: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each document's left and right insertion points and its impact (0 if absent)."""
        pos = self.find(list_ids, documents)
        present = (
            self._places.take(pos, mode="clip") == list_ids << DOCUMENT_BITS | documents
        )
        return pos, pos + present, self._impacts.take(pos, mode="clip") * present

    def maximum(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the maximum impact in postings ``low:high``, packed with its permuted doc id."""
        maxima = np.zeros(len(low), np.int64)
        non_empty = np.flatnonzero(high > low)
        low, high = low[non_empty], high[non_empty]
        level = np.frexp(high - low)[1] - 1
        start = self._level_starts[level]
        maxima[non_empty] = np.maximum(
            self._maxima[start + low], self._maxima[start + high - (1 << level)]
        )
        return maxima


class Entries(NamedTuple):
    """Document intervals ``low:high``, each with its query, score upper bound and split pivot."""

    query: np.ndarray
    bound: np.ndarray
    low: np.ndarray
    high: np.ndarray
    pivot: np.ndarray

    def where(self, selector: np.ndarray) -> "Entries":
        """Select entries by boolean mask or index array."""
        return Entries(*(column[selector] for column in self))


def _ranked(*parts: Entries) -> tuple[Entries, np.ndarray]:
    """Return entries sorted by query, descending bound and first document, with per-query ranks."""
    entries = Entries(*map(np.concatenate, zip(*parts, strict=True)))
    entries = entries.where(np.lexsort((entries.low, -entries.bound, entries.query)))
    return entries, np.arange(len(entries.query)) - np.searchsorted(
        entries.query, entries.query
    )


class IntervalSearch:
    """Searches a shard's posting lists for a batch of queries.

    ``terms`` holds the concatenated term ids of all queries; ``term_counts`` gives their lengths.
    """

    def __init__(
        self, posting_lists: PostingLists, term_counts: np.ndarray, terms: np.ndarray
    ):
        self._lists = posting_lists
        self._term_counts = term_counts
        self._terms = terms
        self._first_terms = lengths_to_offsets(term_counts)
        self.scored_documents = 0

    def best(self, documents: int, k: int, min_scores: np.ndarray) -> Entries:
        """Return each query's top ``k`` documents in ``low`` and their scores in ``bound``.

        Scores below the query's minimum are excluded. Ties go to the lower document id.
        """
        query = np.arange(len(self._term_counts))
        low = np.zeros_like(query)
        high = np.full_like(query, documents)
        rows, list_ids, offsets = self._cells(query)
        postings = self._lists.find(list_ids, low[rows]), self._lists.find(
            list_ids, high[rows]
        )
        pending = [self._bounded(query, low, high, postings, offsets)]

        top_k, width = pending[0].where(query < 0), 1
        thresholds = min_scores.copy()
        tiebreak_docs = np.full_like(query, documents)
        while True:
            intervals, rank = _ranked(*pending)
            cutoff = thresholds[intervals.query] - (
                intervals.low < tiebreak_docs[intervals.query]
            )
            is_candidate = intervals.bound > cutoff
            if not is_candidate.any():
                return top_k
            num_active_terms = self._term_counts[
                intervals.query[is_candidate & (rank == 0)]
            ].sum()
            width = max(
                min(2 * width, MAX_STEP_INTERVALS, STEP_CELLS // num_active_terms), 1
            )
            scored, *subintervals = self._split(
                intervals.where(is_candidate & (rank < width))
            )
            pending = [intervals.where(is_candidate & (rank >= width)), *subintervals]

            top_k, rank = _ranked(
                top_k, scored.where(scored.bound >= thresholds[scored.query])
            )
            top_k, kth = top_k.where(rank < k), top_k.where(rank == k - 1)
            thresholds[kth.query], tiebreak_docs[kth.query] = kth.bound, kth.low
            pending = [
                part.where(part.bound >= thresholds[part.query]) for part in pending
            ]

    def _cells(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand entries into (entry row, posting list id) pairs, with per-entry start offsets."""
        rows, term_idx = expand_run_indices(self._term_counts[query])
        list_ids = self._terms[self._first_terms[query][rows] + term_idx]
        return rows, list_ids, lengths_to_offsets(self._term_counts[query])[:-1]

    def _bounded(
        self,
        query: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        postings: tuple[np.ndarray, np.ndarray],
        offsets: np.ndarray,
    ) -> Entries:
        maxima = self._lists.maximum(*postings)
        bound = np.add.reduceat(maxima >> DOCUMENT_BITS, offsets)
        pivot = (
            np.maximum.reduceat(maxima, offsets)
            % MAX_DOCUMENTS
            * _INVERSE_PERMUTATION_MULTIPLIER
            % MAX_DOCUMENTS
        )
        return Entries(query, bound, low, high, pivot)

    def _split(self, intervals: Entries) -> tuple[Entries, Entries, Entries]:
        """Split each interval into its exactly scored pivot and its left and right subintervals."""
        query, _, low, high, pivot = intervals
        rows, list_ids, offsets = self._cells(query)
        start = self._lists.find(list_ids, low[rows])
        end = self._lists.find(list_ids, high[rows])
        left_end, right_start, impacts = self._lists.take(list_ids, pivot[rows])
        self.scored_documents += len(query)
        return (
            Entries(query, np.add.reduceat(impacts, offsets), pivot, pivot + 1, pivot),
            self._bounded(query, low, pivot, (start, left_end), offsets),
            self._bounded(query, pivot + 1, high, (right_start, end), offsets),
        )
