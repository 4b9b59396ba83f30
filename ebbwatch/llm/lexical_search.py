"""Top-k document retrieval for a set of queries, using BM25 in exact integer arithmetic.

The inverted index is a table of posting lists, one per term and *shard* (a bounded batch of
documents in read order). Building it needs no shuffle. A search joins the query terms to the index
and :mod:`searches <.interval_search>` each shard for one bounded block of queries at a time. The
k-th best scores from a sample of shards let the remaining shards prune most intervals unscored.

A *term* is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

import copy
import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numeric import total
from ebbwatch.llm.interval_search import MAX_DOCUMENTS, IntervalSearch, PostingLists
from ebbwatch.llm.pieces import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    split_words,
    expand_run_indices,
)
from ebbwatch.llm.tasks import (
    slice_batches,
    map_batches,
    map_groups,
    shuffle_partitions,
    iter_slices,
)
from ebbwatch.runtime import (
    broadcast_if_small,
    materialize_table,
    new_scratch_folder,
    ensure_min_partitions,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_BYTES = 8 << 20
BLOCK_TERMS = 50_000
# One in this many shards is searched first to set each query's score threshold.
SHARD_SAMPLE_INTERVAL = 8

# Sentinel that no text contains. Its row stores a shard's document ids and lengths, not postings.
_ALL_DOCUMENTS_TERM = ""
_POSTINGS_SCHEMA = "shard bigint, term string, documents bigint, occurrences bigint, members binary, counts binary"
# Byte lookup table that lowercases A-Z and maps term separators to spaces.
_TERM_BYTES = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), "u1"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` in tenths and ``b`` in percent.

    Given N documents with L terms in total, a term with document frequency df has the weight
    ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms has the length norm
    ``m = 100 - b + (b n N div L)``, and scores ``w (10^9 tf div (1000 tf + k1 m))`` for the term.
    """

    k1: int = 8
    b: int = 90


DEFAULT_SCORING = Bm25()


def build_index(
    docs: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES
) -> "LexicalIndex":
    """Build an inverted index of ``text`` at ``path``, by default in the shared scratch folder.

    Rows with a null ``doc_id`` or no terms (such as null or empty text) are ignored. Every other
    row is a document, including duplicate ids and duplicate rows. Text is never truncated, other
    columns are ignored, and empty input produces an empty index.
    """

    def index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + MAX_DOCUMENTS]
            for batch in batches
            for start in range(0, len(batch), MAX_DOCUMENTS)
        )
        shards = (
            chunk[rows]
            for chunk in chunks
            for rows in iter_slices(chunk["text"], shard_bytes)
        )
        for shard_id, shard in enumerate(shards, TaskContext.get().partitionId() << 32):
            yield _build_posting_lists(shard_id, shard.sort_by("doc_id"))
            pa.default_memory_pool().release_unused()

    spark = docs.sparkSession
    path = path or new_scratch_folder(spark, "lexical-index")
    valid_docs = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    map_batches(
        ensure_min_partitions(valid_docs), index_shards, _POSTINGS_SCHEMA
    ).write.parquet(path, compression="zstd")
    return LexicalIndex(spark, path)


def _build_posting_lists(shard_id: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(shard["text"])
    terms, offsets = split_words(
        from_byte_buffer(_TERM_BYTES[data], offsets).view(pa.string())
    )
    doc_lengths = np.diff(offsets)
    term_doc_keys = (
        terms.indices.to_numpy() * np.int64(MAX_DOCUMENTS)
        + expand_run_indices(doc_lengths)[0]
    )
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    posting_offsets = np.searchsorted(
        term_doc_keys, np.arange(len(terms.dictionary) + 1) * MAX_DOCUMENTS
    )
    postings = (
        terms.dictionary,
        posting_offsets,
        term_doc_keys % MAX_DOCUMENTS,
        term_freqs,
    )
    return _build_shard_batch(
        shard_id, shard["doc_id"].to_numpy(), doc_lengths, *postings
    )


def _build_shard_batch(
    shard_id: int,
    doc_ids: np.ndarray,
    doc_lengths: np.ndarray,
    terms: pa.Array,
    offsets: np.ndarray,
    doc_indices: np.ndarray,
    term_freqs: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per term, with postings delimited by ``offsets``, plus a shard metadata row."""

    def encode_with_metadata(values: np.ndarray, metadata: np.ndarray) -> pa.Array:
        return pa.concat_arrays(
            [
                from_byte_buffer(values, offsets * values.itemsize),
                pa.array([metadata.tobytes()]),
            ]
        )

    return pa.record_batch(
        {
            "shard": np.full(len(offsets), shard_id),
            "term": pa.concat_arrays([terms, pa.array([_ALL_DOCUMENTS_TERM])]),
            "documents": np.r_[np.diff(offsets), np.count_nonzero(doc_lengths)],
            "occurrences": np.r_[
                np.diff(lengths_to_offsets(term_freqs)[offsets]), doc_lengths.sum()
            ],
            "members": encode_with_metadata(
                doc_indices.astype("<u2"), doc_ids.astype("<i8")
            ),
            "counts": encode_with_metadata(
                term_freqs.astype("<u4"), doc_lengths.astype("<u4")
            ),
        }
    )


class LexicalIndex:
    """An index written to ``path`` by :func:`build_index`, plus any at ``incremental_paths``.

    Term weights and length norms are computed across all paths at search time, so a growing corpus
    never needs reindexing and ranks exactly as if it had been indexed in one run.
    """

    def __init__(self, spark: SparkSession, path: str, *incremental_paths: str):
        def read_segment(segment_id: int, segment_path: str) -> DataFrame:
            shard = F.col("shard") * (1 + len(incremental_paths)) + segment_id
            return (
                spark.read.schema(_POSTINGS_SCHEMA)
                .parquet(segment_path)
                .withColumn("shard", shard)
            )

        segments = [
            read_segment(*segment) for segment in enumerate([path, *incremental_paths])
        ]
        self._open(reduce(DataFrame.union, segments))

    def _open(self, lists: DataFrame) -> None:
        self._lists = lists
        metadata = self._lists.where(F.col("term") == _ALL_DOCUMENTS_TERM)
        corpus_stats = metadata.agg(total("documents"), total("occurrences"))
        self.documents, self.occurrences = corpus_stats.first()

    def without(self, deleted_docs: DataFrame) -> "LexicalIndex":
        """Return an index that ranks as if no ``doc_id`` in ``deleted_docs`` had been indexed.

        Only affected shards are rewritten, to the shared scratch folder. No text is read, and this
        index is not modified. Every document with a matching id is removed. Null, duplicate and
        unknown ids and other columns are ignored, and empty input removes nothing.
        """
        metadata = self._lists.where(F.col("term") == _ALL_DOCUMENTS_TERM).select(
            "shard", "members"
        )
        locations = map_batches(
            metadata, _places, "shard bigint, place bigint, doc_id bigint"
        )
        deleted_ids = materialize_table(
            deleted_docs.select(F.col("doc_id").cast("bigint")).distinct()
        )
        locations = locations.join(
            broadcast_if_small(deleted_ids), "doc_id", "left_semi"
        )
        deletions = materialize_table(
            locations.groupBy("shard").agg(F.collect_list("place").alias("gone"))
        )
        affected_shards = broadcast_if_small(deletions.select("shard"))

        affected_rows = self._lists.join(affected_shards, "shard", "left_semi")
        affected_rows = affected_rows.unionByName(deletions, allowMissingColumns=True)
        rewritten = materialize_table(
            map_groups(
                affected_rows, ["shard"], _remove_deleted_postings, _POSTINGS_SCHEMA
            )
        )
        new_index = copy.copy(self)
        new_index._open(
            self._lists.join(affected_shards, "shard", "left_anti").unionByName(
                rewritten
            )
        )
        return new_index

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        scoring: Bm25 = DEFAULT_SCORING,
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` hits.

        Results are exact. Only positive scores count, and ties are broken by ascending ``doc_id``.
        A query is the set of terms in the ``text`` of all rows sharing an ``item_id``, with no
        length limit. Rows without an id or terms are ignored, as are other columns. Empty input or
        an empty index returns no rows. ``block_terms`` bounds task memory without affecting results.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        query_terms, pair_count = self._weighted_terms(queries)
        block = F.pmod(
            F.xxhash64("item_id"), F.lit(max(math.ceil(pair_count / block_terms), 1))
        )
        search_shard = partial(
            _search_shard, k, scoring, self.documents, self.occurrences
        )

        def find_hits(lists: DataFrame, terms_with_thresholds: DataFrame) -> DataFrame:
            queries_per_term = F.collect_list(F.struct("item_id", "floor")).alias(
                "asking"
            )
            terms = terms_with_thresholds.groupBy(
                block.alias("block"), "term", "weight"
            ).agg(queries_per_term)
            matched = lists.drop("occurrences").join(
                broadcast_if_small(terms, pair_count), "term"
            )
            matched = matched.repartition(shuffle_partitions(matched), "shard", "block")
            hits_schema = "item_id bigint, doc_id bigint, score bigint"
            return map_groups(matched, ["shard", "block"], search_shard, hits_schema)

        is_sampled = F.pmod(F.xxhash64("shard"), F.lit(SHARD_SAMPLE_INTERVAL)) == 0
        sample_hits = find_hits(
            self._lists.where(is_sampled), query_terms.withColumn("floor", F.lit(1))
        )
        sample_hits = materialize_table(_top_k_hits(sample_hits, k))
        thresholds = sample_hits.where(F.col("rank") == k).select(
            "item_id", F.col("score").alias("floor")
        )
        terms_with_thresholds = query_terms.join(thresholds, "item_id", "left").fillna(
            1, ["floor"]
        )
        return _top_k_hits(
            find_hits(self._lists.where(~is_sampled), terms_with_thresholds).union(
                sample_hits.drop("rank")
            ),
            k,
        )

    def _weighted_terms(self, queries: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``item_id``, ``term`` and ``weight`` for query terms found in the index.

        Returns the DataFrame and an upper bound on its row count.
        """
        lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
        terms = F.array_append(
            F.regexp_extract_all(lowered, F.lit(TERM_PATTERN), 0), _ALL_DOCUMENTS_TERM
        )
        query_terms = queries.select(
            F.col("item_id").cast("bigint"), F.explode(terms).alias("term")
        )
        query_terms = materialize_table(query_terms.dropna().distinct())
        pair_count = query_terms.count()
        lists = self._lists.join(
            broadcast_if_small(query_terms, pair_count), "term", "left_semi"
        )
        idf_ratio = F.lit(2.0 * self.documents + 2) / (2 * F.sum("documents") + 1)
        weights = lists.groupBy("term").agg(
            F.floor(1000 * F.log(idf_ratio)).alias("weight")
        )
        return materialize_table(query_terms.join(weights, "term")), pair_count


def _decode_int_column(table: pa.Table, column: str, dtype: str) -> np.ndarray:
    return (
        to_byte_buffer(table[column].combine_chunks())[0].view(dtype).astype(np.int64)
    )


def _places(overviews: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand shard metadata rows into each document's shard, index within the shard, and id."""
    for batch in slice_batches(overviews, "members"):
        id_bytes, offsets = to_byte_buffer(batch["members"])
        row_indices, doc_indices = expand_run_indices(np.diff(offsets) // 8)
        columns = [
            batch["shard"].take(row_indices),
            doc_indices,
            id_bytes.view("<i8").copy(),
        ]
        yield pa.record_batch(columns, ["shard", "place", "doc_id"])


def _remove_deleted_postings(shard: pa.Table) -> pa.Table:
    """Rebuild a shard without postings for the documents in its extra row's ``gone`` column."""
    is_metadata = pc.field("term") == _ALL_DOCUMENTS_TERM
    metadata = shard.filter(is_metadata)
    lists = shard.filter(~is_metadata)
    doc_lengths = _decode_int_column(metadata, "counts", "<u4")
    doc_lengths[pc.list_flatten(shard["gone"]).to_numpy()] = 0

    doc_indices = _decode_int_column(lists, "members", "<u2")
    term_freqs = _decode_int_column(lists, "counts", "<u4")
    keep_mask = doc_lengths[doc_indices] > 0
    offsets = lengths_to_offsets(keep_mask)[
        lengths_to_offsets(lists["documents"].to_numpy())
    ]
    terms = lists["term"].combine_chunks().filter(np.diff(offsets) > 0)
    postings = terms, np.unique(offsets), doc_indices[keep_mask], term_freqs[keep_mask]
    doc_ids = _decode_int_column(metadata, "members", "<i8")
    return pa.table(
        _build_shard_batch(shard["shard"][0].as_py(), doc_ids, doc_lengths, *postings)
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


def _search_shard(
    k: int, scoring: Bm25, documents: int, occurrences: int, lists: pa.Table
) -> pa.Table:
    """Return one shard's top documents for the queries joined to its posting lists."""
    is_metadata = pc.field("term") == _ALL_DOCUMENTS_TERM
    metadata = lists.filter(is_metadata)
    lists = lists.filter(~is_metadata).sort_by([("documents", "descending")])
    # Use Python integers because the product can overflow 64 bits on a large corpus.
    doc_lengths = _decode_int_column(metadata, "counts", "<u4").astype(object)
    length_norms = (
        100 - scoring.b + scoring.b * documents * doc_lengths // max(occurrences, 1)
    )

    doc_freqs = lists["documents"].to_numpy()
    doc_indices = _decode_int_column(lists, "members", "<u2")
    term_freqs = _decode_int_column(lists, "counts", "<u4")
    saturated_tf = (
        10**9
        * term_freqs
        // (1000 * term_freqs + scoring.k1 * length_norms.astype(np.int64)[doc_indices])
    )
    weights = np.repeat(lists["weight"].to_numpy(), doc_freqs)
    postings = PostingLists(doc_freqs, doc_indices, weights * saturated_tf)

    queries_per_term = lists["asking"].combine_chunks()
    item_ids, thresholds = (
        field.to_numpy().astype(np.int64)
        for field in queries_per_term.flatten().flatten()
    )
    unique_item_ids, first_indices, term_counts = np.unique(
        item_ids, return_index=True, return_counts=True
    )
    term_indices = pc.list_parent_indices(queries_per_term).to_numpy()[
        np.argsort(item_ids, kind="stable")
    ]
    top_hits = IntervalSearch(postings, term_counts, term_indices).best(
        len(doc_lengths), k, thresholds[first_indices]
    )
    doc_ids = _decode_int_column(metadata, "members", "<i8")
    return pa.table(
        {
            "item_id": unique_item_ids[top_hits.query],
            "doc_id": doc_ids[top_hits.low],
            "score": top_hits.bound,
        }
    )
