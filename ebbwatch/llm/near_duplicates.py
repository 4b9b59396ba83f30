"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures.

A signature is split into chunks. By the pigeonhole principle, two signatures that differ in fewer
than ``chunks * (errors + 1)`` symbols have a chunk with at most ``errors`` differences (Norouzi,
Punjani and Fleet, 2012). Every document gets a bucket key for each chunk and each combination of
omitted error positions, so all such pairs share a bucket. Candidate pairs are then verified against
their full shingle sets.

Candidate pairs are never materialized as rows, and no bucket has to fit in a single task:

1. Documents with identical shingle sets are linked and deduplicated to one representative.
2. Documents that share buckets are partitioned into *blocks* of bounded size and linked within each
   block. A sample is also compared across blocks. This takes linear time and merges even a huge
   group of near duplicates into one *family*, a preliminary connected component.
3. Buckets that still span families and blocks are joined in bounded tiles, without comparing their
   largest family with itself. A bucket that is skewed by a shared passage is first split by
   :mod:`.rare_shingles`. A tile emits only the candidate documents for each pair of blocks.
4. The candidates are verified in the same way as the blocks, which yields the final components.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ebbwatch.llm.components import connected_components, with_root
from ebbwatch.llm.pieces import from_byte_buffer, to_byte_buffer
from ebbwatch.llm.rare_shingles import compute_prefix_buckets
from ebbwatch.llm.shingles import (
    SYMBOL,
    hamming_distances,
    shingle_sets,
    minhash_signatures,
    find_spanning_edges,
)
from ebbwatch.llm.tasks import make_arrow_udf, map_tiles
from ebbwatch.runtime import broadcast_if_small, materialize_table

BYTES_PER_BLOCK_ROW = 8192
KEYS_PER_TASK = 1_000_000
MIN_SAMPLE_STEP, MAX_SAMPLE_ROWS = 64, 100_000
DELEGATE_STEP, MEETINGS = 32, 3

_BOTH_SIDES, _LEFT, _RIGHT = range(3)


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold, signature chunking and tile size limits for near-duplicate detection.

    With the defaults, all pairs that differ in at most 47 of 120 symbols are guaranteed to be
    compared. A pair exactly at the threshold exceeds that distance with probability 0.0002. Since
    pairs that share a bucket are compared up to :attr:`compared_distance`, the probability of a
    false negative is below one in a million.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1
    block_rows: int = 512
    bucket_rows: int = 2048
    crowd_rows: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.chunk_errors < self.chunk_symbols
            or not 0 < self.threshold_percent <= 100
        ):
            raise ValueError(
                "a chunk needs more symbols than errors, and a threshold of 1 to 100"
            )
        if self._chance_beyond(self.guaranteed_distance) > 1e-3:
            raise ValueError(
                "this threshold needs more chunks, shorter ones or more errors"
            )

    @property
    def symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def guaranteed_distance(self) -> int:
        """The maximum Hamming distance at which two signatures always share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def compared_distance(self) -> int:
        """The maximum Hamming distance at which a candidate pair's shingle sets are compared."""
        distances = range(self.guaranteed_distance, self.symbols + 1)
        return next(
            distance for distance in distances if self._chance_beyond(distance) < 5e-7
        )

    def _chance_beyond(self, distance: int) -> float:
        """Return the probability that a pair at the threshold exceeds this Hamming distance."""
        p_match = self.threshold_percent / 100
        n = self.symbols
        tail = range(distance + 1, n + 1)
        return sum(
            math.comb(n, k) * (1 - p_match) ** k * p_match ** (n - k) for k in tail
        )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and a row is kept if
    that equals its ``doc_id``. Texts are compared in full, regardless of length. A text that is
    null or has no words is never linked. Neither is a row with a null id: it is kept, and its
    component is null. Rows that share an id are treated as one document, linked through any of
    their texts. Other columns are ignored, and empty input produces no rows.
    """
    settings = settings or MinHashSettings()
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    )
    # Surrogate key, since doc_id may repeat. A collision would only cause extra comparisons.
    docs = docs.withColumn("text_id", F.xxhash64("doc_id", "text"))
    sketches = materialize_table(_compute_sketches(docs, settings))
    signatures, duplicate_links = _deduplicate_sketches(sketches)
    memberships = _find_shared_bucket_members(signatures, settings)
    texts = _assign_blocks(docs, memberships, settings)

    representatives = _sample_bucket_representatives(texts, memberships, settings)
    blocks = texts.withColumn("tile", F.col("block")).unionByName(representatives)
    block_links = _verify_links(blocks.withColumn("family", F.col("doc_id")), settings)
    families = connected_components(duplicate_links.union(block_links))

    members = with_root(
        texts.select("text_id", "doc_id", "block"), families, "doc_id", "family"
    )
    members = materialize_table(members.join(signatures, "text_id"))
    memberships, buckets = _find_candidate_buckets(
        memberships, members, texts, settings
    )
    candidates = _find_cross_block_candidates(memberships, buckets, members, settings)
    candidates = materialize_table(
        candidates.join(members.select("text_id", "family"), "text_id")
    )
    tiles = texts.join(broadcast_if_small(candidates), "text_id")
    components = connected_components(_verify_links(tiles, settings))

    result = with_root(
        sketches.select("doc_id", "n_shingles"), families, "doc_id", "family"
    )
    result = with_root(result, components, "family", "component_id")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return result.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, with all columns.

    Rows with the same id and text are deduplicated to the one whose JSON encoding sorts first.
    """
    flagged = find_near_duplicates(docs, settings).where("doc_id IS NOT NULL")
    id_counts = flagged.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize_table(id_counts.where("NOT kept OR count > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_ids(repeated_ids, "left_semi").select(
        F.struct("*").alias("row")
    )
    min_row = F.min_by("row", F.to_json("row")).alias("row")
    return unique_docs.union(
        repeated_docs.groupBy("row.doc_id", "row.text").agg(min_row).select("row.*")
    )


def _compute_sketches(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, settings.shingle_words)
        signatures = minhash_signatures(sets, settings.symbols, settings.seed)
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "signature": from_byte_buffer(
                signatures.ravel(), signatures.strides[0] * np.arange(len(sets) + 1)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "n_shingles bigint, fingerprint binary, signature binary"
    sketch_col = make_arrow_udf(docs.sparkSession, sketch, schema)("text")
    return docs.withColumn("sketch", sketch_col).select("doc_id", "text_id", "sketch.*")


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one ``text_id`` and ``signature`` per shingle set, and links between duplicates."""
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = valid_sketches.groupBy("fingerprint", "signature").agg(
        F.min("text_id").alias("text_id"),
        F.min("doc_id").alias("first"),
        F.count("*").alias("n"),
    )
    sets = materialize_table(sets)
    duplicates = valid_sketches.join(
        sets.where("n > 1").select("fingerprint", "first"), "fingerprint"
    )
    return sets.select("text_id", "signature"), duplicates.select("doc_id", "first")


def compute_bucket_keys(signatures: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``text_id`` and ``bucket`` for each ``signature`` chunk and set of error positions."""
    chunk_bytes = settings.chunk_symbols * SYMBOL.itemsize
    chunk_index = F.explode(F.sequence(F.lit(0), F.lit(settings.chunks - 1))).alias(
        "number"
    )
    chunk = F.substring(
        "signature", F.col("number") * chunk_bytes + 1, chunk_bytes
    ).alias("chunk")
    chunks = signatures.select("text_id", "signature", chunk_index).select(
        "text_id", "number", chunk
    )

    symbols = [
        F.substring("chunk", start + 1, SYMBOL.itemsize)
        for start in range(0, chunk_bytes, SYMBOL.itemsize)
    ]
    subsets = combinations(symbols, settings.chunk_symbols - settings.chunk_errors)
    keys = [F.xxhash64("number", F.lit(i), *subset) for i, subset in enumerate(subsets)]
    return chunks.select("text_id", F.explode(F.array(*keys)).alias("bucket"))


def _find_shared_bucket_members(
    signatures: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the members of each shared bucket, with its approximate ``size`` and a ``leader``.

    Skewed buckets are detected by sampling and salted to spread their members across tasks. The
    sample affects only load balancing.
    """
    row_count = signatures.count()
    step = max(MIN_SAMPLE_STEP, row_count // MAX_SAMPLE_ROWS)
    sampled = compute_bucket_keys(
        signatures.where(_is_sampled(step)), settings
    ).groupBy("bucket")
    skewed = sampled.agg(F.count("*").alias("parts"), F.min("text_id").alias("first"))
    skewed = broadcast_if_small(materialize_table(skewed.where("parts > 3")))

    parallelism = signatures.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, math.ceil(row_count * settings.symbols / KEYS_PER_TASK)
    )
    keys = compute_bucket_keys(signatures.repartition(num_tasks), settings).join(
        skewed, "bucket", "left"
    )
    window = Window.partitionBy(
        F.col("bucket").bitwiseXOR(F.coalesce(_hash_partition("parts"), F.lit(0)))
    )
    size = F.coalesce(F.col("parts") * step, F.count("*").over(window)).alias("size")
    leader = F.coalesce("first", F.min("text_id").over(window)).alias("leader")
    return materialize_table(
        keys.select("bucket", "text_id", size, leader).where("size > 1")
    )


def _hash_partition(num_partitions: Column | str | int, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("text_id", F.lit(salt)), num_partitions)


def _is_sampled(step: int) -> Column:
    return _hash_partition(step, salt=1) == 0


def _assign_blocks(
    docs: DataFrame, memberships: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign a ``block`` and a size-based ``weight`` to each document that shares a bucket.

    Documents are grouped by anchor, the leader of their largest bucket. Each group is
    hash-partitioned into as many blocks as its total weight requires.
    """
    anchor = F.min(F.struct(-F.col("size"), "leader"))["leader"]
    anchors = materialize_table(
        memberships.groupBy("text_id").agg(anchor.alias("anchor"))
    )
    weight = F.ceil(F.octet_length("text") / BYTES_PER_BLOCK_ROW)
    texts = docs.dropna().join(broadcast_if_small(anchors), "text_id").distinct()
    texts = materialize_table(texts.withColumn("weight", weight))

    num_blocks = F.ceil(F.sum("weight") / settings.block_rows).alias("parts")
    skewed = materialize_table(
        texts.groupBy("anchor").agg(num_blocks).where("parts > 1")
    )
    joined = texts.join(broadcast_if_small(skewed), "anchor", "left")
    block = F.xxhash64("anchor", _hash_partition(F.coalesce("parts", F.lit(1))))
    return joined.select("text_id", "doc_id", "text", "weight", block.alias("block"))


def _sample_bucket_representatives(
    texts: DataFrame, memberships: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Sample members of large buckets and assign each a ``tile`` for a few of those buckets."""
    sampled = memberships.where(
        _is_sampled(DELEGATE_STEP) & (4 * F.col("size") > settings.block_rows)
    )
    first_buckets = F.slice(
        F.sort_array(F.collect_list(F.struct("bucket", "size"))), 1, MEETINGS
    )
    assignments = sampled.groupBy("text_id").agg(first_buckets.alias("buckets"))
    assignments = materialize_table(assignments.select("text_id", F.inline("buckets")))
    num_tiles = F.ceil(
        F.col("size") * F.col("weight") / (DELEGATE_STEP * settings.block_rows)
    )
    tile = F.xxhash64("bucket", _hash_partition(num_tiles, salt=2)).alias("tile")
    return texts.join(broadcast_if_small(assignments), "text_id").select(
        *texts.columns, tile
    )


def _find_candidate_buckets(
    memberships: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
) -> tuple[DataFrame, DataFrame]:
    """Split skewed buckets; return the extended memberships and the buckets that may add links."""

    def find_unresolved(df: DataFrame) -> DataFrame:
        return materialize_table(
            _find_unresolved_buckets(df.join(members, "text_id"), settings)
        )

    memberships = memberships.select("bucket", "text_id")
    buckets = find_unresolved(memberships)
    is_skewed = F.col("strangers") > settings.crowd_rows
    skewed = buckets.where(is_skewed).select("bucket")
    if not (count := skewed.count()):
        return memberships, buckets
    skewed_members = memberships.join(
        broadcast_if_small(skewed, count), "bucket", "left_semi"
    )
    skewed_ids = broadcast_if_small(
        materialize_table(skewed_members.select("text_id").distinct())
    )
    skewed_texts = texts.join(skewed_ids, "text_id")
    prefix_keys = compute_prefix_buckets(
        skewed_texts, settings.shingle_words, settings.threshold_percent
    )
    prefix_keys = materialize_table(prefix_keys)
    return memberships.union(prefix_keys), buckets.where(~is_skewed).union(
        find_unresolved(prefix_keys)
    )


def _find_cross_block_candidates(
    memberships: DataFrame,
    buckets: DataFrame,
    members: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return each ``text_id`` that has a candidate match in a pair of blocks, keyed by ``tile``."""
    joined = memberships.join(broadcast_if_small(buckets), "bucket").join(
        members, "text_id"
    )

    # Compare all pairs of partitions, except those where both belong to the main family.
    main_parts = F.col("main_parts")
    other_parts = F.col("other_parts")
    in_main = (main_parts > 0) & (F.col("family") == F.col("main_family"))
    part = F.when(in_main, other_parts + _hash_partition(main_parts)).otherwise(
        _hash_partition(other_parts)
    )
    paired_parts = F.sequence(
        F.lit(0), other_parts + F.when(in_main, 0).otherwise(main_parts) - 1
    )
    paired_part = F.col("partner")
    side = (
        F.when(part < paired_part, _LEFT)
        .when(part > paired_part, _RIGHT)
        .otherwise(_BOTH_SIDES)
    )
    tile = F.xxhash64(
        "bucket", F.least(part, paired_part), F.greatest(part, paired_part)
    )
    tiles = joined.withColumn("partner", F.explode(paired_parts)).select(
        tile.alias("tile"),
        side.alias("side"),
        "text_id",
        "family",
        "block",
        "signature",
    )
    join_fn = partial(_join_signatures, max_distance=settings.compared_distance)
    candidates = map_tiles(tiles, join_fn, "tile bigint, text_ids array<bigint>")
    text_ids = F.array_distinct(F.flatten(F.collect_list("text_ids"))).alias("text_ids")
    return (
        candidates.groupBy("tile")
        .agg(text_ids)
        .select("tile", F.explode("text_ids").alias("text_id"))
    )


def _find_unresolved_buckets(
    bucket_members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the buckets that span multiple families and blocks, with their partition counts."""
    families = bucket_members.groupBy("bucket", "family").agg(
        F.count("*").alias("n"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = families.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        F.max("n").alias("main_size"),
        F.max_by("family", "n").alias("main_family"),
        (F.min("low") < F.max("high")).alias("spans_blocks"),
    )
    isolated_size = F.when(
        F.col("size") > settings.bucket_rows, F.col("main_size")
    ).otherwise(0)
    return buckets.where("spans_blocks AND main_size < size").select(
        "bucket",
        "main_family",
        (F.col("size") - F.col("main_size")).alias("strangers"),
        F.ceil(isolated_size / settings.bucket_rows).alias("main_parts"),
        F.ceil((F.col("size") - isolated_size) / settings.bucket_rows).alias(
            "other_parts"
        ),
    )


def _join_signatures(
    rows: pa.Table, tiles: list[slice], max_distance: int
) -> pa.RecordBatch:
    """For each pair of blocks, return the documents with a candidate match in another family."""
    ids, families, blocks, sides = (
        rows[name].to_numpy() for name in ("text_id", "family", "block", "side")
    )
    signatures = (
        to_byte_buffer(rows["signature"].combine_chunks())[0]
        .view(SYMBOL)
        .reshape(len(rows), -1)
    )
    candidates = [np.empty((2, 0), np.int64)]
    for tile in tiles:
        left = tile.start + np.flatnonzero(sides[tile] != _RIGHT)
        right = tile.start + np.flatnonzero(sides[tile] != _LEFT)
        is_candidate = (
            hamming_distances(signatures[left], signatures[right]) <= max_distance
        )
        is_candidate &= (families[left, None] != families[right]) & (
            blocks[left, None] != blocks[right]
        )
        if not is_candidate.any():
            continue
        for source, target, mask in (
            (left, right, is_candidate.T),
            (right, left, is_candidate),
        ):
            block_order = np.argsort(blocks[target])
            target_blocks, starts = np.unique(
                blocks[target][block_order], return_index=True
            )
            block, row = np.nonzero(np.logical_or.reduceat(mask[block_order], starts))
            candidates.append(
                np.stack([blocks[source[row]] ^ target_blocks[block], ids[source[row]]])
            )
    table = pa.table(list(np.hstack(candidates)), ["tile", "text_id"])
    ids_by_tile = table.group_by("tile", use_threads=False).aggregate(
        [("text_id", "distinct")]
    )
    columns = [
        ids_by_tile[name].combine_chunks() for name in ("tile", "text_id_distinct")
    ]
    return pa.record_batch(columns, ["tile", "text_ids"])


def _verify_links(tiles: DataFrame, settings: MinHashSettings) -> DataFrame:
    link_fn = partial(
        _link_similar_texts, settings=settings, max_distance=settings.compared_distance
    )
    return map_tiles(
        tiles.select("tile", "family", "text"), link_fn, "family bigint, root bigint"
    )


def _link_similar_texts(
    rows: pa.Table, tiles: list[slice], settings: MinHashSettings, max_distance: int
) -> pa.RecordBatch:
    """Return links that connect the families of all similar texts within each tile."""
    sets = shingle_sets(rows["text"].combine_chunks(), settings.shingle_words)
    signatures = minhash_signatures(sets, settings.symbols, settings.seed)
    families, links = rows["family"].to_numpy(), []
    for tile in tiles:
        is_candidate = (
            hamming_distances(signatures[tile], signatures[tile]) <= max_distance
        )
        is_candidate &= families[tile, None] != families[tile]
        if len(active := np.flatnonzero(is_candidate.any(axis=1))):
            links += find_spanning_edges(
                [sets[row] for row in (tile.start + active).tolist()],
                is_candidate[np.ix_(active, active)],
                families[tile][active],
                settings.threshold_percent,
            )
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["family", "root"]
    )
