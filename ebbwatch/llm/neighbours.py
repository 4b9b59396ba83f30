"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Rows are clustered into :mod:`regions <.regions>`, and each region is hash-partitioned by id into
shards of bounded size, so dense clusters cannot cause skew. A query first searches its home shard,
one shard of its own region. Given the k-th distance found there, the triangle inequality prunes
regions just as it does subtrees. The query is routed only to the remaining regions, once per
*group* of shards.

A row is excluded, both as a query and as a candidate, if its id is null or its vector is null, zero
or has a null or non-finite component. Rows are deduplicated by id, keeping the vector that sorts
first. Vectors are compared only with those of the same dimension. Other columns are ignored, and an
empty table or query set produces no rows.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.pieces import expand_run_indices
from ebbwatch.llm.regions import Regions, fit_centres, nearest_centres
from ebbwatch.llm.tasks import (
    LARGE_ROW_OPTIONS,
    map_batches,
    map_groups,
    shuffle_partitions,
)
from ebbwatch.llm.vantage_tree import TopKNeighbours, VantageTree
from ebbwatch.llm.vectors import (
    Vectors,
    as_matrix,
    group_by_dimension,
    chord_distance,
    hash_sample,
    select_valid_vectors,
)
from ebbwatch.runtime import (
    broadcast_if_small,
    collect_bounded,
    materialize_table,
    new_scratch_folder,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

QUERIES_PER_BLOCK = 2048
PRUNING_FACTORS = (4.0, 2.0, 1.5)
# Regions are fitted on at most MAX_REGIONS * SAMPLE_ROWS_PER_REGION rows.
MAX_REGIONS = 1024
SAMPLE_ROWS_PER_REGION = 16
# Budget, in vector components, for the shards that one task holds in memory at a time.
GROUP_VALUES = 1 << 23

_MAX_DISTINCT_DIMENSIONS = 10_000
_BRUTE_FORCE_FACTOR = 0.0
_TREE_SCHEMA = (
    "width int, shard bigint, ids binary, vectors binary, vantages binary, radii binary"
)
_RESULT_SCHEMA = "factor double, query_id bigint, vec_id bigint, score double"
_Trees = dict[int, VantageTree]


@dataclass(frozen=True)
class VantageIndex:
    """A persisted table with one tree per row, and the :class:`Regions` for each dimension."""

    trees: DataFrame
    regions: Broadcast
    group_shards: int

    def search(self, queries: DataFrame, k: int, factor: float = 1.0) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` of each query's top ``k``.

        ``queries`` must have ``vec_id`` and ``embedding``. A row with the query's own id is
        excluded, and ties go to the smaller id. A ``factor`` above 1 prunes more aggressively; a
        missed neighbour is at most ``factor`` times closer than the one returned in its place.
        """
        if factor < 1 or k < 1:
            raise ValueError(
                "the pruning factor and the number of neighbours must be at least 1"
            )
        return self._ranked(select_valid_vectors(queries), k, [factor]).drop("factor")

    def measure_recall(
        self,
        queries: DataFrame,
        k: int,
        factors: Sequence[float] = PRUNING_FACTORS,
        sample_rows: int = 256,
    ) -> dict[float, float]:
        """Measure each pruning factor's recall against brute-force search on sampled queries."""
        results = {factor: set() for factor in (_BRUTE_FORCE_FACTOR, *factors)}
        ranked = self._ranked(
            hash_sample(select_valid_vectors(queries), sample_rows, 0), k, list(results)
        )
        for row in collect_bounded(
            ranked, len(results) * sample_rows * k, "sampled neighbours"
        ):
            results[row.factor].add((row.query_id, row.vec_id))
        exact = results.pop(_BRUTE_FORCE_FACTOR)
        return {
            factor: 1 - len(exact - approx) / max(len(exact), 1)
            for factor, approx in results.items()
        }

    def choose_factor(
        self, queries: DataFrame, k: int, min_recall: float = 0.98
    ) -> float:
        """Return the largest of ``PRUNING_FACTORS`` that meets ``min_recall``, or 1 if none do."""
        recalls = self.measure_recall(queries, k)
        log.info("recall by pruning factor: %s", recalls)
        return max(
            (factor for factor in recalls if recalls[factor] >= min_recall), default=1.0
        )

    def _ranked(
        self, queries: DataFrame, k: int, factors: Sequence[float]
    ) -> DataFrame:
        factor = F.explode(F.lit([float(factor) for factor in factors])).alias("factor")
        query_id = F.col("vec_id").alias("query_id")
        id_hash = F.xxhash64("vec_id").alias("draw")
        probes = materialize_table(queries).select(query_id, "vector", factor, id_hash)
        home_results = materialize_table(self._visit(probes, k))
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        bounds = home_results.groupBy("factor", "query_id").agg(kth_score)
        bounded_probes = probes.join(bounds, ["factor", "query_id"], "left").fillna(
            -math.inf, ["floor"]
        )
        candidates = home_results.union(self._visit(bounded_probes, k))

        rank_window = Window.partitionBy("factor", "query_id").orderBy(
            F.desc("score"), "vec_id"
        )
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("factor", "query_id", rank, "vec_id", "score").where(
            F.col("rank") <= k
        )

    def _visit(self, queries: DataFrame, k: int) -> DataFrame:
        """Search each query's home shard or, given a ``floor`` column, all other unpruned shards.

        Rows are sorted so that a task loads a group's trees before streaming its queries.
        """
        route_fn = partial(_route_queries, self.regions, self.group_shards)
        routed = map_batches(
            queries, route_fn, f"{queries.schema.toDDL()}, group bigint"
        )
        trees = self.trees.withColumn("group", F.expr(f"shard div {self.group_shards}"))
        combined = routed.unionByName(trees, allowMissingColumns=True)
        combined = combined.repartition(shuffle_partitions(combined), "group")
        combined = combined.sortWithinPartitions(
            "group", F.asc_nulls_last("shard"), "factor"
        )
        return map_batches(
            combined, partial(_search_groups, self.regions, k), _RESULT_SCHEMA
        )


def build_index(
    embeddings: DataFrame, shard_rows: int = 8192, leaf_rows: int = 128, seed: int = 0
) -> VantageIndex:
    """Index every valid row of a table with ``vec_id`` and ``embedding`` columns."""
    spark = embeddings.sparkSession
    valid_df = select_valid_vectors(embeddings)
    target_regions = min(math.ceil(2 * embeddings.count() / shard_rows), MAX_REGIONS)
    sample = hash_sample(
        valid_df, target_regions * SAMPLE_ROWS_PER_REGION, seed
    ).toArrow()["vector"]
    centres = {
        width: fit_centres(
            vectors.units(), math.ceil(len(indices) / SAMPLE_ROWS_PER_REGION)
        )
        for width, indices, vectors in group_by_dimension(sample)
    }
    assign_fn = partial(_assign_regions, spark.sparkContext.broadcast(centres))
    schema = f"{valid_df.schema.toDDL()}, width int, region int, distance double"
    assigned = materialize_table(map_batches(valid_df, assign_fn, schema))

    stats_df = assigned.groupBy("width", "region").agg(F.count("*"), F.max("distance"))
    stats = collect_bounded(
        stats_df,
        _MAX_DISTINCT_DIMENSIONS + target_regions,
        "regions and vector lengths",
    )
    shard_ranges = []
    region_specs = defaultdict(list)
    total_shards = 0
    for width, region, size, radius in sorted(stats):
        num_shards = math.ceil(size / shard_rows)
        shard_ranges.append((width, region, total_shards, num_shards))
        region_specs[width].append(
            (_get_centres(centres, width)[region], radius, total_shards, num_shards)
        )
        total_shards += num_shards
    regions = {
        width: Regions(*map(np.array, zip(*specs)))
        for width, specs in region_specs.items()
    }

    def build_tree(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        matrix = as_matrix(shard["vector"])
        tree = VantageTree.build(ids, matrix, leaf_rows, seed)
        arrays = tree._replace(vectors=tree.vectors.given)._asdict()
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table(
            {"width": shard["width"][:1], "shard": shard["shard"][:1], **serialized}
        )

    ranges_df = create_small_dataframe(
        spark, shard_ranges, "width int, region int, first bigint, parts bigint"
    )
    sharded = assigned.join(
        broadcast_if_small(ranges_df, len(shard_ranges)), ["width", "region"]
    )
    shard = F.col("first") + F.pmod(F.xxhash64(F.lit(seed + 1), "vec_id"), "parts")
    sharded = sharded.select("width", shard.alias("shard"), "vec_id", "vector")
    path = new_scratch_folder(spark, "vantage-trees")
    trees = map_groups(sharded, ["width", "shard"], build_tree, _TREE_SCHEMA)
    trees.write.options(**LARGE_ROW_OPTIONS).parquet(path)

    max_group_shards = GROUP_VALUES // (shard_rows * max(regions, default=1))
    group_shards = max(
        1, min(max_group_shards, total_shards // spark.sparkContext.defaultParallelism)
    )
    stored_trees = spark.read.schema(_TREE_SCHEMA).parquet(path)
    return VantageIndex(
        stored_trees, spark.sparkContext.broadcast(regions), group_shards
    )


def _get_centres(centres: dict[int, np.ndarray], width: int) -> np.ndarray:
    """Return the centres for a dimension, falling back to one region if it was not sampled."""
    return centres.get(width, np.zeros((1, width)))


def _iter_vector_blocks(
    rows: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch, Vectors]]:
    """Yield size-bounded blocks of rows whose ``vector`` has the same dimension."""
    for start in range(0, len(rows), QUERIES_PER_BLOCK):
        block = rows[start : start + QUERIES_PER_BLOCK]
        for width, indices, vectors in group_by_dimension(block["vector"]):
            yield width, block.take(indices), vectors


def _assign_regions(
    centres: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for width, rows, vectors in (
        block for batch in batches for block in _iter_vector_blocks(batch)
    ):
        region, distance = nearest_centres(
            vectors.units(), _get_centres(centres.value, width)
        )
        new_columns = (
            np.full(len(rows), width, np.int32),
            region.astype(np.int32),
            distance,
        )
        names = [*rows.schema.names, "width", "region", "distance"]
        yield pa.record_batch([*rows.columns, *new_columns], names)


def _candidate_region_mask(
    regions: Regions, queries: pa.RecordBatch, units: np.ndarray
) -> np.ndarray:
    """Return a query-by-region mask of where the relaxed bound allows a closer neighbour."""
    factor, min_score = (
        queries[name].to_numpy()[:, None] for name in ("factor", "floor")
    )
    return factor * regions.least_distances(units) <= chord_distance(min_score)


def _route_queries(
    regions: Broadcast, group_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each query once per ``group`` that contains a shard it needs to search."""
    for width, queries, vectors in (
        block for batch in batches for block in _iter_vector_blocks(batch)
    ):
        if (dim_regions := regions.value.get(width)) is None:
            continue
        if "floor" not in queries.schema.names:
            home_shards = dim_regions.home_shards(
                vectors.units(), queries["draw"].to_numpy()
            )
            yield queries.append_column("group", pa.array(home_shards // group_shards))
            continue
        region_mask = _candidate_region_mask(dim_regions, queries, vectors.units())
        region, shard_offset = expand_run_indices(dim_regions.shard_counts)
        groups = (dim_regions.first_shards[region] + shard_offset) // group_shards
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(groups, prepend=-1)), len(groups)]
        ):
            routed = queries.filter(
                region_mask[:, region[start] : region[end - 1] + 1].any(axis=1)
            )
            yield routed.append_column(
                "group", pa.array(np.full(len(routed), groups[start]))
            )


def _deserialize_tree(row: pa.StructScalar) -> VantageTree:
    """Deserialize the tree in an index row, preserving the original precision of its vectors."""
    ids = np.frombuffer(row["ids"].as_py(), np.int64)
    width = row["width"].as_py()
    buffer = row["vectors"].as_py()
    matrix = np.frombuffer(buffer, f"f{len(buffer) // (len(ids) * width)}").reshape(
        -1, width
    )
    vantages, radii = (
        np.frombuffer(row[name].as_py()) for name in ("vantages", "radii")
    )
    return VantageTree(ids, Vectors(matrix), vantages.reshape(-1, width), radii)


def _search_groups(
    regions: Broadcast, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_group, trees = None, {}
    for batch in batches:
        groups = batch["group"].to_numpy()
        factors = batch["factor"].fill_null(-1).to_numpy()
        boundaries = np.flatnonzero(
            np.diff(groups, prepend=-1) | (np.diff(factors, prepend=0) != 0)
        )
        for start, end in pairwise([*boundaries, len(batch)]):
            if groups[start] != current_group:
                current_group = groups[start]
                trees = defaultdict(dict)
            if factors[start] < 0:
                for row in batch[start:end].to_struct_array():
                    trees[row["width"].as_py()][row["shard"].as_py()] = (
                        _deserialize_tree(row)
                    )
                continue
            for width, queries, vectors in _iter_vector_blocks(batch[start:end]):
                yield _search_block(
                    regions.value[width], trees[width], queries, vectors, k
                )


def _search_block(
    regions: Regions, trees: _Trees, queries: pa.RecordBatch, vectors: Vectors, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` rows in a group's trees for queries sharing a dimension and factor."""
    units = vectors.units()
    factor = queries["factor"][0].as_py()
    min_score = -np.inf
    search_mask = regions.home_shards(units, queries["draw"].to_numpy())[
        :, None
    ] == list(trees)
    if "floor" in queries.schema.names:
        tree_regions = (
            np.searchsorted(regions.first_shards, list(trees), side="right") - 1
        )
        search_mask = (
            ~search_mask
            & _candidate_region_mask(regions, queries, units)[:, tree_regions]
        )
        min_score = queries["floor"].to_numpy()
    top_k = TopKNeighbours(queries["query_id"].to_numpy(), vectors, k, min_score)
    for tree, active_queries in zip(
        trees.values(), map(np.flatnonzero, search_mask.T), strict=True
    ):
        if factor == _BRUTE_FORCE_FACTOR:
            tree.scan(top_k, active_queries)
        else:
            tree.search(top_k, factor, active_queries)
    query_indices, slots = top_k.found()
    return pa.record_batch(
        {
            "factor": np.full(len(query_indices), factor),
            "query_id": top_k.query_ids[query_indices],
            "vec_id": top_k.ids[query_indices, slots],
            "score": top_k.scores[query_indices, slots],
        }
    )
