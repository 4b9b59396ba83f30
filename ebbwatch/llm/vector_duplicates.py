"""Near-duplicate embedding detection by range search on a pruned graph (see :mod:`.flat_graph`).

1. Deduplicate identical vectors with the same label into a single node.
2. Assign each node to the shards of its nearest clusters (see :mod:`.clusters`), estimating the
   required overlap from a sample. Hash-partition shards that are too large for one task into parts.
3. Build a graph on each part with robust pruning, then merge each node's adjacency lists.
4. Run a range search for every node in its parts. Candidates are verified in double precision and
   immediately reduced to a spanning forest, so pairs are never materialized as rows. In split
   shards, low-degree nodes are searched again in graphs that combine them with each other and with
   the remaining nodes.
5. Count the links among the matched nodes exactly, attributing each pair to the first shard that
   contains both. Pairs within a dense *core*, whose nodes are all within half the threshold angle
   of one point, are counted without pairwise comparison.
6. Audit recall by comparing a fixed sample of nodes with all others. The audit also covers a few
   synthetic nodes, which go through every step as near-threshold neighbours of real nodes. If
   recall is too low, retry the search with more overlap and a wider beam.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm import flat_graph
from ebbwatch.llm.clusters import Clusters, codebook_sizes
from ebbwatch.llm.components import connected_components, with_root
from ebbwatch.llm.tasks import make_arrow_udf, map_batches, map_groups
from ebbwatch.llm.vector_links import (
    LINKS_SCHEMA,
    ROUNDING_MARGIN,
    Tile,
    perturb_to_threshold,
    links_by_brute_force,
)
from ebbwatch.llm.vectors import (
    as_lists,
    as_matrix,
    group_by_dimension,
    chord_distance,
    hash_sample,
    select_valid_vectors,
)
from ebbwatch.runtime import broadcast_if_small, materialize_table

log = logging.getLogger(__name__)

ATTEMPTS = 3
MAX_OVERLAP_GROWTH = 4
_OVERLAP_TRIALS = 2048
_RANGE_MARGIN = 1.5
_LOW_DEGREE_THRESHOLD = 8
_SHARD_KEY = ["realm", "cluster"]
_PART_PAIR_KEY = [*_SHARD_KEY, "low", "high"]


@dataclass(frozen=True)
class GraphSettings:
    """Similarity threshold and parameters for sharding, graph search and the recall audit.

    Clusters are fitted on at most ``max_centres * sample_rows_per_centre`` vectors. Each vector is
    assigned to ``overlap`` shards, or more until ``min_shared`` of near-threshold pairs share one.
    The audit uses ``audit_sample_rows`` real probes and ``audit_planted_rows`` synthetic probes,
    regardless of table size. Every vector is both indexed and queried.
    """

    min_cosine: float = 0.98
    overlap: int = 3
    min_shared: float = 0.98
    shard_rows: int = 1024
    degree: int = 16
    beam_width: int = 12
    alpha: float = 1.2
    max_centres: int = 256
    sample_rows_per_centre: int = 64
    audit_sample_rows: int = 1024
    audit_planted_rows: int = 256
    min_recall: float = 0.95
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine < 1:
            raise ValueError("the least cosine of a link must lie between 0 and 1")


def find_vector_duplicates(
    embeddings: DataFrame, settings: GraphSettings | None = None
) -> DataFrame:
    """Group near-duplicate embeddings into connected components and flag the rows to keep.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each
    input row. Two rows are linked if they have the same ``label`` and the cosine similarity of
    their ``embedding`` is at least ``min_cosine``. ``component_id`` is the smallest id in the
    component, and ``kept`` is true for the row with that id.

    ``audited_recall`` is the same in all rows: the lowest mean per-probe recall among real probes,
    low-degree real probes and synthetic probes. It is null only if there are no valid vectors.

    A row has no links if its id or label is null, or its vector is null, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Rows with a duplicate id
    count once, using the minimum (label, vector). Other columns are ignored, and empty input
    returns no rows.
    """
    settings = settings or GraphSettings()
    vec_id = F.col("vec_id").cast("bigint").alias("vec_id")
    rows = select_valid_vectors(embeddings, "label")
    nodes = rows.groupBy("label", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    # Only nodes with the same blocking key can be linked. The cast supports any label type.
    blocking_key = F.concat_ws(":", F.size("vector"), F.col("label").cast("string"))
    nodes = materialize_table(nodes.withColumn("realm", blocking_key))

    links, degrees, recall = _search_with_recall_check(nodes, settings)
    components = connected_components(links.select("vec_id", "root"))

    duplicated = nodes.where("copies > 1").withColumnRenamed("vec_id", "node")
    id_to_node = rows.join(duplicated, ["label", "vector"]).select(
        "vec_id", "node", "copies"
    )
    result = embeddings.select(vec_id).join(id_to_node, "vec_id", "left")
    result = result.withColumn("node", F.coalesce("node", "vec_id"))
    result = result.join(degrees.toDF("node", "n_links"), "node", "left")
    return with_root(result, components, "node", "component_id").select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _search_with_recall_check(
    nodes: DataFrame, settings: GraphSettings
) -> tuple[DataFrame, DataFrame, float | None]:
    nodes = nodes.drop("label")
    synthetic = _synthetic_neighbours(nodes, settings)
    all_nodes = nodes.unionByName(synthetic)
    for _ in range(ATTEMPTS):
        assignments, any_split = _assign_to_shards(
            all_nodes, _nearest_clusters(nodes, settings), settings
        )
        links = _search_shards(all_nodes, assignments, any_split, settings)
        link_counts = _count_links(all_nodes, assignments, any_split, links, settings)
        degrees = link_counts.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        degrees = materialize_table(degrees)
        recall = _estimate_recall(nodes, synthetic, degrees, settings)
        log.info("recall %s with %s", recall, settings)
        if recall is None or recall >= settings.min_recall:
            return (
                links.union(link_counts),
                degrees.join(synthetic, "vec_id", "left_anti"),
                recall,
            )
        doubled = {
            name: 2 * getattr(settings, name)
            for name in ("overlap", "degree", "beam_width")
        }
        settings = replace(settings, **doubled)
    raise RuntimeError(f"the graph search found only {recall:.1%} of the sampled links")


def _synthetic_neighbours(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Generate a near-threshold neighbour per sampled node, with an unused id and zero copies."""

    def perturb_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, indices, vectors in group_by_dimension(batch["vector"]):
                perturbed = perturb_to_threshold(
                    vectors.units(), settings.min_cosine, settings.seed + 2
                )
                vector = as_lists(perturbed).cast(batch["vector"].type)
                yield batch.take(indices).drop_columns("vector").append_column(
                    "vector", vector
                )

    sample = hash_sample(nodes, settings.audit_planted_rows, settings.seed + 2).select(
        F.xxhash64("vec_id").alias("vec_id"), F.expr("0L AS copies"), "realm", "vector"
    )
    synthetic = materialize_table(
        map_batches(sample, perturb_batches, sample.schema.toDDL())
    )
    maybe_broadcast = partial(
        broadcast_if_small, known_rows=settings.audit_planted_rows
    )
    colliding_ids = nodes.select("vec_id").join(
        maybe_broadcast(synthetic.select("vec_id")), "vec_id"
    )
    return materialize_table(
        synthetic.join(maybe_broadcast(colliding_ids), "vec_id", "left_anti")
    )


def estimate_required_overlap(
    clusters: Clusters, sample: np.ndarray, settings: GraphSettings
) -> int:
    """Estimate the clusters needed per vector for enough near-threshold pairs to share one.

    Evaluates on the last rows of the sample, which should be held out from cluster fitting.
    """
    units = sample[-_OVERLAP_TRIALS:]
    perturbed = perturb_to_threshold(units, settings.min_cosine, settings.seed).astype(
        units.dtype
    )
    max_overlap = MAX_OVERLAP_GROWTH * settings.overlap
    for overlap in range(settings.overlap, max_overlap):
        left = clusters.nearest(units, overlap)
        right = clusters.nearest(perturbed, overlap)
        if (left[:, :, None] == right[:, None]).any(
            axis=(1, 2)
        ).mean() >= settings.min_shared:
            return overlap
    return max_overlap


def _nearest_clusters(nodes: DataFrame, settings: GraphSettings) -> Column:
    """Fit the clusters and return an array column of the cluster ids nearest to each ``vector``."""
    max_block_size = nodes.groupBy("realm").count().agg(F.max("count")).first()[0] or 0
    target_shards = math.ceil(settings.overlap * max_block_size / settings.shard_rows)
    sizes = codebook_sizes(
        target_shards if target_shards > settings.overlap else 1, settings.max_centres
    )
    train_size = sizes[0] * settings.sample_rows_per_centre
    assigners = {}
    sample = hash_sample(nodes, train_size + _OVERLAP_TRIALS, settings.seed)
    for dim, _, vectors in group_by_dimension(
        sample.select("vector").toArrow()["vector"]
    ):
        units = vectors.units(np.float32)
        clusters = Clusters.fit(
            units[:train_size], sizes, chord_distance(settings.min_cosine)
        )
        assigners[dim] = partial(
            clusters.nearest, count=estimate_required_overlap(clusters, units, settings)
        )
    assigners_bc = nodes.sparkSession.sparkContext.broadcast(assigners)

    def nearest_clusters(lists: pa.Array) -> pa.Array:
        clusters = [[0]] * len(lists)
        for dim, indices, vectors in group_by_dimension(lists):
            if dim in assigners_bc.value:
                nearest = assigners_bc.value[dim](vectors.units(np.float32))
                for row, cluster_ids in zip(
                    indices.tolist(), nearest.tolist(), strict=True
                ):
                    clusters[row] = cluster_ids
        return pa.array(clusters, pa.list_(pa.int64()))

    return make_arrow_udf(nodes.sparkSession, nearest_clusters, "array<bigint>")(
        "vector"
    )


def _num_parts(rows: Column, settings: GraphSettings) -> Column:
    return F.ceil(rows / (2 * settings.shard_rows))


def _assign_to_shards(
    nodes: DataFrame, clusters: Column, settings: GraphSettings
) -> tuple[DataFrame, bool]:
    """Return the shard assignments and whether any shard was split.

    There is one row per node and shard, with ``cluster``, the node's ``part`` and the shard's
    number of ``parts``. ``clusters`` lists all of the node's shards, ordered by part count and id.
    """
    assignments = nodes.select("vec_id", "realm", clusters.alias("clusters"))
    assignments = assignments.select(
        "vec_id", "realm", F.explode_outer("clusters").alias("cluster")
    )
    assignments = materialize_table(assignments)
    parts = _num_parts(F.count("*"), settings).alias("parts")
    oversized = materialize_table(
        assignments.groupBy(_SHARD_KEY).agg(parts).where("parts > 1")
    )
    num_split = oversized.count()
    assignments = assignments.join(
        broadcast_if_small(oversized, num_split), _SHARD_KEY, "left"
    ).fillna(1, "parts")
    shards = F.collect_list(F.struct("parts", "cluster")).over(
        Window.partitionBy("vec_id")
    )
    assignments = assignments.withColumns(
        {
            "clusters": F.sort_array(shards)["cluster"],
            "part": F.pmod(F.xxhash64("vec_id"), "parts"),
        }
    )
    return materialize_table(assignments.drop("realm")), num_split > 0


def _search_shards(
    nodes: DataFrame, assignments: DataFrame, any_split: bool, settings: GraphSettings
) -> DataFrame:
    """Search the shards and return a ``LINKS_SCHEMA`` row per node and graph where it has links."""
    members = nodes.join(assignments, "vec_id")
    part_key = [*_SHARD_KEY, "part"]
    schema = "vec_id bigint, neighbours array<bigint>"
    adjacency = map_groups(
        members, part_key, partial(_adjacency_lists, settings=settings), schema
    )
    merged = F.array_sort(F.array_distinct(F.flatten(F.collect_list("neighbours"))))
    graph = materialize_table(
        adjacency.groupBy("vec_id").agg(merged.alias("neighbours"))
    )
    search = partial(_search_graph, settings=settings)
    links = materialize_table(
        map_groups(members.join(graph, "vec_id"), part_key, search, LINKS_SCHEMA)
    )
    if not any_split:
        return links

    high_degree = (
        links.where(F.col("n_links") > _LOW_DEGREE_THRESHOLD)
        .select("vec_id")
        .distinct()
    )
    split_members = members.where("parts > 1").join(
        high_degree.withColumn("kin", F.lit(0)), "vec_id", "left"
    )
    # Halve the part size, since each graph is built from two parts.
    part_pairs = _meetings(
        split_members, replace(settings, shard_rows=math.ceil(settings.shard_rows / 2))
    )
    return links.union(
        materialize_table(map_groups(part_pairs, _PART_PAIR_KEY, search, LINKS_SCHEMA))
    )


def _meetings(members: DataFrame, settings: GraphSettings) -> DataFrame:
    """Replicate shard members into bounded groups keyed by the part pair ``low`` and ``high``.

    Each pair of members is covered once, unless both are in the shard's largest ``kin`` group.
    """
    members = materialize_table(members)
    group_size = F.when(F.col("kin").isNotNull(), F.col("count")).otherwise(0)
    shards = members.groupBy(*_SHARD_KEY, "kin").count().groupBy(_SHARD_KEY)
    shards = shards.agg(
        F.max(F.struct(group_size, "kin"))["kin"].alias("main_kin"),
        _num_parts(F.max(group_size), settings).alias("main_parts"),
        _num_parts(F.sum("count") - F.max(group_size), settings).alias("other_parts"),
    )
    shards = broadcast_if_small(materialize_table(shards.where("other_parts > 0")))

    main_parts = F.col("main_parts")
    other_parts = F.col("other_parts")
    id_hash = F.hash("vec_id")
    in_main = F.col("kin") == F.col("main_kin")
    part = F.when(in_main, other_parts + F.pmod(id_hash, main_parts))
    partners = F.sequence(
        F.lit(0), other_parts + F.when(in_main, 0).otherwise(main_parts) - 1
    )
    return (
        members.join(shards, _SHARD_KEY)
        .withColumn("part", part.otherwise(F.pmod(id_hash, other_parts)))
        .withColumn("partner", F.explode(partners))
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
    )


def _build_tile_graph(tile: Tile, settings: GraphSettings) -> np.ndarray:
    graph_params = settings.degree, settings.beam_width, settings.alpha, settings.seed
    return flat_graph.build_graph(tile.units, *graph_params)


def _adjacency_lists(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    tile = Tile(rows)
    edges = _build_tile_graph(tile, settings)
    is_edge = edges != flat_graph.NO_NODE
    offsets = np.r_[0, np.cumsum(is_edge.sum(axis=1))]
    neighbours = pa.ListArray.from_arrays(offsets, tile.ids[edges[is_edge]])
    return pa.table({"vec_id": tile.ids, "neighbours": neighbours})


def _search_graph(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    """Run a range search for each row on the ``neighbours`` graph, building one if it is absent."""
    tile = Tile(rows)
    edges = (
        tile.stored_edges()
        if "neighbours" in rows.column_names
        else _build_tile_graph(tile, settings)
    )
    # Widen the search radius, since the path to a match may pass just outside the threshold.
    search_cosine = 1 - _RANGE_MARGIN**2 * (1 - settings.min_cosine) - 1e-5
    candidates = flat_graph.range_search(
        tile.units, edges, None, settings.beam_width, search_cosine
    )
    return tile.links_among(np.triu(candidates | candidates.T, 1), settings.min_cosine)


def _count_links(
    nodes: DataFrame,
    assignments: DataFrame,
    any_split: bool,
    links: DataFrame,
    settings: GraphSettings,
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows counting each same-shard link among matched nodes once."""
    linked = nodes.join(links, "vec_id", "left_semi").join(assignments, "vec_id")
    count_links = partial(_count_part_pair_links, min_cosine=settings.min_cosine)
    self_pair_cols = dict.fromkeys(["low", "high"], F.col("part"))
    if not any_split:
        return materialize_table(
            map_groups(
                linked.withColumns(self_pair_cols),
                _PART_PAIR_KEY,
                count_links,
                LINKS_SCHEMA,
            )
        )

    cores = _core_links(
        materialize_table(linked.where("parts > 1 AND copies > 0")), settings.min_cosine
    )
    linked = linked.join(
        cores.select("vec_id", F.col("root").alias("kin")), "vec_id", "left"
    )
    unsplit = linked.where("parts = 1").withColumns(self_pair_cols)
    part_pairs = unsplit.union(
        _meetings(linked.where("parts > 1"), settings).select(unsplit.columns)
    )
    return cores.union(
        materialize_table(
            map_groups(part_pairs, _PART_PAIR_KEY, count_links, LINKS_SCHEMA)
        )
    )


def _core_links(split_members: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows for the links within each split shard's dense core.

    A node can only belong to the core of its last shard.
    """

    def find_core_centre(rows: pa.Table) -> pa.Table:
        units = Tile(rows).vectors.units()
        adjacency = units @ units.T >= min_cosine
        centre = adjacency[adjacency.sum(axis=1).argmax()] @ units
        centre = as_lists(centre[None] / np.linalg.norm(centre))
        return rows.select(_SHARD_KEY)[:1].append_column("centre", centre)

    def filter_core_members(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        half_angle_cos = math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN
        for batch in batches:
            for _, indices, vectors in group_by_dimension(batch["vector"]):
                cosines = (
                    vectors.units() * as_matrix(batch["centre"].take(indices))
                ).sum(axis=1)
                yield batch.select([*_SHARD_KEY, "vec_id", "copies"]).take(
                    indices[cosines >= half_angle_cos]
                )

    schema = "realm string, cluster bigint, centre array<double>"
    centres = materialize_table(
        map_groups(
            split_members.where("part = 0"), _SHARD_KEY, find_core_centre, schema
        )
    )
    candidates = split_members.where(
        F.col("cluster") == F.element_at("clusters", -1)
    ).join(centres, _SHARD_KEY)
    schema = "realm string, cluster bigint, vec_id bigint, copies bigint"
    core_members = materialize_table(
        map_batches(candidates, filter_core_members, schema)
    )
    totals = core_members.groupBy(_SHARD_KEY).agg(
        F.sum("copies").alias("n"), F.min("vec_id").alias("root")
    )
    joined = core_members.join(broadcast_if_small(totals), _SHARD_KEY)
    return materialize_table(
        joined.selectExpr("vec_id", "n - copies AS n_links", "root")
    )


def _count_part_pair_links(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Count links in a part pair, skipping node pairs that share a core or an earlier shard."""
    tile = Tile(rows)
    part = tile.rows["part"].to_numpy()
    clusters = as_matrix(tile.rows["clusters"])
    is_same_part = rows["low"][0] == rows["high"][0]
    pair_mask = ~np.tri(len(part), dtype=bool) if is_same_part else part[:, None] < part
    if "kin" in rows.column_names:
        core_ids = pc.coalesce(tile.rows["kin"], tile.rows["vec_id"]).to_numpy()
        pair_mask &= core_ids[:, None] != core_ids
    is_earlier = np.cumsum(clusters == rows["cluster"][0].as_py(), axis=1) == 0
    for earlier in np.where(is_earlier, clusters, -1).T[:-1]:
        for column in clusters.T:
            pair_mask &= earlier[:, None] != column
    return tile.links_among(pair_mask, min_cosine)


def _estimate_recall(
    nodes: DataFrame, synthetic: DataFrame, degrees: DataFrame, settings: GraphSettings
) -> float | None:
    """Estimate mean per-probe recall against brute force, in a single pass over the nodes.

    Low-degree nodes are also averaged separately, so a large dense cluster cannot mask their
    missed links.
    """
    probe_nodes = hash_sample(
        nodes, settings.audit_sample_rows, settings.seed + 1
    ).unionByName(synthetic)
    sample = probe_nodes.join(degrees, "vec_id", "left").fillna(0, "n_links").toArrow()
    sample_bc = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from links_by_brute_force(sample_bc.value, batch, settings.min_cosine)

    schema = (
        "vec_id bigint, copies bigint, n_links bigint, links bigint, partners bigint"
    )
    probes = map_batches(nodes, count_links, schema).groupBy(
        "vec_id", "copies", "n_links"
    )
    probes = probes.agg(
        F.sum("partners").alias("partners"), F.sum("links").alias("links")
    )
    is_real = F.col("copies") > 0
    recall = F.col("n_links") / F.col("links")
    cohorts = is_real, is_real & (F.col("partners") <= _LOW_DEGREE_THRESHOLD), ~is_real
    [lowest_recall] = probes.agg(
        F.least(*(F.avg(F.when(cohort, recall)) for cohort in cohorts))
    ).first()
    sample_bc.destroy()
    return lowest_recall
