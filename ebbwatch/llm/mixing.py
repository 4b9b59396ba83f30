"""Mix sources to target weights using Sainte-Laguë apportionment.

A mix consists of fixed-size token blocks. Each block in turn is assigned to the source with the
highest quotient ``target / (2 * blocks so far + 1)``, and consecutive assignments form the shards.
Every shard, and the mix as a whole, therefore has integer quotas that are close to the weights.

Tokens are sampled once the quotas are fixed. Each source's documents form a ring in seeded order.
Blocks are read from the ring starting at a seeded offset, wrapping around until the quota is met.
"""

import heapq
import math
import random
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.tasks import shuffle_partitions
from ebbwatch.runtime import (
    broadcast_if_small,
    collect_bounded,
    materialize_table,
    create_small_dataframe,
)

Source = str | None

MAX_SOURCES = 500_000
ROWS_PER_CELL, MAX_CELLS = 20_000, 400_000
# Only duplicate sampling keys can push a cell to this multiple of its planned row count.
SKEW_FACTOR = 4
_SOURCE_PLAN_SCHEMA = (
    "name string, source_size bigint, target double, ring_start bigint, "
    "shard_edges array<bigint>, cells bigint, first_cell bigint"
)
_CELL_OFFSET_SCHEMA = (
    "cell bigint, cell_start bigint, cell_tokens bigint, crowded boolean"
)


class SourceStats(NamedTuple):
    """Row and token counts for a source."""

    rows: int
    tokens: int


@dataclass(frozen=True)
class MixPlan:
    """Target token count and per-shard block quotas for each source."""

    supplies: Mapping[Source, SourceStats]
    targets: Mapping[Source, float]
    quotas: Mapping[Source, Sequence[int]]
    block_tokens: int
    max_repeats: int


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    count = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(count, F.lit(0)).cast("bigint")


def _tokens(size: str) -> Column:
    return F.greatest(F.col(size).cast("bigint"), F.lit(0))


def measure_sources(docs: DataFrame, size: str = "size") -> dict[Source, SourceStats]:
    """Return row and token counts per ``source``, ordered by code point with null last."""
    totals = docs.groupBy("source").agg(F.count("*"), F.sum(_tokens(size)))
    rows = collect_bounded(totals, MAX_SOURCES, "sources")
    rows.sort(key=lambda row: (row[0] is None, row[0] or ""))
    return {source: SourceStats(count, tokens) for source, count, tokens in rows}


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    exact_weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(exact_weights)
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights)
    nonzero_indices = [index for index, weight in enumerate(exact_weights) if weight]
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / exact_weights[index]
    ):
        shares[index] = min(
            remaining * exact_weights[index] / remaining_weight, Fraction(caps[index])
        )
        remaining = remaining - shares[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return shares


def apportion(weights: Sequence[Fraction], num_units: int) -> list[int]:
    """Allocate ``num_units`` by highest Sainte-Laguë quotient, breaking ties by lowest index.

    Quotients above a safe divisor are allocated in bulk, so cost does not grow with ``num_units``.
    """
    total_weight = sum(weights)
    if not total_weight:
        return [0] * len(weights)
    bulk_units = max(num_units - Fraction(len(weights), 2), 0)
    allocated = [
        math.floor(weight * bulk_units / total_weight + Fraction(1, 2))
        for weight in weights
    ]

    def make_heap_entry(index: int) -> tuple[Fraction, int]:
        return -Fraction(weights[index]) / (2 * allocated[index] + 1), index

    heap = sorted(map(make_heap_entry, range(len(weights))))
    for _ in range(num_units - sum(allocated)):
        _, index = heap[0]
        allocated[index] += 1
        heapq.heapreplace(heap, make_heap_entry(index))
    return allocated


def plan_mix(
    source_stats: Mapping[Source, SourceStats],
    weights: Mapping[Source, float],
    total_tokens: int | None = None,
    max_repeats: int = 3,
    block_tokens: int = 64,
    shards: int = 16,
) -> MixPlan:
    """Plan a mix of ``total_tokens``, which defaults to the token count across all sources.

    Each source is capped at ``max_repeats`` times its tokens. Sources with no weight are excluded.
    """
    if (
        min(max_repeats, block_tokens, shards) < 1
        or min(weights.values(), default=0) < 0
    ):
        raise ValueError(
            "repeats, block size and shards must be positive, and no weight negative"
        )
    token_counts = [stats.tokens for stats in source_stats.values()]
    targets = allocate_capped_shares(
        sum(token_counts) if total_tokens is None else total_tokens,
        [weights.get(source, 0) for source in source_stats],
        [max_repeats * tokens for tokens in token_counts],
    )
    num_blocks = math.ceil(sum(targets) / block_tokens)
    cumulative = [
        apportion(targets, num_blocks * shard // shards) for shard in range(shards + 1)
    ]
    quotas = {
        source: [
            cumulative[shard + 1][index] - cumulative[shard][index]
            for shard in range(shards)
        ]
        for index, source in enumerate(source_stats)
    }
    targets_by_source = dict(zip(source_stats, map(float, targets), strict=True))
    return MixPlan(source_stats, targets_by_source, quotas, block_tokens, max_repeats)


def mix(
    docs: DataFrame,
    plan: MixPlan,
    size: str = "size",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Annotate each row with the token ranges sampled for the mix. Scans ``docs`` twice.

    Adds or replaces these columns:

    - ``source_size`` and ``target``: the available and target token counts of the row's source;
    - ``pieces``: the ``shard``, ``first_token`` and ``n_tokens`` of each sampled range;
    - ``taken``: the total tokens across all pieces;
    - ``copies``: ``taken`` in whole documents. At most two documents per source need rounding.

    Sampling depends only on the seed, the sizes and the ``identity`` columns, which may be null.
    Rows that match on these are adjacent on the ring and are not deduplicated; heavily skewed keys
    are spread across tasks at the cost of a third scan. Null is treated as a regular source. Rows
    with a null, zero or negative size, or whose source is not in the plan, contribute no tokens.
    Row size is unlimited, and empty input produces empty output.
    """
    source_plans, num_cells = _build_source_plans(docs, plan, seed)
    rows = _assign_cells(_with_sampling_key(docs, size, identity, seed), source_plans)
    offsets, has_skew = _compute_cell_offsets(rows, num_cells)
    positioned = _with_ring_positions(rows.join(offsets, "cell", "left"), has_skew)
    positioned = positioned.withColumn("pieces", _pieces(plan.max_repeats))

    new_cols = {name: F.col(name) for name in ("source_size", "target", "pieces")}
    new_cols |= {"taken": _taken(), "copies": _row_copy_count()}
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    ]
    return positioned.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Expand the output of :func:`mix` to whole documents, repeating each row ``copies`` times."""
    return mixed.select(F.inline(F.array_repeat(F.struct("*"), F.col("copies"))))


def mix_documents(
    docs: DataFrame,
    make_plan: Callable[[DataFrame], MixPlan],
    size: str = "size",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` as often as :func:`mix` would, while shuffling few rows.

    ``make_plan`` receives the ``source`` and ``size`` columns of all rows. A source's copy count
    only changes where its sampled range of the ring starts or ends. Only the two cells containing
    those boundaries are sorted; all other rows are dropped or repeated map-side.
    Edge cases are handled as in :func:`mix`, and no column is added or replaced.
    """
    keyed_rows = _with_sampling_key(docs, size, identity, seed)
    keys = materialize_table(keyed_rows.drop("row"))
    plan = make_plan(keys.select("source", F.col("tokens").alias(size)))
    source_plans, num_cells = _build_source_plans(docs, plan, seed)
    offsets, has_skew = _compute_cell_offsets(
        _assign_cells(keys, source_plans), num_cells
    )

    rows = _assign_cells(keyed_rows, source_plans).join(offsets, "cell", "left")
    cell_copies = _cell_copy_count()
    uniform_rows = rows.withColumn("copies", F.when(F.col("tokens") > 0, cell_copies))
    boundary_rows = _with_ring_positions(rows.where(cell_copies.isNull()), has_skew)
    boundary_rows = boundary_rows.withColumn(
        "pieces", _pieces(plan.max_repeats)
    ).withColumn("copies", _row_copy_count())
    repeated = F.inline(F.array_repeat("row", F.col("copies")))
    return uniform_rows.select(repeated).union(boundary_rows.select(repeated))


def _with_sampling_key(
    docs: DataFrame, size: str, identity: Sequence[str], seed: int
) -> DataFrame:
    """Return each ``row`` with its ``source``, ``tokens`` and ``draw`` (the ring's sort key)."""
    return docs.select(
        F.struct("*").alias("row"),
        F.col("source").alias("source"),
        _tokens(size).alias("tokens"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity, size), 1).alias("draw"),
    )


def _build_source_plans(
    docs: DataFrame, plan: MixPlan, seed: int
) -> tuple[DataFrame, int]:
    """Return one plan row per source and the total number of cells (similar-sized ring buckets)."""
    total_rows = sum(stats.rows for stats in plan.supplies.values())
    target_cells = max(total_rows // ROWS_PER_CELL, 16 * shuffle_partitions(docs))
    rows_per_cell = max(1, total_rows / min(target_cells, MAX_CELLS))
    rows, first_cell = [], 0
    for source, stats in plan.supplies.items():
        num_blocks = max(1, stats.tokens // plan.block_tokens)
        ring_start = plan.block_tokens * random.Random(f"{seed}/{source}").randrange(
            num_blocks
        )
        shard_offsets = [
            min(preceding_blocks * plan.block_tokens, plan.max_repeats * stats.tokens)
            for preceding_blocks in accumulate(plan.quotas[source], initial=0)
        ]
        num_cells = max(1, math.ceil(stats.rows / rows_per_cell))
        target = plan.targets[source]
        rows.append(
            (
                source,
                stats.tokens,
                target,
                ring_start,
                shard_offsets,
                num_cells,
                first_cell,
            )
        )
        first_cell += num_cells
    source_plans = create_small_dataframe(docs.sparkSession, rows, _SOURCE_PLAN_SCHEMA)
    return (
        broadcast_if_small(source_plans, sum(map(len, plan.quotas.values()))),
        first_cell,
    )


def _default_cell_count(rows: DataFrame) -> int:
    return 16 * shuffle_partitions(rows)


def _assign_cells(keyed_rows: DataFrame, source_plans: DataFrame) -> DataFrame:
    """Join each row to its source's plan and assign its ``cell``."""
    rows = keyed_rows.join(
        source_plans, F.col("source").eqNullSafe(F.col("name")), "left"
    )
    # Cells are ranges of the sampling key, so the cell count does not affect row order.
    cell = F.col("first_cell") + F.shiftright(
        F.shiftright("draw", 32) * F.col("cells"), 31
    )
    return rows.withColumn(
        "cell", F.coalesce(cell, -1 - F.col("draw") % _default_cell_count(rows))
    )


def _compute_cell_offsets(rows: DataFrame, num_cells: int) -> tuple[DataFrame, bool]:
    """Return each cell's token offset on its ring, and whether any cell is skewed."""
    totals = rows.groupBy("cell", "first_cell").agg(
        F.sum("tokens"), F.count("*").alias("n_rows")
    )
    cell_stats = sorted(
        collect_bounded(totals, num_cells + _default_cell_count(rows), "ring cells")
    )
    skew_threshold = SKEW_FACTOR * max(
        ROWS_PER_CELL, sum(stats.n_rows for stats in cell_stats) // MAX_CELLS
    )
    offset_rows, running_totals = [], Counter()
    for cell_id, ring_id, tokens, n_rows in cell_stats:
        offset_rows.append(
            (
                cell_id,
                None if ring_id is None else running_totals[ring_id],
                tokens,
                n_rows > skew_threshold,
            )
        )
        running_totals[ring_id] += tokens
    offsets = create_small_dataframe(
        rows.sparkSession, offset_rows, _CELL_OFFSET_SCHEMA
    )
    return broadcast_if_small(offsets, len(offset_rows)), any(
        stats.n_rows > skew_threshold for stats in cell_stats
    )


def _with_ring_positions(rows: DataFrame, has_skew: bool) -> DataFrame:
    """Add ``position``: the total tokens of the source's preceding rows in seeded order."""
    position = F.col("cell_start") + _sum_preceding_tokens(["cell"], ["draw"])
    if not has_skew:
        return rows.withColumn("position", position)
    unskewed_rows = rows.where("NOT crowded").withColumn("position", position)
    return unskewed_rows.unionByName(_with_skewed_cell_positions(rows.where("crowded")))


def _with_skewed_cell_positions(rows: DataFrame) -> DataFrame:
    """Add ``position`` for skewed cells, pre-aggregating so a cell's task only sees group totals.

    Groups are by sampling key and input partition. Rows are materialized so that a retry sees the
    same groups.
    """
    group_keys = ["cell", "draw", "part"]
    rows = materialize_table(rows.withColumn("part", F.spark_partition_id()))
    totals = rows.groupBy(*group_keys).agg(F.sum("tokens").alias("tokens"))
    offsets = totals.select(
        *group_keys,
        _sum_preceding_tokens(["cell"], ["draw", "part"]).alias("run_start"),
    )
    position = (
        F.col("cell_start")
        + F.col("run_start")
        + _sum_preceding_tokens(group_keys, ["tokens"])
    )
    return (
        rows.join(offsets, group_keys)
        .withColumn("position", position)
        .drop("part", "run_start")
    )


def _sum_preceding_tokens(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("tokens").over(window) - F.col("tokens")


def _pieces(max_repeats: int) -> Column:
    """Return a row's overlap with each shard's token range, for each epoch (pass over the ring)."""
    shard_offsets = F.coalesce("shard_edges", F.array(F.lit(0).cast("bigint")))

    def get_epoch_pieces(epoch: Column) -> Column:
        row_start = (
            F.col("position") - F.col("ring_start") + epoch * F.col("source_size")
        )

        def get_shard_overlap(shard_end: Column, shard: Column) -> Column:
            overlap_start = F.greatest(row_start, shard_offsets[shard])
            n_tokens = F.least(row_start + F.col("tokens"), shard_end) - overlap_start
            fields = {
                "shard": shard,
                "first_token": overlap_start - row_start,
                "n_tokens": n_tokens,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        overlaps = F.transform(
            F.slice(shard_offsets, 2, F.size(shard_offsets)), get_shard_overlap
        )
        return F.filter(overlaps, lambda piece: piece["n_tokens"] > 0)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats)), get_epoch_pieces)
    )


def _taken() -> Column:
    return F.aggregate(
        "pieces.n_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n
    )


def _row_copy_count() -> Column:
    return F.coalesce(F.round(F.try_divide(_taken(), "tokens")).cast("int"), F.lit(0))


def _cell_copy_count() -> Column:
    """Return how many times each token in the row's cell is sampled, or null if that varies."""
    ring_size = F.col("source_size")
    sampled_tokens = F.array_max("shard_edges")
    full_epochs = F.call_function("div", sampled_tokens, ring_size)
    remainder = sampled_tokens % ring_size
    start = F.pmod(F.col("cell_start") - F.col("ring_start"), ring_size)
    end = start + F.col("cell_tokens")
    return (
        F.when(F.coalesce(ring_size, F.lit(0)) == 0, 0)
        .when(end <= remainder, full_epochs + 1)
        .when((remainder == 0) | (start >= remainder) & (end <= ring_size), full_epochs)
        .cast("int")
    )
