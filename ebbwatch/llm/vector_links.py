"""Find, verify and aggregate similarity links among a bounded set of embeddings in one task.

Each row has a ``vec_id``, a ``vector`` and the number of ``copies`` it represents. Synthetic rows
have zero copies, so they neither add to other rows' link counts nor connect components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm import flat_graph
from ebbwatch.llm.vectors import Vectors, as_matrix

LINKS_SCHEMA = "vec_id bigint, n_links bigint, root bigint"
ROUNDING_MARGIN = 1e-9


class Tile:
    """The rows processed by one task, sorted by ``vec_id``."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("vec_id")
        self.ids, self.copies = (
            self.rows[name].to_numpy() for name in ("vec_id", "copies")
        )
        self.vectors = Vectors(as_matrix(self.rows["vector"]))
        self.units = self.vectors.units(np.float32)

    def stored_edges(self) -> np.ndarray:
        """Return the adjacency lists in ``neighbours``, restricted to nodes in this tile."""
        adjacency = self.rows["neighbours"].combine_chunks()
        src = adjacency.value_parent_indices().to_numpy()
        neighbours = adjacency.flatten().to_numpy()
        dst = np.searchsorted(self.ids, neighbours).clip(max=len(self.ids) - 1)
        in_tile = self.ids[dst] == neighbours
        return flat_graph.build_padded_rows(
            src[in_tile], dst[in_tile], len(self.ids), len(self.ids)
        )

    def links_among(self, pair_mask: np.ndarray, min_cosine: float) -> pa.Table:
        """Verify candidate pairs and return a ``LINKS_SCHEMA`` row for each linked node.

        ``pair_mask`` must mark each pair in one direction only.
        """
        src, dst = verify_pairs(self.vectors, self.vectors, pair_mask, min_cosine)
        n_links = np.zeros(len(self.ids))
        is_linked = np.zeros(len(self.ids), bool)
        for node, neighbour in ((src, dst), (dst, src)):
            n_links += np.bincount(node, self.copies[neighbour], len(self.ids))
            is_linked[node] = True
        is_real = (self.copies > 0)[src] & (self.copies > 0)[dst]
        root = self.ids[_component_roots(len(self.ids), src[is_real], dst[is_real])]
        columns = {
            "vec_id": self.ids,
            "n_links": n_links.astype(np.int64),
            "root": root,
        }
        return pa.table(columns).filter(is_linked)


def verify_pairs(
    left: Vectors, right: Vectors, pair_mask: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the candidate pairs that meet ``min_cosine``."""
    rows, columns = (
        np.flatnonzero(pair_mask.any(axis=axis)).astype(np.int32) for axis in (1, 0)
    )
    cosines = left.units()[rows] @ right.units()[columns].T
    candidates = pair_mask[rows][:, columns] & (cosines >= min_cosine - ROUNDING_MARGIN)
    is_linked = (cosines >= min_cosine + ROUNDING_MARGIN)[candidates]
    src, dst = np.nonzero(candidates)
    src, dst = rows[src], columns[dst]

    # Matrix product rounding depends on position, so recompute borderline pairs individually.
    borderline = np.flatnonzero(~is_linked)
    for batch_slice in flat_graph.iter_batch_slices(
        len(borderline), left.values.shape[1]
    ):
        indices = borderline[batch_slice]
        is_linked[indices] = (
            left.paired_cosines(src[indices], right, dst[indices]) >= min_cosine
        )
    return src[is_linked], dst[is_linked]


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    root = np.arange(num_nodes, dtype=src.dtype)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def perturb_to_threshold(units: np.ndarray, min_cosine: float, seed: int) -> np.ndarray:
    """Rotate each unit vector in a random direction to a similarity just above ``min_cosine``."""
    noise = np.random.default_rng(seed).normal(size=units.shape)
    orthogonal = noise - units * (noise * units).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(
        ROUNDING_MARGIN
    )
    angle = 0.999 * np.arccos(min_cosine)
    return np.cos(angle) * units + np.sin(angle) * orthogonal


def links_by_brute_force(
    sample: pa.Table, batch: pa.RecordBatch, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield exact match counts for the probes that have matches in the batch.

    ``partners`` counts the matching nodes, and ``links`` weights them by ``copies``.
    """
    blocking_keys = sample["realm"].unique()
    sample_blocks, batch_blocks = (
        pc.index_in(rows["realm"], blocking_keys).fill_null(-1).to_numpy()
        for rows in (sample, batch)
    )
    for block in np.unique(batch_blocks[batch_blocks >= 0]):
        probes, members = sample.filter(sample_blocks == block), batch.filter(
            batch_blocks == block
        )
        ids = probes["vec_id"].to_numpy()
        queries = Vectors(as_matrix(probes["vector"]))
        links, partners = np.zeros((2, len(ids)), np.int64)
        for batch_slice in flat_graph.iter_batch_slices(len(members), len(ids)):
            candidates = members[batch_slice]
            pair_mask = ids[:, None] != candidates["vec_id"].to_numpy()
            src, dst = verify_pairs(
                queries, Vectors(as_matrix(candidates["vector"])), pair_mask, min_cosine
            )
            np.add.at(links, src, candidates["copies"].to_numpy()[dst])
            np.add.at(partners, src, 1)
        columns = {
            name: probes[name].combine_chunks()
            for name in ("vec_id", "copies", "n_links")
        }
        yield pa.record_batch(columns | {"links": links, "partners": partners}).filter(
            partners > 0
        )
