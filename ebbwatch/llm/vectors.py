"""Utilities for embeddings as Spark columns and matrices, including cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.runtime import broadcast_if_small, materialize_table


def valid_vector_or_null(embedding_col: str, dtype: str = "array<double>") -> Column:
    """Cast a vector to ``dtype``, or return null if it is zero or has a null or non-finite element."""
    vector = F.col(embedding_col).cast(dtype)
    # Spark orders NaN above all other doubles, so the range check rejects it along with infinities.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.sort_array(vector).getItem(0).isNotNull()
    return F.when(
        (max_abs > 0) & (max_abs < float("inf")), F.when(has_no_nulls, vector)
    )


def select_valid_vectors(embeddings: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``vec_id``, ``required_cols`` and a valid ``vector``, dropping rows with any null.

    Deduplicates by id, keeping the minimum row. Only ids are shuffled to detect duplicates, and
    full rows only for duplicated ids. Single-precision vectors are not upcast until a task
    computes with them.
    """
    [(_, source_dtype)] = embeddings.select("embedding").dtypes
    dtype = source_dtype if source_dtype == "array<float>" else "array<double>"
    vec_id = F.col("vec_id").cast("bigint").alias("vec_id")
    vector = valid_vector_or_null("embedding", dtype).alias("vector")
    valid_rows = embeddings.select(vec_id, *required_cols, vector).dropna()

    id_counts = embeddings.select(vec_id).dropna().groupBy("vec_id").count()
    duplicate_ids = materialize_table(id_counts.where("count > 1").select("vec_id"))
    if not (num_duplicate_ids := duplicate_ids.count()):
        return valid_rows
    duplicate_ids = broadcast_if_small(duplicate_ids, num_duplicate_ids)
    duplicate_groups = valid_rows.join(duplicate_ids, "vec_id", "left_semi").groupBy(
        "vec_id"
    )
    deduped = duplicate_groups.agg(
        F.min(F.struct(*required_cols, "vector")).alias("least")
    )
    return valid_rows.join(duplicate_ids, "vec_id", "left_anti").union(
        deduped.select("vec_id", "least.*")
    )


def hash_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, selected by hashing ``vec_id``."""
    return df.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(size)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of :func:`as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


class Vectors:
    """Double-precision row vectors with precomputed L2 norms.

    Rows are scaled by powers of two, which avoids overflow without affecting cosine similarity.
    """

    def __init__(self, raw: np.ndarray):
        self.given = raw
        matrix = raw.astype(np.float64, copy=False)
        self.values = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.lengths = np.sqrt(np.einsum("nd,nd->n", self.values, self.values))

    def __len__(self) -> int:
        return len(self.values)

    def units(self, dtype: type = np.float64) -> np.ndarray:
        """Return the rows normalized to unit length."""
        return (self.values / self.lengths[:, None]).astype(dtype, copy=False)

    def cosines(self, rows, other: "Vectors", other_rows) -> np.ndarray:
        """Return the cosine similarity matrix between ``rows`` and ``other_rows``.

        Unlike in a matrix product, rounding is position-independent, so equal vectors tie exactly.
        """
        dot_products = np.einsum(
            "nd,md->nm", self.values[rows], other.values[other_rows]
        )
        return dot_products / (self.lengths[rows, None] * other.lengths[other_rows])

    def paired_cosines(self, rows, other: "Vectors", other_rows) -> np.ndarray:
        """Return the cosine similarity of each aligned pair from ``rows`` and ``other_rows``."""
        dot_products = np.einsum(
            "nd,nd->n", self.values[rows], other.values[other_rows]
        )
        return dot_products / (self.lengths[rows] * other.lengths[other_rows])


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, Vectors]]:
    """Yield the dimension, row indices and vectors for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        yield dim, indices, Vectors(as_matrix(vectors.take(indices)))


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors.

    This distance satisfies the triangle inequality.
    """
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
