"""Encode columns as a numeric feature matrix.

Operators that fit parameters to the data accept an optional ``fit_df``: a smaller DataFrame
with the same distinct values, which avoids an extra scan of ``df``.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.runtime import collect_bounded

logger = logging.getLogger(__name__)

# PCA sign convention: each axis's first loading above this magnitude is made positive.
SIGN_THRESHOLD = 0.001
MAX_CATEGORIES = 1000

_CATEGORY_METADATA_KEY = "indicates"


def observed_indicators(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[str, str]]:
    """Return ``name: (column, category)`` for each value in the string ``columns``, sorted.

    Names are ``<column>_<category>`` sanitized as identifiers, with ``_`` appended until unique.
    """
    categories_df = (
        df.unpivot([], list(columns), "column", "category").dropna().distinct()
    )
    categories = collect_bounded(categories_df, MAX_CATEGORIES, "categories")
    indicators = {}
    used_names = {name.lower() for name in df.columns}
    for column, category in sorted(
        categories, key=lambda row: (columns.index(row[0]), row[1])
    ):
        name = re.sub(r"[\W_]+", "_", f"{column}_{category}".lower())
        while name in used_names:
            name += "_"
        used_names.add(name)
        indicators[name] = column, category
    return indicators


def one_hot(
    df: DataFrame, indicators: Mapping[str, tuple[str, str]] | Sequence[str]
) -> DataFrame:
    """Add a 0/1 column per entry of ``name: (column, category)``. A null matches no category.

    If only column names are given, the mapping is inferred with :func:`observed_indicators`.
    """
    if not isinstance(indicators, Mapping):
        indicators = observed_indicators(df, indicators)
    return df.withColumns(
        {
            name: F.col(column).eqNullSafe(category).cast("int")
            for name, (column, category) in indicators.items()
        }
    )


def encode_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the string ``columns`` and append their :func:`observed_indicators` as one-hot columns.

    Each indicator stores ``column=category`` in its metadata, which is preserved in Parquet.
    """
    indicators = observed_indicators(df, columns)
    annotated_cols = (
        F.col(name).alias(
            name, metadata={_CATEGORY_METADATA_KEY: "=".join(column_category)}
        )
        for name, column_category in indicators.items()
    )
    return one_hot(df, indicators).select(*df.drop(*columns).columns, *annotated_cols)


def describe_encoding(encoded_df: DataFrame) -> DataFrame:
    """Collapse all indicator columns from :func:`encode_categories` into two string columns.

    ``indicators`` has one digit per indicator, and ``categories`` lists those set to 1.
    """
    labels = {
        field.name: field.metadata.get(_CATEGORY_METADATA_KEY)
        for field in encoded_df.schema
    }
    names = [name for name, label in labels.items() if label]
    active_labels = (F.when(F.col(name) == 1, labels[name]) for name in names)
    summary_cols = {
        "indicators": F.concat_ws("", *names),
        "categories": F.concat_ws(",", *active_labels),
    }
    return encoded_df.withColumns(summary_cols).drop(*names)


def align_features(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    missing: str = "zero",
) -> DataFrame:
    """Select ``keep`` and ``features`` in order. ``missing`` is either ``zero`` or ``drop``."""
    if missing not in ("zero", "drop"):
        raise ValueError(f"missing must be 'zero' or 'drop', not {missing!r}")
    missing_cols = [name for name in features if name not in df.columns]
    if missing_cols:
        logger.warning("features absent from the input: %s", ", ".join(missing_cols))
    aligned_df = df.withColumns(dict.fromkeys(missing_cols, F.lit(0))).select(
        *keep, *features
    )
    return aligned_df.drop(*missing_cols) if missing == "drop" else aligned_df


def min_max_scale(
    df: DataFrame, columns: Sequence[str], fit_df: DataFrame | None = None
) -> DataFrame:
    """Scale each column to [0, 1]. Constant columns become 0, whereas MLlib returns 0.5."""
    bounds = F.array(
        *(F.array(F.min(name), F.max(name)).cast("array<double>") for name in columns)
    )
    ranges = (df if fit_df is None else fit_df).agg(bounds).first()[0]
    scaled_cols = {}
    for name, (low, high) in zip(columns, ranges, strict=True):
        offset = F.col(name).cast("double") - low
        scaled_cols[name] = (
            offset if high == low or high - low == 1 else offset / (high - low)
        )
    return df.withColumns(scaled_cols)


def label_encode(
    df: DataFrame, column: str, output_col: str, fit_df: DataFrame | None = None
) -> DataFrame:
    """Encode a low-cardinality ``column`` as 0-based indices in sorted order, preserving nulls."""
    classes = (
        (df if fit_df is None else fit_df)
        .agg(F.sort_array(F.collect_set(column)))
        .scalar()
    )
    return df.withColumn(
        output_col, (F.array_position(classes, F.col(column)) - 1).cast("int")
    )


def _moments(
    df: DataFrame, columns: Sequence[str], weight_col: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and covariance matrix in two passes to avoid catastrophic cancellation."""

    def compute_means(terms: list[str]) -> np.ndarray:
        weight = f"`{weight_col}`" if weight_col else "1"
        means_sql = ", ".join(
            f"coalesce(sum({weight} * {term}) / sum({weight}), 0D)" for term in terms
        )
        return np.array(df.selectExpr(f"array({means_sql})").first()[0])

    means = compute_means([f"double(`{name}`)" for name in columns])
    deviations = [
        f"(`{name}` - {mean}D)" for name, mean in zip(columns, means, strict=True)
    ]
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = compute_means(
        [" * ".join(pair) for pair in combinations_with_replacement(deviations, 2)]
    )
    return means, covariance + np.triu(covariance, 1).T


def pca_project(
    df: DataFrame,
    columns: Sequence[str],
    n_components: int = 2,
    fit_df: DataFrame | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Project centred rows onto the top principal components, adding ``pc1``, ``pc2``, etc.

    ``weight_col`` holds frequency weights for the fit. Zero-variance components are set to 0.
    """
    means, covariance = _moments(df if fit_df is None else fit_df, columns, weight_col)
    variances, axes = np.linalg.eigh(covariance)
    projections = {}
    for component in range(1, n_components + 1):
        axis = axes[:, -component]
        axis = axis * np.sign(axis[np.abs(axis) > SIGN_THRESHOLD][0])
        terms = (
            F.col(name) * loading
            for name, loading in zip(columns, axis.tolist(), strict=True)
        )
        has_variance = variances[-component] > 1e-14 * variances[-1]
        projection = (
            sum(terms, F.lit(-float(means @ axis))) if has_variance else F.lit(0.0)
        )
        projections[f"pc{component}"] = projection
    return df.withColumns(projections)
