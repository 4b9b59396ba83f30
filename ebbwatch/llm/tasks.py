"""Running vectorised Python inside Spark tasks, on slices small enough to bound its memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.runtime import materialize_table, new_scratch_folder

SLICE_BYTES = 4 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default Parquet looks at its buffers every 100 rows, too rarely for rows of megabytes.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    _ship_library_once(spark.sparkContext)


@cache
def _ship_library_once(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # Imported from an archive, which spark-submit has distributed already.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    location = f"{new_scratch_folder(SparkSession.active(), package.name)}.zip"
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    stream = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    stream.write(content.getvalue())
    stream.close()
    context.addPyFile(location)


def shuffle_partitions(df: DataFrame) -> int:
    """How many tasks the session gives to a shuffle."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Write a table in the shared folder, and have Spark drop the shuffles behind it at once.

    Otherwise their files stay until a garbage collection, beside those of all later steps.
    """
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)


def _runs(sizes: np.ndarray, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut items into runs of at most ``max_bytes`` plus one item."""
    run = (np.cumsum(sizes) - sizes) // max_bytes
    return pairwise([*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(sizes)])


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column of texts or lists into slices of bounded length. No value is ever split."""
    is_list = isinstance(values, pa.ListArray | pa.LargeListArray)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return (slice(*run) for run in _runs(lengths.fill_null(0).to_numpy(), max_bytes))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a bounded amount of ``column``."""
    for batch in batches:
        for rows in iter_slices(batch[column]):
            yield batch[rows]
        pa.default_memory_pool().release_unused()


def make_arrow_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Turn a function of Arrow texts or lists into one of a Spark column."""
    ship_library(spark)

    def by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for rows in iter_slices(values, max_bytes):
                yield compute(values[rows])
                pa.default_memory_pool().release_unused()

    by_slice.__name__ = compute.__name__
    return F.arrow_udf(by_slice, result_type)


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``compute``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(compute, schema)


def map_groups(
    df: DataFrame, keys: list[str], compute: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``compute`` once per group. The caller must have bounded the groups' sizes."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: compute(group), schema)


def map_tiles(
    df: DataFrame,
    compute: Callable[[pa.Table, list[slice]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, for very many small groups that the long column ``tile`` names.

    ``compute`` gets several whole tiles at once, with the rows that each of them spans.
    """

    def by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            edges = _tile_boundaries(table)
            tile_bytes = np.add.reduceat(_row_bytes(table), edges[:-1])
            for first, end in _runs(tile_bytes, SLICE_BYTES):
                spans = pairwise((edges[first : end + 1] - edges[first]).tolist())
                yield compute(
                    table[edges[first] : edges[end]], [slice(*span) for span in spans]
                )

    return map_batches(
        df.repartition("tile").sortWithinPartitions("tile"), by_tile, schema
    )


def _tile_boundaries(table: pa.Table) -> np.ndarray:
    tile = table["tile"].to_numpy()
    return np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])


def _row_bytes(table: pa.Table) -> np.ndarray:
    sizes = np.full(len(table), 8 * table.num_columns)
    for column in table.columns:
        if not pa.types.is_primitive(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile straddles two of them."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*unfinished, batch])
        last_tile = int(_tile_boundaries(table)[-2])
        unfinished = table[last_tile:].to_batches()
        if last_tile:
            yield table[:last_tile]
    if unfinished:
        yield pa.Table.from_batches(unfinished)
