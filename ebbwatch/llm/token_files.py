"""Read and write a corpus as one Simple-8b-encoded stream of token ids in ``doc_id`` order.

``<path>/segments`` stores the stream in segments of a few megabytes, split on document boundaries.
Each segment contains document ids and lengths, Simple-8b words and escapes as little-endian bytes,
and block offsets (see :mod:`.simple8b`). ``<path>/parts`` stores each file's start offset in the
stream. Parquet is only a container that lets Spark commit the files atomically on any file system.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ebbwatch.llm import simple8b
from ebbwatch.llm.pieces import (
    TOKEN_IDS_TYPE,
    PieceCache,
    pack_token_ids,
    gather_token_ids,
    lengths_to_offsets,
    split_words,
)
from ebbwatch.llm.tables import read_vocabulary
from ebbwatch.llm.tasks import (
    LARGE_ROW_OPTIONS,
    map_batches,
    shuffle_partitions,
    iter_slices,
)
from ebbwatch.runtime import broadcast_if_small, collect_bounded, create_small_dataframe

SEGMENTS_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, word_offsets array<int>, escape_offsets array<int>, "
    "words binary, escapes binary"
)
PARTS_SCHEMA = "part int, part_start bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_WHITESPACE_PROBE = " Two  words,\tthen\na line's 12 ends. "


class _Encoder:
    """A tokenizer wrapper that loads lazily, once per worker."""

    def __init__(self, tokenizer_json: bytes, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> PieceCache:
        return PieceCache(self._encode_each)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = [
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array((encoding.ids for encoding in encodings), TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._by_word:
            words, offsets = split_words(texts)
            return gather_token_ids(
                self._words.ids_of(words.dictionary), words.indices, offsets
            )
        token_ids = self._encode_each(texts.fill_null(""))
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()


def _drops_white_space(tokenizer_json: bytes) -> bool:
    texts = pa.array([_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()])
    token_ids, offsets = _Encoder(tokenizer_json, by_word=False).encode(texts)
    return np.array_equal(token_ids[: offsets[1]], token_ids[offsets[1] :])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, eos_id: int, by_word: bool = False
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id`` and write the stream to a new ``path``.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library. With ``by_word``, a worker
    encodes each distinct word only once. This is several times faster and produces the same ids if
    the tokenizer splits on whitespace and discards it; other tokenizers raise ``ValueError``.

    Null or empty text is stored as just ``eos_id``. Rows are not deduplicated. Null ids sort last,
    and ties on ``doc_id`` are broken by a hash of the text. Other columns are ignored. Empty input
    produces files with no documents.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(tokenizer_file)
    if by_word and not _drops_white_space(tokenizer_json):
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot work word by word"
        )
    encoder = spark.sparkContext.broadcast(_Encoder(tokenizer_json, by_word))
    arrow_schema = to_arrow_schema(StructType.fromDDL(SEGMENTS_SCHEMA))

    def pack_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_in_part = 0
        for segment in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            token_ids, offsets = encoder.value.encode(segment["text"])
            token_ids = np.insert(token_ids.view(np.uint32), offsets[1:], eos_id)
            packed = simple8b.pack(token_ids)
            row = {
                "part": TaskContext.get().partitionId(),
                "start_in_part": start_in_part,
                "n_tokens": len(token_ids),
                "doc_ids": segment["doc_id"].to_pylist(),
                "doc_lengths": (np.diff(offsets) + 1).tolist(),
                "word_offsets": packed.word_offsets.tolist(),
                "escape_offsets": packed.escape_offsets.tolist(),
                "words": packed.words.tobytes(),
                "escapes": packed.escapes.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)
            start_in_part += len(token_ids)

    segments = map_batches(_sort_by_doc_id(docs), pack_segments, SEGMENTS_SCHEMA)
    segments.write.options(**LARGE_ROW_OPTIONS).parquet(f"{path}/segments")

    part_sizes = _read_segments(spark, path).groupBy("part").agg(F.sum("n_tokens"))
    part_sizes = dict(
        sorted(collect_bounded(part_sizes, shuffle_partitions(docs), "token files"))
    )
    part_starts = zip(
        part_sizes, accumulate(part_sizes.values(), initial=0), strict=False
    )
    create_small_dataframe(spark, part_starts, PARTS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    # The input partition id is the last sort key so that duplicate rows can spread across tasks.
    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").alias("text"),
        F.xxhash64("text").alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "content", "origin"]
    return (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the stream. ``ids`` holds little-endian unsigned 32-bit
    integers and includes the EOS token id.
    """
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts")
    segments = _read_segments(spark, path).join(broadcast_if_small(parts), "part")
    return map_batches(segments, _unpack_segments, DOCUMENTS_SCHEMA)


def _unpack_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in (
        row.as_py() for batch in batches for row in batch.to_struct_array()
    ):
        packed = simple8b.Packed(
            np.frombuffer(segment["words"], "<u8"),
            np.frombuffer(segment["escapes"], "<u4"),
            np.array(segment["word_offsets"]),
            np.array(segment["escape_offsets"]),
        )
        offsets = lengths_to_offsets(segment["doc_lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["part_start"]
                + segment["start_in_part"]
                + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_token_ids(simple8b.unpack(packed), offsets),
            }
        )
