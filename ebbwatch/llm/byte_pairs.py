"""Byte-level BPE encoding and decoding using a merge ranks file.

Encoding has two paths. Pre-tokens that exactly match a vocabulary entry are looked up with a
minimal perfect hash. The rest go through BPE merging, using a linked list of their bytes and a heap
of candidate merges. Merge results are cached per worker.
"""

from base64 import b64decode
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from ebbwatch.llm.perfect_hash import PerfectHash
from ebbwatch.llm.pieces import (
    TOKEN_IDS_TYPE,
    PieceCache,
    from_byte_buffer,
    hash_pieces,
    pack_token_ids,
    gather_token_ids,
    lengths_to_offsets,
    to_byte_buffer,
)
from ebbwatch.llm.pre_tokens import character_classes, split_pre_tokens
from ebbwatch.llm.tables import read_vocabulary
from ebbwatch.llm.tasks import make_arrow_udf

MERGE_BYTES = 1 << 12
# Bytes of text encoded per batch. Intermediate arrays use 20-30x as much memory.
ENCODE_BATCH_BYTES = 1 << 20

_POSITION_BITS = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with a base64 token and its rank on each line."""
    lines = filter(None, map(bytes.split, read_vocabulary(path).splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    pair_ranks = [get_rank(piece[i : i + 2]) for i in range(size - 1)] + [None]
    heap = [
        rank << _POSITION_BITS | i
        for i, rank in enumerate(pair_ranks)
        if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, start = divmod(heappop(heap), 1 << _POSITION_BITS)
        if pair_ranks[start] != rank:
            continue  # Stale heap entry: one side of the pair has already been merged.
        right = next_pos[start]
        end = next_pos[start] = next_pos[right]
        prev_pos[end] = start
        pair_ranks[right] = pair_ranks[start] = None
        for left in (prev_pos[start], start):
            if left >= 0 and next_pos[left] < size:
                rank = pair_ranks[left] = get_rank(
                    piece[left : next_pos[next_pos[left]]]
                )
                if rank is not None:
                    heappush(heap, rank << _POSITION_BITS | left)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class Vocabulary:
    """Lookup tables for one set of ranks, used to encode and decode Arrow arrays in a task."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._classes = character_classes()
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        hashes = hash_pieces(self._tokens.drop_null())
        self._perfect_hash = PerfectHash(hashes)
        self._id_in_slot = np.empty(len(hashes), np.int32)
        self._id_in_slot[self._perfect_hash.slots(hashes)] = sorted(id_to_token)

    @cached_property
    def _merged(self) -> PieceCache:
        return PieceCache(self._merge_each)

    def _merge_each(self, pieces: pa.Array) -> pa.ListArray:
        values = pieces.to_numpy(zero_copy_only=False)
        return pa.array(map(self._merge, values), TOKEN_IDS_TYPE, size=len(values))

    def _merge(self, piece: bytes) -> list[int]:
        """Encode a piece of any length in chunks of ``MERGE_BYTES``.

        The result matches unchunked encoding if and only if every adjacent token pair re-encodes
        to itself. When that check fails at a chunk boundary, backtrack over twice as many trailing
        tokens and merge again.
        """
        ids = merge_bytes(piece[:MERGE_BYTES], self._ranks)
        for start in range(MERGE_BYTES, len(piece), MERGE_BYTES):
            chunk = piece[start : start + MERGE_BYTES]
            lookback = 2
            while True:
                chunk = self._spelled(ids[-lookback:]) + chunk
                del ids[-lookback:]
                chunk_ids = merge_bytes(chunk, self._ranks)
                lookback = 2 * lookback
                boundary_ids = ids[-1:] + chunk_ids[:1]
                if (
                    not ids
                    or merge_bytes(self._spelled(boundary_ids), self._ranks)
                    == boundary_ids
                ):
                    break
            ids += chunk_ids
        return ids

    def _spelled(self, ids: list[int]) -> bytes:
        return b"".join(self._tokens.take(ids).to_pylist())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokens, offsets = split_pre_tokens(texts, self._classes)
        dict_encoded = pre_tokens.dictionary_encode()
        distinct = dict_encoded.dictionary

        lookup_ids = self._id_in_slot[self._perfect_hash.slots(hash_pieces(distinct))]
        in_vocab = pc.equal(self._tokens.take(lookup_ids), distinct).to_numpy(
            zero_copy_only=False
        )
        vocab_ids = pa.ListArray.from_arrays(
            np.arange(in_vocab.sum() + 1), lookup_ids[in_vocab]
        )
        merged_ids = self._merged.ids_of(distinct.filter(~in_vocab))
        indices = (
            np.where(
                in_vocab, np.cumsum(in_vocab), len(vocab_ids) + np.cumsum(~in_vocab)
            )
            - 1
        )

        ids_by_piece = pa.concat_arrays([vocab_ids, merged_ids]).take(indices)
        ids, offsets = gather_token_ids(ids_by_piece, dict_encoded.indices, offsets)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or to null if it is null or has an unknown id."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = self._tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._tokens)))
        )
        data, token_offsets = to_byte_buffer(tokens)
        unknown_idx = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        is_valid = pc.and_(
            ids.is_valid(), np.diff(np.searchsorted(unknown_idx, offsets)) == 0
        )
        return pc.if_else(
            is_valid, from_byte_buffer(data, token_offsets[offsets]), None
        )


class BytePairCodec:
    """Column functions that encode and decode with the ranks in ``ranks_file``.

    They run row by row without a shuffle, so duplicate rows, extra columns and empty tables need no
    special handling. Texts are never truncated. Special token strings are treated as plain text.
    """

    def __init__(self, spark: SparkSession, ranks_file: str):
        self._spark = spark
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(read_ranks(ranks_file))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids, which is empty for null or empty text."""
        vocabulary = self._vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        return make_arrow_udf(self._spark, encode, "array<int>", ENCODE_BATCH_BYTES)(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to bytes, or to null if the array is null or has a null or unknown id."""
        vocabulary = self._vocabulary

        def decode(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return make_arrow_udf(self._spark, decode, "binary")(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in a single UDF, returning a struct of ``ids`` and ``decoded``.

        If ``packed``, ``ids`` is a binary field of little-endian uint32 values instead of an array.
        """
        vocabulary = self._vocabulary

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            decoded = vocabulary.value.decode(ids)
            if packed:
                ids = pack_token_ids(
                    ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
                )
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        schema = f"ids {'binary' if packed else 'array<int>'}, decoded binary"
        return make_arrow_udf(self._spark, round_trip, schema, ENCODE_BATCH_BYTES)(text)
