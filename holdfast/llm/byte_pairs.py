"""Byte-level BPE encoding and decoding, using a hierarchical-bitmap priority queue for merges.

Rescanning a pre-token for its best pair after every merge takes quadratic time, and pre-tokens such as encoded
blobs or text without spaces can be megabytes long. Instead, the tokens of a pre-token form a linked list and each
mergeable pair is queued in a bucket by rank. A three-level bitmap of 64-bit words tracks the non-empty buckets, so
finding the next rank takes three find-first-set operations. Pairs invalidated by a merge are deleted lazily: they
stay in the queue and are skipped when popped.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from holdfast.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    split_by_weight,
    rebatch_by_text_size,
    from_list_array,
)
from holdfast.llm.pieces import CHUNK_BYTES, SPLIT_PATTERN, PieceCache
from holdfast.llm.texts import TextBuffer


class RankQueue:
    """Priority queue of positions keyed by rank. ``pop`` returns the lowest rank and its leftmost position."""

    __slots__ = ("buckets", "leaves", "middle", "top")

    def __init__(self, ranks: int) -> None:
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.leaves = [0] * (ranks // 64 + 1)
        self.middle = [0] * (ranks // 4096 + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            self.leaves[rank >> 6] |= 1 << (rank & 63)
            self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)
        heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        top = self.top
        middle_idx = (top & -top).bit_length() - 1
        middle = self.middle[middle_idx]
        leaf_idx = middle_idx * 64 + (middle & -middle).bit_length() - 1
        leaf = self.leaves[leaf_idx]
        rank = leaf_idx * 64 + (leaf & -leaf).bit_length() - 1

        bucket = self.buckets[rank]
        if len(bucket) == 1:
            self.leaves[leaf_idx] = leaf = leaf & (leaf - 1)
            if not leaf:
                self.middle[middle_idx] = middle = middle & (middle - 1)
                if not middle:
                    self.top = top & (top - 1)
        return rank, heappop(bucket)


class BytePairCodec:
    """Byte-level BPE codec. Token ids are merge ranks, and the vocabulary must include all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs all 256 single bytes")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self._queue = RankQueue(len(self._tokens))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._memory = PieceCache(self._encode_pieces)

    def merge(self, data: bytes) -> list[int]:
        """Encode one pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
        get_rank = self._ranks.get
        queue = self._queue
        size = len(data)
        if (token_id := get_rank(data)) is not None:
            return [token_id]
        push, pop = queue.push, queue.pop
        # Tokens are indexed by start offset. ``pair_ranks`` holds the current rank of each token paired with the next.
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        pair_ranks = [
            get_rank(data[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, start)

        while queue.top:
            rank, start = pop()
            if pair_ranks[start] != rank:
                continue
            right = next_start[start]
            next_start[start] = end = next_start[right]
            prev_start[end] = start
            pair_ranks[right] = None
            pair_ranks[start] = rank = (
                get_rank(data[start : next_start[end]]) if end < size else None
            )
            if rank is not None:
                push(rank, start)
            if start:
                left = prev_start[start]
                pair_ranks[left] = rank = get_rank(data[left:end])
                if rank is not None:
                    push(rank, left)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(data[start : next_start[start]]))
            start = next_start[start]
        return ids

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [
            [
                rank
                for pretoken in self._split(piece)
                for rank in self.merge(pretoken.encode())
            ]
            for piece in pieces
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._memory.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Raise an error if an id is not in the vocabulary."""
        values, offsets = from_list_array(ids)
        tokens = self._tokens.take(values)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        token_buffer = TextBuffer.of(tokens)
        return TextBuffer(token_buffer.data, token_buffer.offsets[offsets]).to_arrow()


@lru_cache(maxsize=1)
def load_codec(rank_file: bytes) -> BytePairCodec:
    """Build a codec from rank file contents (a base64 token and its rank per line). Cached per worker across tasks."""
    lines = map(bytes.split, rank_file.strip().splitlines())
    return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_documents(
    docs_df: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text and return ``doc_id`` and ``ids``. Adds no special tokens and requires no shuffle.

    ``round_trip`` also decodes the ids into a ``decoded`` column in the same pass. The rank file is broadcast, so it
    need not exist on the executors. Every input row produces an output row, even with a null or duplicate id; null
    or empty text yields no token ids. Texts and pre-tokens of any length are encoded in full, using linear memory.
    Other columns are ignored, and empty input returns no rows.
    """
    ranks_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_text_size(batches, budget=CHUNK_BYTES):
            codec = load_codec(ranks_broadcast.value)
            ids = codec.encode(chunk["text"])
            yield [chunk["doc_id"], ids, *([codec.decode(ids)] if round_trip else [])]

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return map_batches(select_id_and_text(docs_df), encode_partition, schema)


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``ids``, treating null lists as empty and skipping null ids."""
    ranks_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start, end in split_by_weight(
                batch["ids"].value_lengths().to_numpy(), CHUNK_BYTES // 4
            ):
                yield batch["doc_id"][start:end], load_codec(
                    ranks_broadcast.value
                ).decode(batch["ids"][start:end])

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(array_compact(ids), array()) AS ids"
    )
    return map_batches(ids_df, decode_partition, "doc_id bigint, decoded binary")
