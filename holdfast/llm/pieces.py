"""Cached byte-level tokenization that encodes each distinct piece once instead of once per occurrence.

Byte-level BPE tokenizers pre-tokenize text with ``SPLIT_PATTERN`` and encode each match independently. Some positions
are always match boundaries, and the text before them never affects later matches. Texts can be split there with a few
vectorized operations. The resulting pieces, roughly words, repeat often, so their token ids are cached.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import to_list_array, from_list_array
from holdfast.llm.texts import TextBuffer, is_letter

# The pre-tokenization pattern used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_BYTES = 4 << 20
CACHE_BYTES = 48 << 20

# Bytes that never start UTF-8 whitespace. U+0085 and U+00A0 start with C2, other multi-byte spaces with E1 to E3.
_VISIBLE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_split_points(texts: TextBuffer) -> np.ndarray:
    """Return byte offsets that no ``SPLIT_PATTERN`` match crosses, including the start and end of every text.

    A match always ends where an ASCII letter is followed by an ASCII non-letter, and always starts at a space that is
    followed by a non-whitespace character.
    """
    data = texts.data
    letter_mask = is_letter(data)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
    split_mask[texts.offsets[1:] - 1] = False
    split_mask[1:-1] |= letter_mask[:-1] & ~letter_mask[1:] & (data[1:] < 0x80)
    split_mask[texts.offsets] = True
    return np.flatnonzero(split_mask)


class PieceCache:
    """Encodes texts using cached token ids, passing only cache misses to ``encode_pieces``.

    When the cache exceeds ``limit`` bytes, the most recently added half is evicted, since it holds the rarer pieces.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], list[list[int]]],
        limit: int = CACHE_BYTES,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._limit = limit
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the token ids of each text in an Arrow column, which must not contain nulls."""
        texts = TextBuffer.of(column)
        split_points = find_split_points(texts)
        pieces = TextBuffer(texts.data, split_points).to_arrow().dictionary_encode()
        token_ids, offsets = from_list_array(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        pa.default_memory_pool().release_unused()
        return to_list_array(
            token_ids, offsets[np.searchsorted(split_points, texts.offsets)]
        )

    def _recall(self, distinct_pieces: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        new_ids = pa.array(
            self._encode_pieces(new_pieces.cast(pa.large_string()).to_pylist()),
            self._ids.type,
        )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, new_pieces]
        ), pa.concat_arrays([self._ids, new_ids])

        token_ids = self._ids.take(cache_indices)
        while (
            len(self._pieces) and self._pieces.nbytes + self._ids.nbytes > self._limit
        ):
            self._pieces, self._ids = (
                self._pieces[: len(self._pieces) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return token_ids
