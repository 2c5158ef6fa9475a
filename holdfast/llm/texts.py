"""A contiguous byte buffer for a batch of texts, with vectorized word splitting and hashing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import lengths_to_offsets, offsets_to_segment_ids

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix(
        np.arange(1, count + 1, dtype=np.uint64) * HASH_MULTIPLIER + np.uint64(seed)
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    lowercased = data | 0x20
    return (lowercased >= ord("a")) & (lowercased <= ord("z"))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the next eight bytes at each offset, including the end, as a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words. The spans for text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lowered(self) -> TextBuffer:
        """Return the texts with ASCII letters lowercased and all other characters unchanged."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return TextBuffer(
            self.data + is_upper.view(np.uint8) * np.uint8(0x20), self.offsets
        )

    def words(self, word_mask: np.ndarray | None = None) -> WordSpans:
        """Return the maximal runs of bytes selected by ``word_mask`` (non-whitespace by default) within each text."""
        word_mask = ~is_whitespace(self.data) if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    @cached_property
    def _eights(self) -> np.ndarray:
        return sliding_uint64(self.data)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the full content of each byte span."""
        lengths = ends - starts
        hashed = mix(self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        offsets = lengths_to_offsets((lengths[long_spans] - 1) // 8)
        segment_ids = offsets_to_segment_ids(offsets)
        byte_offsets = 8 * (np.arange(offsets[-1]) - offsets[segment_ids] + 1)
        span_idx = long_spans[segment_ids]
        tail_blocks = (
            self._eights[starts[span_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
        )
        hashed[long_spans] += np.add.reduceat(
            mix(mix(tail_blocks) + byte_offsets.astype(np.uint64) * HASH_MULTIPLIER),
            offsets[:-1],
        )
        return mix(hashed + lengths.astype(np.uint64) * HASH_MULTIPLIER)
