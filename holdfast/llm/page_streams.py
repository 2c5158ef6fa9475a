"""Compact serialization of parsed pages for shuffling, and a concatenated token stream over a group of pages."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_starts,
)
from holdfast.llm.markup import BLOCK_TAGS, INLINE_TAGS, VOID_TAGS, Page
from holdfast.llm.texts import HASH_MULTIPLIER, TextBuffer, mix

# Exclusive upper bound for substring hashes, so that hashes and their differences fit in a signed 64-bit integer.
HASH_LIMIT = 2**63 - 1
# Takes about 40% less time than the default level and increases the output size by less than 2%.
DEFLATE_LEVEL = 4

_BLOCK_FIELDS = ("marked", "headline", "place", "linked_words", "hint")
# Preset compression dictionary of common tag tokens, so that they don't have to be stored in every page.
_DEFLATE_DICTIONARY = "".join(
    f"< {name}\n</ {name}\n< {name} \n< >\n</ {name} \n"
    for name in sorted(BLOCK_TAGS | INLINE_TAGS | VOID_TAGS)
).encode()
# The separator before a text token: none, a space between words, or a newline between blocks.
_SEPARATORS = ("", " ", "\n")


def packed(html: str) -> bytes:
    """Serialize and compress everything extraction needs from a page, so that its HTML is parsed only once."""
    page = Page(html)
    bounds = [
        0,
        *(bound for start, end, _ in page.runs for bound in (start, end)),
        len(page.tokens) + 1,
    ]
    headline_counts = [0, *accumulate(block.headline for block in page.blocks)]
    metadata = (
        [end - start for start, end in pairwise(bounds)],
        [-1, *(block_id for *_, block in page.runs for block_id in (block, -1))],
        page.glued,
        page.outline_start,
        [
            (elem.first, elem.end)
            for elem in page.elements
            if headline_counts[elem.first] < headline_counts[elem.end]
        ],
        *([getattr(block, name) for block in page.blocks] for name in _BLOCK_FIELDS),
    )
    # Flush between the metadata and the text so that each gets its own Huffman table.
    compressor = zlib.compressobj(
        DEFLATE_LEVEL, wbits=-zlib.MAX_WBITS, zdict=_DEFLATE_DICTIONARY
    )
    header = compressor.compress(
        json.dumps(metadata, separators=",:").encode()
    ) + compressor.flush(zlib.Z_BLOCK)
    return (
        header
        + compressor.compress("\n".join(["", *page.tokens, ""]).encode())
        + compressor.flush()
    )


def _unpack_page(page: bytes) -> tuple:
    header, token_bytes = (
        zlib.decompressobj(-zlib.MAX_WBITS, _DEFLATE_DICTIONARY)
        .decompress(page)
        .split(b"\n", 1)
    )
    return token_bytes, *json.loads(header)


def _concat_shifted(
    parts: Sequence[list[int]], shifts: np.ndarray | None = None
) -> np.ndarray:
    """Concatenate per-page integer lists into one array, optionally adding each page's shift to its values."""
    values = np.fromiter(chain.from_iterable(parts), np.int64)
    return (
        values if shifts is None else values + np.repeat(shifts, list(map(len, parts)))
    )


class TokenStream:
    """The tokens of one or more packed pages, dictionary-encoded as ``symbols``. Each page ends with a unique sentinel.

    ``page_of`` and ``block_of`` map each token to its page and block; the block is -1 for non-text tokens. ``blocks``
    is indexed across all pages and has the fields of :class:`~holdfast.llm.markup.Block`. Per page, ``outline_starts``
    holds the outline's offset, and ``stories`` lists the page-local block ranges of elements that contain a headline.
    """

    def __init__(self, pages: Iterable[bytes]) -> None:
        columns = zip(*map(_unpack_page, pages), strict=True)
        (
            page_tokens,
            run_lengths,
            run_blocks,
            glued,
            outline_starts,
            self.stories,
            *fields,
        ) = columns
        self.pages = len(page_tokens)
        data = b"\n".join([*page_tokens, b""])
        byte_offsets = np.append(
            0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
        )
        self.offsets = np.searchsorted(
            byte_offsets, lengths_to_offsets([len(chunk) + 1 for chunk in page_tokens])
        )
        self.page_of, starts = offsets_to_segment_ids(self.offsets), self.offsets[:-1]
        self.outline_starts = starts + outline_starts
        self._glued = _concat_shifted(glued, starts)

        # Dictionary-encode a zero-copy view of the tokens, newlines included, so that only distinct tokens are copied.
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        ).dictionary_encode()
        self._vocabulary = pc.binary_slice(tokens.dictionary, 0, -1)
        self.symbols = tokens.indices.to_numpy().astype(np.int64)
        self.symbols[self.offsets[1:] - 1] = len(self._vocabulary) + np.arange(
            self.pages
        )

        self.block_offsets = lengths_to_offsets(list(map(len, fields[0])))
        block_ids = _concat_shifted(run_blocks)
        block_ids += np.repeat(self.block_offsets[:-1], list(map(len, run_blocks))) * (
            block_ids >= 0
        )
        self.block_of = np.repeat(block_ids, _concat_shifted(run_lengths))
        word_counts = np.bincount(
            np.delete(self.block_of, self._glued) + 1,
            minlength=self.block_offsets[-1] + 1,
        )[1:]
        self.blocks = np.rec.fromarrays(
            [word_counts, *map(_concat_shifted, fields)],
            names=("words", *_BLOCK_FIELDS),
        )
        self._hashes: dict[int, np.ndarray] = {}

    def substring_hashes(self, length: int) -> np.ndarray:
        """Hash the ``length`` tokens starting at each position, consistently across streams; -1 if too few remain."""
        if length in self._hashes:
            return self._hashes[length]
        vocab = TextBuffer.of(self._vocabulary)
        token_hashes = vocab.hashes(vocab.offsets[:-1], vocab.offsets[1:]).take(
            self.symbols, mode="clip"
        )
        hashes = token_hashes.copy()
        for offset in range(1, length):
            hashes *= HASH_MULTIPLIER
            hashes[:-offset] += token_hashes[offset:]
        hashes = np.minimum(mix(hashes) >> np.uint64(1), HASH_LIMIT - 1).view(np.int64)
        hashes[np.maximum(self.offsets[1:, None] - 1 - np.arange(length), 0)] = -1
        return self._hashes.setdefault(length, hashes)

    def texts(self, block_mask: np.ndarray) -> pa.StringArray:
        """Reconstruct each page's text from the blocks selected by ``block_mask``."""
        positions = np.flatnonzero(np.append(block_mask, False)[self.block_of])
        separator_ids = np.where(
            np.isin(positions, self._glued),
            _SEPARATORS.index(""),
            _SEPARATORS.index(" "),
        )
        separator_ids[run_starts(self.block_of[positions])] = _SEPARATORS.index("\n")
        separator_ids[run_starts(self.page_of[positions])] = _SEPARATORS.index("")
        vocab = pa.concat_arrays(
            [pa.array(_SEPARATORS), self._vocabulary.cast(pa.string())]
        )
        pieces = vocab.take(
            np.column_stack(
                [separator_ids, self.symbols[positions] + len(_SEPARATORS)]
            ).ravel()
        )
        return pc.binary_join(
            to_list_array(pieces, 2 * np.searchsorted(positions, self.offsets)), ""
        )
