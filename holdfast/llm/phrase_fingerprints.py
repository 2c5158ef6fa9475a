"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

Texts that compress well together have similar Lempel-Ziv dictionaries. Each text is parsed into dictionary phrases,
where a phrase is the shortest byte sequence not yet in the dictionary. The smallest phrase hashes form the fingerprint
(a bottom-k sketch), and comparing two fingerprints estimates the Jaccard similarity of their dictionaries.

Both column functions operate row by row. They need no id, touch no other columns and cause no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    lengths_to_offsets,
    prepare_workers,
    run_starts,
    split_by_weight,
)
from holdfast.llm.texts import TextBuffer

FINGERPRINT_SIZE = 128


def phrase_ends(data: bytes) -> np.ndarray:
    """Return the end offset of each phrase. Trailing bytes that repeat an earlier phrase are ignored."""
    # The dictionary is a trie. A node's id is its phrase's end offset, shifted left to make room for the next byte.
    trie: dict[int, int] = {}
    get_or_add_child, node = trie.setdefault, 0
    for byte, new_node in zip(data, count(256, 256)):
        node = get_or_add_child(node + byte, new_node)
        if node == new_node:
            node = 0
    return np.fromiter(trie.values(), np.int64, len(trie)) >> 8


def _smallest_hashes(texts: TextBuffer, size: int) -> Iterator[np.ndarray]:
    data = texts.data.tobytes()
    bounds = [
        start + np.append(0, phrase_ends(data[start:end]))
        for start, end in pairwise(texts.offsets.tolist())
    ]
    starts = np.concatenate([row[:-1] for row in bounds])
    ends = np.concatenate([row[1:] for row in bounds])
    hashes = (texts.hashes(starts, ends) >> np.uint64(33)).astype(np.int32)
    for start, end in pairwise(
        lengths_to_offsets([len(row) - 1 for row in bounds]).tolist()
    ):
        sorted_hashes = np.sort(hashes[start:end])
        yield sorted_hashes[run_starts(sorted_hashes)[:size]]


def fingerprint(text: Column | str, size: int = FINGERPRINT_SIZE) -> Column:
    """Return the ``size`` smallest 31-bit phrase hashes in ascending order, or an empty array for null or empty text.

    The result depends only on the text, so duplicates get identical fingerprints. Empty input returns no rows. Each
    text is parsed in full, so the dictionary grows with the text length.
    """
    prepare_workers(SparkSession.active())

    @F.arrow_udf("array<int>")
    def phrase_fingerprint(column: pa.Array) -> pa.Array:
        sketches = [np.empty(0, np.int32)]
        for start, end in split_by_weight(
            np.diff(TextBuffer.of(column).offsets), CHUNK_BYTES
        ):
            sketches += _smallest_hashes(TextBuffer.of(column[start:end]), size)
        return to_list_array(
            np.concatenate(sketches),
            lengths_to_offsets([len(sketch) for sketch in sketches[1:]]),
        )

    return phrase_fingerprint(F.coalesce(text, F.lit("")))


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's ``size`` smallest hashes found in both fingerprints.

    Returns 1.0 if both fingerprints are empty, and null if either is null.
    """
    union_sketch = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    shared = F.array_intersect(union_sketch, F.array_intersect(left, right))
    both_empty = F.array_size(left) + F.array_size(right) == 0
    return F.when(both_empty, 1.0).otherwise(
        F.try_divide(F.array_size(shared), F.array_size(union_sketch))
    )
