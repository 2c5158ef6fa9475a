"""Benchmark contamination detection by approximate matching with q-gram filters (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage of ``m`` characters and a text within ``k`` edits of it share at least
``m + 1 - q (k + 1)`` q-grams, and these lie on at most ``k + 1`` adjacent diagonals of the alignment matrix. Shared
q-grams are therefore counted in overlapping bands of diagonals, and bands below the threshold are pruned. In the
remaining bands, the threshold is applied to a sliding window at every passage offset, and the few candidate offsets
that meet it are verified by banded alignment. The filter has no false negatives.

The benchmark is indexed and broadcast in blocks of bounded size. The corpus is scanned once per block, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, with_columns
from holdfast.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    ranges,
    split_by_weight,
    rebatch_by_text_size,
)
from holdfast.sources.workspace import stash

PASSAGES_PER_BLOCK = 8_000
HITS_AT_ONCE = 1 << 20
BANDS_PER_BATCH = 4096
# Within a band, q-grams are compared directly, so shorter ones cost no more and tighten the q-gram lemma's bound.
WINDOW_QGRAM_SIZE = 4


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a text to a benchmark item. Both are lowercased and whitespace-normalized first.

    A text matches an item if it has a substring within ``error_rate`` edits per character of the whole item, or of
    any item substring of at least ``part_chars`` characters (about thirteen words by default). Items shorter than
    ``min_chars`` would produce false positives under that rule, so they must match exactly and on word boundaries.
    """

    part_chars: int = 80
    error_rate: float = 0.1
    min_chars: int = 24

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of this length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def gram_length(self, length: np.ndarray) -> np.ndarray:
        """Return the largest q in (9, 8, 6, 3, 1) for which the lemma guarantees a shared q-gram in every match."""
        sizes = np.arange(max(2 * self.part_chars, np.max(length, initial=0)) + 1)
        max_q = sizes // (self.budget(sizes) + 1)
        max_q[self.part_chars :] = np.minimum.accumulate(max_q[self.part_chars :])
        return np.array([1, 3, 6, 8, 9])[np.digitize(max_q[length], [3, 6, 8, 9])]

    def passages(self, text: str) -> list[str]:
        """Normalize the text and split it into overlapping passages of bounded length.

        Every substring shorter than twice ``part_chars`` is contained in some passage. Longer substrings need not be
        searched: if one matches, so does one of its halves.
        """
        text, stride = fold(text), 2 * self.part_chars
        last_start = max(0, len(text) - 2 * stride)
        starts = [*range(0, last_start, stride), last_start] if text else []
        return [text[start : start + 2 * stride] for start in starts]


def fold(text: str) -> str:
    """Lowercase and trim the text, collapsing whitespace to single spaces."""
    return " ".join(text.lower().split())


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _qgram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    """Compute a 32-bit hash of each q-gram along the last axis. Collisions only add candidate bands to verify."""
    count = chars.shape[-1] - q + 1
    hashes = np.zeros((*chars.shape[:-1], count), np.uint32)
    for step in range(q):
        hashes += chars[..., step : step + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _iter_band_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + BANDS_PER_BATCH]
        for start in range(0, len(values), BANDS_PER_BATCH)
    )


class PassageIndex:
    """Inverted index from q-gram hashes to their positions in a set of passages.

    Passages are matched in full or, if ``partial`` is set, by any substring of at least ``part_chars`` characters.
    """

    def __init__(
        self,
        passages: Sequence[str],
        settings: MatchSettings,
        q: int,
        partial: bool = False,
    ) -> None:
        self._q = q
        self._longest = max(map(len, passages))
        self._lengths = np.array([len(passage) for passage in passages])
        min_length = settings.part_chars if partial else self._longest
        self._shortest = np.minimum(self._lengths, min_length)
        sizes = np.arange(min(self._longest + 1, 2 * min_length))
        self._budgets = settings.budget(sizes)
        # A longer substring can match when its prefix does not only if its length allows an additional edit.
        self._longer = sizes[
            (sizes > min_length) & (np.diff(self._budgets, prepend=0) > 0)
        ]
        self._bounds = self._bound(self._shortest, q)
        for size in self._longer:
            np.minimum(
                self._bounds,
                self._bound(size, q),
                out=self._bounds,
                where=self._lengths >= size,
            )
        # A band spans two bins of diagonals. The alignment may deviate from its q-grams by one more bin on either side.
        self._bin = int(self._budgets.max()) + 1
        padded = "".join(passage.ljust(self._longest) for passage in passages)
        self._chars = _code_points(padded).reshape(len(passages), self._longest)

        valid_mask = np.arange(self._longest - q + 1) <= (self._lengths - q)[:, None]
        hashes = _qgram_hashes(self._chars, q)[valid_mask]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._passage, self._offset = (
            indices[order].astype(np.int32) for indices in np.nonzero(valid_mask)
        )
        self._shift = 32 - min(23, len(hashes).bit_length() + 4)
        sizes = np.bincount(
            self._hashes >> self._shift, minlength=1 << 32 - self._shift
        )
        self._used = sizes > 0
        self._slots = lengths_to_offsets(sizes).astype(np.int32)

    def search(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matches as arrays of text indices, passage indices and edit distances.

        A (text, passage) pair may appear more than once; at least one occurrence has its minimum edit distance.
        """
        # Normalized texts contain no newlines. This much padding keeps an alignment and its band's end within one text.
        padding = "\n" * (2 * self._longest + 5 * self._bin)
        chars = _code_points(padding + padding[: 5 * self._bin].join(texts) + padding)
        starts = len(padding) + lengths_to_offsets(
            [len(text) + 5 * self._bin for text in texts]
        )
        for bands in self._promising_bands(chars):
            for band_batch in _iter_band_batches(bands):
                passage_idx = band_batch >> 40
                diagonal = (band_batch & (1 << 40) - 1) * self._bin
                band_idx, offset = self._promising_offsets(chars, passage_idx, diagonal)
                passage_idx = passage_idx[band_idx]
                position = diagonal[band_idx] + offset - self._bin
                text_idx = (
                    np.searchsorted(
                        starts, position + self._shortest[passage_idx] + 4 * self._bin
                    )
                    - 1
                )

                # Align each pair's best candidate first, and skip its other candidates if that is an exact match.
                _, best_idx, pair_idx = np.unique(
                    text_idx * len(self._lengths) + passage_idx,
                    return_index=True,
                    return_inverse=True,
                )
                edits = np.full(len(passage_idx), np.inf)
                for idx in _iter_band_batches(best_idx):
                    edits[idx] = self._align(
                        chars, passage_idx[idx], offset[idx], position[idx]
                    )
                for idx in _iter_band_batches(
                    np.flatnonzero(edits[best_idx][pair_idx] > 0)
                ):
                    edits[idx] = self._align(
                        chars, passage_idx[idx], offset[idx], position[idx]
                    )
                if (is_match := np.isfinite(edits)).any():
                    yield text_idx[is_match], passage_idx[is_match], edits[
                        is_match
                    ].astype(np.int32)

    def _bound(self, size: np.ndarray | int, q: int) -> np.ndarray:
        """Return the minimum number of q-grams that a substring of this size shares with any match."""
        return size + 1 - q * (self._budgets[size] + 1)

    def _promising_bands(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield bands that meet the q-gram threshold, each as a passage index and first bin packed into one integer."""
        hashes = _qgram_hashes(chars, self._q)
        positions = np.flatnonzero(self._used[hashes >> self._shift])
        slots = hashes[positions] >> self._shift
        slot_starts = self._slots[slots]
        counts = self._slots[slots + 1] - self._slots[slots]
        for start, end in split_by_weight(counts, HITS_AT_ONCE):
            # Extend by one passage length so the span containing a match's first q-gram also contains the rest.
            span = slice(
                start,
                np.searchsorted(
                    positions, positions[end - 1] + self._longest + self._bin
                ),
            )
            entries = ranges(slot_starts[span], counts[span])
            hit_positions = np.repeat(positions[span], counts[span])
            same_hash = self._hashes[entries] == hashes[hit_positions]
            entries = entries[same_hash]
            hit_positions = hit_positions[same_hash]
            hits = (
                self._passage[entries].astype(np.int64) << 40
                | (hit_positions - self._offset[entries]) // self._bin
            )
            bins, hit_counts = np.unique(hits, return_counts=True)
            hit_counts[:-1] += hit_counts[1:] * (np.diff(bins) == 1)
            if len(bands := bins[hit_counts >= self._bounds[bins >> 40]]):
                yield bands

    def _promising_offsets(
        self, chars: np.ndarray, passage_idx: np.ndarray, diagonal: np.ndarray
    ) -> Columns:
        """Return band indices and passage offsets that meet the q-gram threshold, by descending shared q-gram count."""
        q = min(self._q, WINDOW_QGRAM_SIZE)
        offsets = np.arange(self._longest)
        passage_hashes = _qgram_hashes(self._chars[passage_idx], q)
        text_hashes = _qgram_hashes(
            sliding_window_view(chars, self._longest + 2 * self._bin)[diagonal], q
        )
        hit_mask = np.zeros(passage_hashes.shape, bool)
        for shift in range(2 * self._bin):
            hit_mask |= (
                text_hashes[:, shift : shift + passage_hashes.shape[1]]
                == passage_hashes
            )
        prefix_sums = np.pad(hit_mask, [(0, 0), (1, len(self._budgets))]).cumsum(
            axis=1, dtype=np.int32
        )

        min_length = self._shortest[passage_idx, None]
        remaining = self._lengths[passage_idx, None] - offsets
        start_sums = prefix_sums[:, : self._longest]
        hit_counts = (
            np.take_along_axis(prefix_sums, offsets + min_length - q + 1, axis=1)
            - start_sums
        )
        is_candidate = (hit_counts >= self._bound(min_length, q)) & (
            remaining >= min_length
        )
        for size in self._longer:
            is_candidate |= (
                prefix_sums[:, size - q + 1 :][:, : self._longest] - start_sums
                >= self._bound(size, q)
            ) & (remaining >= size)
        band_idx, offset = np.nonzero(is_candidate)
        order = np.argsort(-hit_counts[is_candidate], kind="stable")
        return band_idx[order], offset[order]

    def _align(
        self,
        chars: np.ndarray,
        passage_idx: np.ndarray,
        offset: np.ndarray,
        position: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum edit distance of a matching substring starting at each ``offset``, or infinity if none.

        The alignment is restricted to a band of four bins starting at ``position``.
        """
        width = 4 * self._bin
        min_length = self._shortest[passage_idx]
        remaining = self._lengths[passage_idx] - offset
        num_rows = min(remaining.max(), len(self._budgets) - 1)
        gap_costs = np.arange(width, dtype=np.int32)[:, None]
        text_chars = chars[position + np.arange(num_rows + width)[:, None]]
        passage_chars = self._chars[
            passage_idx,
            np.minimum(offset + np.arange(num_rows)[:, None], self._longest - 1),
        ]
        costs = np.zeros((width, len(passage_idx)), np.int32)
        min_edits = np.full(len(passage_idx), np.inf)
        for row in range(num_rows):
            next_costs = costs + (text_chars[row : row + width] != passage_chars[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            edits = costs.min(axis=0)
            can_improve = (row < remaining) & (edits < np.minimum(min_edits, self._bin))
            if not can_improve.any():
                break
            min_edits = np.where(
                can_improve
                & (row + 1 >= min_length)
                & (edits <= self._budgets[row + 1]),
                edits,
                min_edits,
            )
        return min_edits


class PhraseIndex:
    """Aho-Corasick index for passages too short to allow edits. Each passage is matched exactly, as a single q-gram."""

    def __init__(self, passages: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for passage_idx, passage in enumerate(passages):
            self._automaton.add_word(passage, (passage_idx, len(passage)))
        self._automaton.make_automaton()

    def search(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield exact matches that neither start nor end inside a word, in the :meth:`PassageIndex.search` format."""
        for text_idx, text in enumerate(texts):
            padded = f" {text} "
            matches = {
                passage_idx
                for end_idx, (passage_idx, length) in self._automaton.iter(padded)
                if not any(
                    padded[boundary : boundary + 2].isalnum()
                    for boundary in (end_idx - length, end_idx)
                )
            }
            if matches:
                yield np.full(len(matches), text_idx), np.array(
                    list(matches)
                ), np.zeros(len(matches), np.int32)


def _search_block(
    docs_df: DataFrame, block: pa.Table, settings: MatchSettings
) -> DataFrame:
    block_broadcast = docs_df.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Batches) -> Iterator[Columns]:
        passages = np.array(block_broadcast.value["passage"].to_pylist(), object)
        keys = block_broadcast.value["key"].to_numpy()
        lengths = np.array([len(passage) for passage in passages], np.int64)
        qgram_sizes = np.where(
            lengths < settings.min_chars, 0, settings.gram_length(lengths)
        )
        indexes = []
        for q in set(qgram_sizes.tolist()):
            group = passages[qgram_sizes == q]
            indexes.append(
                (
                    (
                        PassageIndex(group, settings, q, partial=True)
                        if q
                        else PhraseIndex(group)
                    ),
                    keys[qgram_sizes == q],
                )
            )
        for chunk in rebatch_by_text_size(batches):
            texts = [fold(text) for text in chunk["text"].to_pylist()]
            for index, passage_keys in indexes:
                for text_idx, passage_idx, edits in index.search(texts):
                    yield chunk["doc_id"].take(text_idx), passage_keys[
                        passage_idx
                    ], edits

    return map_batches(
        docs_df, search_partition, "doc_id bigint, key bigint, edits int"
    )


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_size: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the minimum edit distance (``edits``) for each matching document and item.

    ``benchmark_df`` has columns ``item_id`` and ``text`` and is searched ``block_size`` distinct passages at a time.
    Null and empty texts never match. Null ids are preserved, and duplicate rows are reported once. Texts of any length
    are searched in full, using about 15 times their size in memory. Other columns are ignored, and the result is empty
    if either input is empty.
    """

    def split_into_passages(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_text_size(batches):
            yield chunk["item_id"], [
                settings.passages(text) for text in chunk["text"].to_pylist()
            ]

    items_df = benchmark_df.selectExpr(
        "bigint(item_id) AS item_id", "coalesce(string(text), '') AS text"
    )
    items_df = map_batches(
        items_df, split_into_passages, "item_id bigint, passages array<string>"
    )
    items_df = stash(
        with_columns(
            items_df.selectExpr("item_id", "explode(passages) AS passage"),
            key="xxhash64(passage)",
        )
    )
    num_blocks = items_df.count() // block_size + 1

    block_matches = []
    for block in range(num_blocks):
        passages = (
            items_df.filter(f"pmod(key, {num_blocks}) = {block}")
            .select("key", "passage")
            .distinct()
            .toArrow()
        )
        block_matches.append(
            _search_block(select_id_and_text(docs_df), passages, settings)
        )
    matches_df = stash(reduce(DataFrame.union, block_matches)).join(
        items_df.select("key", "item_id"), "key"
    )
    return aggregate(matches_df, ["doc_id", "item_id"], edits="min(edits)")


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the matched item count ``n_items`` and ``fewest_edits`` for each row.

    ``fewest_edits`` is null for uncontaminated documents. Rows with the same id, including null, get the same result.
    """
    match_stats_df = aggregate(
        find_benchmark_matches(docs_df, benchmark_df, settings),
        ["doc_id"],
        n_items="count(*)",
        fewest_edits="min(edits)",
    )
    ids_df = select_id_and_text(docs_df).select("doc_id")
    match_stats_df = match_stats_df.withColumnRenamed("doc_id", "leaking")
    return ids_df.join(
        match_stats_df, ids_df.doc_id.eqNullSafe(match_stats_df.leaking), "left"
    ).selectExpr(
        "doc_id",
        "isnotnull(n_items) AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "fewest_edits",
    )
