"""Remove passages that already occur in an earlier document, using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts at every word where the hash is a local minimum.
Chunk boundaries therefore depend only on nearby content: wherever a passage is inserted, it splits into the same chunks
after its first few words.

A word is removed if it lies in a window of the minimum passage length that also occurs in a document with a smaller id.
Shuffling every window would cost several times the corpus size, so each window is assigned an anchor: a chunk
determined only by the window's own words. Equal windows have equal anchors, and adjacent windows usually share one.
Consecutive windows with the same anchor form a *run*, and every copy of a repeated passage has the same interior runs.

Runs are deduplicated by digest, and a run that occurs in an earlier document is removed in full. Individual windows are
compared only where documents share an anchor but have different runs, such as at a passage boundary or next to an edit,
and only for the first occurrence of each run. Together, the two steps find every repeated window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, with_columns, quoted
from holdfast.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_starts,
    segment_sums,
    rebatch_by_text_size,
    from_list_array,
)
from holdfast.llm.texts import (
    HASH_MULTIPLIER,
    TextBuffer,
    WordSpans,
    is_whitespace,
    mix,
    random_uint64,
)
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.workspace import stash

# The 16-bit hash shifts left by one bit per byte, so it depends only on the last 16 bytes.
GEAR_TABLE = random_uint64(256, seed=4).astype(np.uint16)
GEAR_WINDOW = 16
# Number of occurrences a task buffers for map-side pre-aggregation before the shuffle.
MAX_BUFFERED_ROWS = 1 << 19

_OCCURRENCE_SCHEMA = "doc_id bigint, anchor bigint, digest bigint, salt int, repeated boolean, contested boolean"


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for detecting repeated passages of at least ``min_words`` words.

    A chunk boundary has the lowest hash within ``radius`` words, so chunks have more than ``radius`` words, and about
    twice as many on average.
    """

    min_words: int = 50
    radius: int = 4


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` after each byte, vectorized by doubling the window."""
    hashes, window = GEAR_TABLE[data], 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _normalize_whitespace(texts: TextBuffer) -> tuple[TextBuffer, WordSpans]:
    """Normalize whitespace to exactly one space after each word, and return the new texts and their word spans."""
    words = texts.words()
    bounds = lengths_to_offsets(words.ends - words.starts + 1)
    data = np.full(bounds[-1], 0x20, np.uint8)
    word_mask = np.ones(bounds[-1], bool)
    word_mask[bounds[1:] - 1] = False
    data[word_mask] = texts.data[~is_whitespace(texts.data)]
    return TextBuffer(data, bounds[words.offsets]), WordSpans(
        bounds[:-1], bounds[1:] - 1, words.offsets
    )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the ``[start, end)`` range of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def chunk_texts(texts: TextBuffer, radius: int) -> tuple[np.ndarray, ...]:
    """Return each chunk's text index, byte offset within that text, byte length, word count and 64-bit digest."""
    words = texts.words()
    word_text_idx = offsets_to_segment_ids(words.offsets)
    has_full_window = words.starts - texts.offsets[word_text_idx] >= GEAR_WINDOW
    hashes = np.where(
        has_full_window,
        gear_hashes(texts.data)[words.starts - 1],
        np.iinfo(np.uint16).max,
    )

    is_boundary = has_full_window
    for distance in range(1, radius + 1):
        crosses_text = word_text_idx[distance:] != word_text_idx[:-distance]
        decreases = hashes[distance:] < hashes[:-distance]
        is_boundary[distance:] &= crosses_text | decreases
        is_boundary[:-distance] &= crosses_text | ~decreases
    is_boundary[words.offsets[:-1][np.diff(words.offsets) > 0]] = True

    first_words = np.flatnonzero(is_boundary)
    text_idx = word_text_idx[first_words]
    word_counts = np.diff(first_words, append=len(is_boundary))
    starts = words.starts[first_words]
    ends = words.ends[first_words + word_counts - 1]
    return (
        text_idx,
        starts - texts.offsets[text_idx],
        ends - starts,
        word_counts,
        texts.hashes(starts, ends).view(np.int64),
    )


def _windows(texts: TextBuffer, words: WordSpans, size: int) -> tuple[np.ndarray, ...]:
    """Return the text index, first word index and 64-bit digest of each sliding window of ``size`` words."""
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    powers = np.full(len(words.starts), HASH_MULTIPLIER).cumprod()
    inverses = np.full(
        len(words.starts), pow(int(HASH_MULTIPLIER), -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(texts.hashes(words.starts, words.ends) * powers)
    )
    return (
        offsets_to_segment_ids(lengths_to_offsets(counts)),
        starts,
        ((prefix_sums[starts + size] - prefix_sums[starts]) * inverses[starts]).view(
            np.int64
        ),
    )


def anchored_windows(
    texts: TextBuffer, chunking: ChunkingSettings
) -> tuple[np.ndarray, ...]:
    """Return the text index, anchor digest and window digest of each window of ``min_words`` words.

    The anchor is the longest chunk far enough inside the window that its boundaries don't depend on any word outside.
    A window with no such chunk, such as a short phrase repeated many times, is its own anchor.
    """
    texts, words = _normalize_whitespace(texts)
    text_idx, window_starts, digests = _windows(texts, words, chunking.min_words)
    *_, word_counts, chunk_digests = chunk_texts(texts, chunking.radius)
    boundaries = lengths_to_offsets(word_counts)

    # For each chunk, find the first window that fully determines both its boundaries, and count all such windows.
    first_window = np.maximum(
        boundaries[1:] + chunking.radius + 1 - chunking.min_words, 0
    )
    context_starts = (
        words.starts[np.maximum(boundaries[:-1] - chunking.radius, 0)] - GEAR_WINDOW
    )
    window_counts = np.maximum(
        np.searchsorted(words.starts, context_starts, side="right") - first_window, 0
    )
    best = np.zeros(len(words.starts), np.int64)
    np.maximum.at(
        best,
        ranges(first_window, window_counts),
        np.repeat(word_counts << 32 | np.arange(len(word_counts)), window_counts),
    )
    best = best[window_starts]
    return (
        text_idx,
        np.where(best > 0, chunk_digests[best & 0xFFFFFFFF], digests),
        digests,
    )


def _hash_window_runs(
    text_idx: np.ndarray, anchor: np.ndarray, digest: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive windows by text and anchor, and return the offsets and digests of the resulting runs."""
    offsets = np.append(run_starts(text_idx, anchor), len(text_idx))
    return offsets, segment_sums(mix(digest).view(np.int64), offsets)


def _in_text_list(
    text_idx: np.ndarray, values: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Return a mask of the values that appear in their own text's list."""
    (list_values, offsets), salts = from_list_array(lists), mix(
        np.arange(len(lists))
    ).view(np.int64)
    return _isin(
        values ^ salts[text_idx], list_values ^ salts[offsets_to_segment_ids(offsets)]
    )


def _in_listed_runs(
    text_idx: np.ndarray, anchor: np.ndarray, digest: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Return a mask of the anchored windows whose run digest appears in their text's list."""
    offsets, run_digests = _hash_window_runs(text_idx, anchor, digest)
    return np.repeat(
        _in_text_list(text_idx[offsets[:-1]], run_digests, lists), np.diff(offsets)
    )


def _preaggregate_occurrences(
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Iterator[Columns]:
    """Flag (document, anchor, digest) occurrences within each buffer, and salt the resolved ones to avoid skew.

    The ``repeated`` and ``contested`` flags can only change from false to true. Only the first occurrence of a digest,
    and one representative of a contested anchor, must still be compared with other tasks' rows. Each buffer therefore
    sends one row to a passage's shuffle key, however many documents contain the passage.
    """

    def aggregate_buffer(buffer: list) -> Columns:
        doc_id, anchor, digest = map(np.concatenate, zip(*buffer, strict=True))
        order = np.lexsort((doc_id, digest, anchor))
        order = order[run_starts(anchor[order], digest[order], doc_id[order])]
        doc_id = doc_id[order]
        anchor = anchor[order]
        digest = digest[order]
        digest_starts = run_starts(anchor, digest)
        anchor_starts = run_starts(anchor)
        group_starts = run_starts(anchor[digest_starts])
        has_conflict = np.minimum.reduceat(
            doc_id[digest_starts], group_starts
        ) < np.maximum.reduceat(doc_id[digest_starts], group_starts)
        contested = np.repeat(has_conflict, np.diff(anchor_starts, append=len(doc_id)))
        repeated = np.ones(len(doc_id), bool)
        repeated[digest_starts] = False
        salt = np.where(
            repeated | contested,
            np.where(repeated, doc_id, digest).astype(np.int32) | 1,
            0,
        )
        salt[anchor_starts] = 0
        return doc_id, anchor, digest, salt, repeated, contested

    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch[0])
        if buffered_rows >= MAX_BUFFERED_ROWS:
            yield aggregate_buffer(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield aggregate_buffer(buffer)


def _classify_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences that are repeated or contested, using a single shuffle.

    An occurrence is ``repeated`` if a document with a smaller id has the same digest. Otherwise it is ``contested``
    if other documents have the same anchor with a different digest.
    """
    over_anchor = "OVER (PARTITION BY anchor, salt)"
    docs_differ, digests_differ = (
        f"min({name}) {over_anchor} < max({name}) {over_anchor}"
        for name in ("doc_id", "digest")
    )
    flagged = with_columns(
        occurrences,
        shared=docs_differ,
        contested=f"bool_or(contested) {over_anchor} OR {docs_differ} AND {digests_differ}",
    )
    min_doc_id = "min(doc_id) OVER (PARTITION BY anchor, salt, digest)"
    flagged = with_columns(
        flagged.filter("shared OR repeated OR contested"),
        repeated=f"repeated OR {min_doc_id} < doc_id",
    )
    return flagged.filter("repeated OR contested").select(
        "doc_id", "digest", "repeated"
    )


def _join_matching_docs(docs: DataFrame, digest_lists: DataFrame) -> DataFrame:
    """Join ``docs`` to the materialized ``digest_lists``, filtering first so that only matching texts are shuffled."""
    matched_docs = docs.join(
        broadcast_if_small(digest_lists.select("doc_id")), "doc_id", "left_semi"
    )
    return matched_docs.join(digest_lists.hint("merge"), "doc_id")


def _find_repeats(docs: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    """Return the digests of repeated runs (``stretches``) and other repeated ``windows`` for each affected document."""

    def extract_runs(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            text_idx, anchor, digest = anchored_windows(
                TextBuffer.of(batch["text"]), chunking
            )
            offsets, run_digests = _hash_window_runs(text_idx, anchor, digest)
            yield batch["doc_id"].to_numpy()[text_idx[offsets[:-1]]], anchor[
                offsets[:-1]
            ], run_digests

    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            text_idx, anchor, digest = anchored_windows(
                TextBuffer.of(batch["text"]), chunking
            )
            contested = _in_listed_runs(text_idx, anchor, digest, batch["contested"])
            # Give each window its own anchor so that none is contested and all its first occurrences share a shuffle key.
            yield batch["doc_id"].to_numpy()[text_idx[contested]], (
                2 * anchor + digest
            )[contested], digest[contested]

    docs = docs.filter("isnotnull(doc_id)")
    classified_runs = stash(
        _classify_occurrences(
            map_batches(
                docs,
                lambda batches: _preaggregate_occurrences(extract_runs(batches)),
                _OCCURRENCE_SCHEMA,
            )
        )
    )
    contested_runs = classified_runs.filter("NOT repeated").repartition("doc_id")
    contested_runs = stash(
        aggregate(contested_runs, ["doc_id"], contested="collect_list(digest)")
    )
    candidate_windows = map_batches(
        _join_matching_docs(docs, contested_runs),
        lambda batches: _preaggregate_occurrences(extract_windows(batches)),
        _OCCURRENCE_SCHEMA,
    )

    repeats = (
        with_columns(classified_runs, whole="true")
        .union(with_columns(_classify_occurrences(candidate_windows), whole="false"))
        .filter("repeated")
    )
    aggregations = {
        "stretches": "collect_list(if(whole, digest, NULL))",
        "windows": "collect_list(if(whole, NULL, digest))",
    }
    return stash(aggregate(repeats.repartition("doc_id"), ["doc_id"], **aggregations))


def _remove_repeated_words(
    content: bytes, starts: np.ndarray, ends: np.ndarray, repeated: np.ndarray
) -> tuple[str, int, int]:
    """Return the text without its ``repeated`` words, along with the numbers of passages and words removed."""
    passages = _find_true_runs(repeated)
    segments = []
    position = 0
    for start_word, end_word in passages:
        prev_end = ends[start_word - 1] if start_word else 0
        next_start = starts[end_word] if end_word < len(starts) else len(content)
        segments.append(content[position:prev_end])
        if start_word and end_word < len(starts):
            gaps = (
                content[prev_end : starts[start_word]],
                content[ends[end_word - 1] : next_start],
            )
            segments.append(max(gaps, key=lambda gap: gap.count(b"\n")))
        position = next_start
    return (
        b"".join([*segments, content[position:]]).decode(),
        len(passages),
        int(repeated.sum()),
    )


def remove_repeated_passages(
    docs: DataFrame,
    chunking: ChunkingSettings = ChunkingSettings(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate passages across documents.

    Returns ``doc_id``, the remaining ``text``, ``passages_cut``, ``words_cut`` and the ``keep`` columns for every row.

    A passage is retained in the document with the smallest id, however often it occurs there, and removed from all
    later ones. Words must match byte for byte, ignoring the whitespace between them. Of the whitespace before and after
    a removed passage, the side with more line breaks is retained. An exact copy of a long document becomes empty.

    Null texts become empty. Rows with a null id are excluded from matching, and rows with the same id are not
    deduplicated against each other. Each text is chunked in full regardless of length, using about 25 times its size
    in memory. Columns not in ``keep`` are ignored, and empty input returns no rows.
    """
    if conflicting_columns := {"doc_id", "text", "passages_cut", "words_cut"} & set(
        keep
    ):
        raise ValueError(
            f"the result has its own {', '.join(sorted(conflicting_columns))}"
        )
    passthrough_expr = f"struct({', '.join(['bigint(doc_id) AS doc_id', *map(quoted, keep)])}) AS carried"
    input_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(string(text), '') AS text",
        passthrough_expr,
    )
    repeats = _find_repeats(select_id_and_text(docs), chunking)

    def remove_passages(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            texts = TextBuffer.of(batch["text"])
            words = texts.words()
            text_idx, anchor, digest = anchored_windows(texts, chunking)
            should_remove = _in_listed_runs(
                text_idx, anchor, digest, batch["stretches"]
            ) | _in_text_list(text_idx, digest, batch["windows"])
            window_starts = ranges(
                words.offsets[:-1], np.bincount(text_idx, minlength=len(batch))
            )[should_remove]
            coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
            coverage_deltas[window_starts] += 1
            coverage_deltas[window_starts + chunking.min_words] -= 1
            repeated = np.cumsum(coverage_deltas) > 0
            results = []
            for i, content in enumerate(texts.to_arrow().to_pylist()):
                word_slice = slice(*words.offsets[i : i + 2])
                base = texts.offsets[i]
                results.append(
                    _remove_repeated_words(
                        content,
                        words.starts[word_slice] - base,
                        words.ends[word_slice] - base,
                        repeated[word_slice],
                    )
                )
            yield batch["carried"], *zip(*results, strict=True)

    ddl = f"{input_docs.select('carried').schema.toNullable().toDDL()}, text string, passages_cut bigint, words_cut bigint"
    deduplicated_docs = map_batches(
        _join_matching_docs(input_docs, repeats).drop("doc_id"), remove_passages, ddl
    )
    unchanged_docs = input_docs.join(
        broadcast_if_small(repeats.select("doc_id")), "doc_id", "left_anti"
    )
    result = deduplicated_docs.union(
        unchanged_docs.selectExpr("carried", "text", "0L", "0L")
    )
    passthrough_columns = (f"carried.{quoted(name)}" for name in keep)
    return result.selectExpr(
        "carried.doc_id", "text", "passages_cut", "words_cut", *passthrough_columns
    )
