"""Boilerplate removal for web pages, using a suffix array over each host's pages.

The token streams of a host's pages are concatenated and their suffixes sorted. Adjacent suffixes with a long common
prefix are occurrences of the same substring, and a substring found on many distinct pages is part of the host's
template. Blocks covered by these substrings are removed, and runs of blocks with unique text are kept.

The streams also include each page's outline. A repeated outline sequence identifies template *slots*, such as an ad
or a dated footer, whose text differs on every page. Slots outside the article element are removed too.

Large hosts are split into bounded groups of pages, each with its own suffix array. Page counts are summed across
groups by substring hash, so every page is evaluated against host-wide counts. Most substrings occur in only one
group. They are pruned first using a short hash prefix, so their full hashes are never shuffled.

Repetition alone cannot detect reader comments, which are unique, or the menu of a single-page host, and it would
strip stock sentences from articles. Markup is therefore used as well: elements marked as boilerplate are removed,
while elements marked as the article are removed only if most of the host's pages repeat them. A name that merely
hints at boilerplate counts only if the host repeats that element or its text is mostly links.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, with_columns, literal
from holdfast.llm.batches import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_starts,
)
from holdfast.llm.host_sums import (
    Summing,
    KeyCounts,
    find_indices,
    run_until_step,
    map_with_host_sums,
)
from holdfast.llm.page_streams import HASH_LIMIT, TokenStream, packed
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.workspace import stash

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# Hashes are first compared by bucket. In prose, about 1 in 25 unique substrings has a bucket collision.
HASH_BUCKETS_PER_BYTE = 4


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for detecting a host's template.

    A repeated substring has at least ``min_tokens`` tags and words, and covers a block if it spans ``block_share`` of
    its words. It is part of the template if it occurs on ``page_share`` of the distinct pages (at least two) or, inside
    a marked article, on ``marked_share`` of them (at least four). A page is distinct if more than ``own_share`` of its
    words are in blocks that no other page repeats, so that duplicated articles are not mistaken for the template.
    """

    min_tokens: int = 8
    block_share: float = 0.75
    page_share: float = 0.3
    marked_share: float = 0.7
    own_share: float = 0.1


def suffix_array(
    symbols: np.ndarray, depth: int | None = None, starts: np.ndarray | None = None
) -> np.ndarray:
    """Return the suffix positions ``starts`` (default: all) in lexicographic order. The last symbol must be unique.

    Each pass sorts the suffixes that are still tied by their rank and as many further symbols as fit into 64 bits.
    The order of suffixes that share their first ``depth`` symbols is unspecified.
    """
    codes = (
        symbols - symbols.min()
        if np.ptp(symbols) < len(symbols)
        else np.unique_inverse(symbols).inverse_indices
    )
    codes, code_bits = codes.astype(np.uint64), max(int(codes.max()).bit_length(), 1)
    order = np.arange(len(symbols)) if starts is None else starts.copy()
    depth = depth or len(symbols)
    tied = np.arange(len(order))
    keys = np.zeros(len(order), np.uint64)
    prefix_len = 0
    while len(tied) and prefix_len < depth:
        tied_starts = order[tied]
        next_prefix_len = min(
            prefix_len + (64 - int(keys[-1]).bit_length()) // code_bits, depth
        )
        for offset in range(prefix_len, next_prefix_len):
            keys <<= np.uint64(code_bits)
            keys |= codes.take(tied_starts + offset, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = tied_starts[key_order]
        run_lengths = np.diff(run_starts(keys[key_order]), append=len(tied))
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        run_lengths = run_lengths[run_lengths > 1]
        keys = np.repeat(np.arange(len(run_lengths), dtype=np.uint64), run_lengths)
        prefix_len = next_prefix_len
    return order


class RepeatIndex:
    """Inverted index from substrings of length ``min_tokens`` to pages, optionally limited to the positions ``starts``.

    The last entry of ``hashes`` represents the empty substring. Every page contains it, so its count is the page total.
    """

    def __init__(
        self,
        stream: TokenStream,
        settings: TemplateSettings,
        starts: np.ndarray | None = None,
    ) -> None:
        self._stream, self._template = stream, settings
        self._words = np.flatnonzero(stream.block_of >= 0)
        self._block_of = stream.block_of[self._words]
        self._block_sizes = np.bincount(self._block_of, minlength=len(stream.blocks))

        order = suffix_array(stream.symbols, settings.min_tokens, starts)
        hashes = stream.substring_hashes(settings.min_tokens)[order]
        self._start = order[hashes >= 0]
        hashes = hashes[hashes >= 0]
        is_run_start = np.diff(hashes, prepend=-1) != 0
        self._substring = np.cumsum(is_run_start) - 1
        self.hashes = np.append(hashes[is_run_start], 0)
        postings = np.sort(self._substring * stream.pages + stream.page_of[self._start])
        self._held, self._holder = np.divmod(
            postings[run_starts(postings)], stream.pages
        )

    def holders(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the pages in ``page_mask`` that contain each substring."""
        return np.append(
            np.bincount(
                self._held[page_mask[self._holder]], minlength=len(self.hashes) - 1
            ),
            page_mask.sum(),
        )

    def summed(
        self, counts: np.ndarray, substring_mask: np.ndarray
    ) -> Summing[np.ndarray]:
        """Return a copy of ``counts`` with host-wide totals for the selected substrings and the empty substring."""
        indices = np.flatnonzero(np.append(substring_mask[:-1], True))
        indices = indices[np.argsort(self.hashes[indices])]
        totals = counts.copy()
        totals[indices] = yield KeyCounts(
            self.hashes[indices], counts[indices], HASH_LIMIT
        )
        return totals

    def distinct_pages(self, is_repeated: np.ndarray) -> np.ndarray:
        """Return a mask of pages with more than ``own_share`` of their words outside repeated blocks."""
        page_indices = offsets_to_segment_ids(self._stream.block_offsets)
        block_sizes = self._block_sizes
        n_pages = self._stream.pages
        unique_words = np.bincount(page_indices, block_sizes * ~is_repeated, n_pages)
        total_words = np.bincount(page_indices, block_sizes, n_pages)
        return unique_words > self._template.own_share * total_words

    def _covered_tokens(self, substring_mask: np.ndarray) -> np.ndarray:
        covered = np.zeros(len(self._stream.symbols), bool)
        covered[self._start[substring_mask[self._substring]]] = True
        for _ in range(1, self._template.min_tokens):
            covered[1:] |= covered[:-1]
        return covered

    def covered_blocks(self, substring_mask: np.ndarray) -> np.ndarray:
        """Return a mask of blocks covered by the selected substrings."""
        block_ids = self._block_of[self._covered_tokens(substring_mask)[self._words]]
        return (
            np.bincount(block_ids, minlength=len(self._block_sizes))
            >= self._template.block_share * self._block_sizes
        )

    def covered_in_outline(
        self, substring_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two block masks: whether the selected substrings cover the placeholder, and the hinted element."""
        covered = self._covered_tokens(substring_mask)
        blocks = self._stream.blocks
        outline_starts = self._stream.outline_starts[
            offsets_to_segment_ids(self._stream.block_offsets)
        ]
        return covered[outline_starts + blocks.place], covered[
            outline_starts + blocks.hint
        ] & (blocks.hint >= 0)


def _outside_article_mask(stream: TokenStream, is_removed: np.ndarray) -> np.ndarray:
    """Flag blocks outside the smallest element containing the headline, another block and most remaining words."""
    cum_words = lengths_to_offsets(
        np.where(is_removed, 0, stream.blocks.words)
    ).tolist()
    cum_blocks = lengths_to_offsets(~is_removed).tolist()
    is_headline = (stream.blocks.headline & ~is_removed).tolist()
    is_outside = np.zeros(len(is_removed), bool)
    for (page_start, page_end), candidate_spans in zip(
        pairwise(stream.block_offsets.tolist()), stream.stories, strict=True
    ):
        headline_index = next(
            (i for i in range(page_start, page_end) if is_headline[i]), -1
        )
        for start, end in (
            (page_start + start, page_start + end)
            for start, end in reversed(candidate_spans)
        ):
            has_most_words = (
                2 * (cum_words[end] - cum_words[start])
                > cum_words[page_end] - cum_words[page_start]
            )
            if (
                start <= headline_index < end
                and cum_blocks[end] - cum_blocks[start] > 1
                and has_most_words
            ):
                is_outside[page_start:start] = is_outside[end:page_end] = True
                break
    return is_outside


def _unique_run_mask(
    stream: TokenStream, is_removed: list[bool], is_repeated: list[bool]
) -> np.ndarray:
    """Return a mask of the remaining blocks whose run contains unique text or is marked as article content.

    If a marked run has the headline or the most text, runs with weaker markup are dropped, except for headlines.
    A page without article markup always keeps its longest run, since the page may be a duplicate of another.
    """
    markup_levels, is_headline, word_counts = (
        stream.blocks[name].tolist() for name in ("marked", "headline", "words")
    )

    def score_run(level: int, run: list[int], has_markup: bool) -> tuple[bool, int]:
        scored_blocks = [
            i for i in run if level or not has_markup or not is_repeated[i]
        ]
        return any(level and is_headline[i] for i in scored_blocks), sum(
            word_counts[i] for i in scored_blocks
        )

    def select_page_blocks(block_ids: range) -> Iterator[int]:
        runs = groupby(block_ids, lambda i: (is_removed[i], markup_levels[i]))
        runs = [
            (level, list(run)) for (run_removed, level), run in runs if not run_removed
        ]
        has_markup = any(level for level, _ in runs)
        min_level, main_run = max(
            runs, key=lambda entry: score_run(*entry, has_markup), default=(0, None)
        )
        for level, run in runs:
            if run is main_run or level or not all(is_repeated[i] for i in run):
                yield from (i for i in run if level >= min_level or is_headline[i])

    keep_mask = np.zeros(len(is_removed), bool)
    keep_mask[
        [
            i
            for span in pairwise(stream.block_offsets.tolist())
            for i in select_page_blocks(range(*span))
        ]
    ] = True
    return keep_mask


def _extract_group_texts(
    stream: TokenStream,
    page_mask: np.ndarray,
    host_bytes: int,
    settings: TemplateSettings,
) -> Summing[pa.StringArray]:
    """Extract the main text of each page in a group, using three host-wide aggregations.

    The first counts groups per hash bucket to find substrings that may occur in other groups. The second counts the
    pages containing those substrings to identify distinct pages. The third counts distinct pages for substrings common
    enough to be in the template. A substring that is alone in its bucket is unique, so its suffix is never sorted.
    """
    hashes = stream.substring_hashes(settings.min_tokens)
    bucket_width = HASH_LIMIT // (
        HASH_BUCKETS_PER_BYTE * (host_bytes or stream.symbols.nbytes) + 1
    )
    bucket_ids = hashes // bucket_width
    n_buckets = -(-HASH_LIMIT // bucket_width)
    buckets = np.sort(bucket_ids[hashes >= 0].astype(np.min_scalar_type(n_buckets)))
    bucket_starts = run_starts(buckets)
    buckets, occurrences = buckets[bucket_starts].astype(np.int64), np.diff(
        bucket_starts, append=len(buckets)
    )
    group_counts = yield KeyCounts(buckets, np.ones_like(buckets), n_buckets)

    shared_buckets = buckets[(group_counts > 1) | (occurrences > 1)]
    index = RepeatIndex(
        stream, settings, np.flatnonzero(find_indices(bucket_ids, shared_buckets) >= 0)
    )
    in_other_groups = (
        find_indices(index.hashes // bucket_width, buckets[group_counts > 1]) >= 0
    )
    page_counts = index.holders(page_mask)
    # These pages are distinct regardless of the host-wide totals, so they give a lower bound on the template threshold.
    page_counts[-1] = np.sum(
        page_mask
        & index.distinct_pages(
            index.covered_blocks(in_other_groups | (page_counts >= 2))
        )
    )
    page_counts = yield from index.summed(page_counts, in_other_groups)

    is_repeated = index.covered_blocks(page_counts >= 2)
    is_candidate = in_other_groups & (
        page_counts
        >= max(2, min(settings.page_share, settings.marked_share) * page_counts[-1])
    )
    page_counts = yield from index.summed(
        index.holders(page_mask & index.distinct_pages(is_repeated)), is_candidate
    )

    is_frequent = page_counts >= max(2, settings.page_share * page_counts[-1])
    is_template, (is_slot, has_repeated_hint) = index.covered_blocks(
        is_frequent
    ), index.covered_in_outline(is_frequent)
    is_article_template = index.covered_blocks(
        page_counts >= max(4, settings.marked_share * page_counts[-1])
    )
    blocks = stream.blocks
    is_marked = blocks.marked > 0
    is_link_dense = blocks.linked_words / blocks.words >= settings.block_share
    is_removed = np.where(
        is_marked & (blocks.hint < 0),
        is_article_template,
        is_template | has_repeated_hint | is_link_dense,
    )
    is_removed |= is_slot & ~is_marked & _outside_article_mask(stream, is_removed)
    return stream.texts(
        _unique_run_mask(stream, is_removed.tolist(), is_repeated.tolist())
    )


def extract_host_texts(
    html_pages: Sequence[str], settings: TemplateSettings = TemplateSettings()
) -> list[str]:
    """Extract the main text of each page of a single host. The input must be non-empty and fit in memory."""
    stream = TokenStream(map(packed, html_pages))
    return run_until_step(
        _extract_group_texts(
            stream, np.ones(stream.pages, bool), sum(map(len, html_pages)), settings
        )
    ).to_pylist()


def extract_main_text(
    pages: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    group_bytes: int = 2 << 20,
    group_pages: int = 200,
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars`` for every row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    page order. A host with more than ``group_bytes`` of HTML or ``group_pages`` pages is hash-partitioned into groups
    of about that size, so no host has to fit in one task. Counts are summed across groups, so group size does not
    affect the result. Each page is parsed once, on the map side, and shuffled once in compressed form.

    Null or empty HTML produces empty text. A page whose URL is null or has no host is evaluated on its markup alone.
    Null ids and duplicate rows are preserved, and duplicate pages are counted only once. Pages are never truncated and
    need about 30 times their size in memory. Other columns are ignored, and empty input produces no rows.
    """
    df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    )
    df = with_columns(
        df, name=f"nullif(lower(regexp_extract(url, {literal(_HOST)})), '')"
    )
    df = with_columns(df, host="if(isnull(name), xxhash64(html), xxhash64(name))").drop(
        "name"
    )

    n_groups_expr = f"ceil(greatest(sum(octet_length(html)) / {group_bytes}, count(*) / {group_pages}))"
    host_sizes = aggregate(
        df, ["host"], parts=n_groups_expr, host_bytes="sum(octet_length(html))"
    )
    df = df.join(
        broadcast_if_small(stash(host_sizes.filter("parts > 1"))), "host", "left"
    )
    df = with_columns(
        df,
        parts="coalesce(parts, 1)",
        host_bytes="coalesce(host_bytes, 0)",
        content="xxhash64(html)",
    )
    df = with_columns(df, part="pmod(xxhash64(page_id, url, content), parts)")

    # Duplicates of a page may be assigned to different groups; count the page only in the first one.
    duplicates_df = aggregate(
        df.filter("parts > 1"), ["host", "content"], home="min(part)", last="max(part)"
    )
    duplicates_df = broadcast_if_small(
        stash(duplicates_df.filter("home < last").drop("last"))
    )
    df = with_columns(
        df.join(duplicates_df, ["host", "content"], "left"),
        counted="part = coalesce(home, part)",
    )
    metadata_df = df.drop("html", "home")

    def parse_pages(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns[:-1], [packed(html.as_py()) for html in batch["html"]]

    def extract_group(group: pa.Table) -> Summing[pa.Table]:
        _, unique_indices, inverse_indices = np.unique(
            group["content"].to_numpy(), return_index=True, return_inverse=True
        )
        stream = TokenStream(group["page"].take(unique_indices).to_pylist())
        page_mask = group["counted"].to_numpy()[unique_indices]
        texts = yield from _extract_group_texts(
            stream, page_mask, group["host_bytes"][0].as_py(), settings
        )
        return group.select(["page_id", "url"]).append_column(
            "text", texts.take(inverse_indices)
        )

    parsed_schema = f"{metadata_df.schema.toNullable().toDDL()}, page binary"
    parsed_df = map_batches(
        df.select(*metadata_df.columns, "html"), parse_pages, parsed_schema
    )
    texts_df = map_with_host_sums(
        parsed_df, extract_group, steps=3, ddl="page_id bigint, url string, text string"
    )
    return with_columns(texts_df, n_chars="bigint(length(text))")
