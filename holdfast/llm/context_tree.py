"""Text scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions, most significant bit first. Each of the 255 possible decisions has a
tree whose nodes are the contexts of 0 to ``depth`` preceding bytes. A node's zero and one counts determine its
Krichevsky-Trofimov probability ``Pe``. Its weighted probability is ``Pw = (Pe + product of the children's Pw) / 2``,
or ``Pe`` at full depth. Given the training data, the next bit is predicted from the deepest context upward: every
node mixes its own estimate with its child's, using the weight ``Pe / (2 Pw)``.

The model depends only on n-gram counts, where an n-gram is a byte with its full context, so training is a distributed
count. The trees are then partitioned into *branches* by the last three context bytes and weighted in parallel. Only
the top levels above the branches are broadcast. Regardless of corpus size, they have at most 255 * (1 + 256 + 256^2)
nodes, and a branch has at most 256^(depth - 2) n-grams.

An n-gram is packed into an integer with the predicted byte most significant, followed by the context bytes from
newest to oldest. A node id is its context shifted left by eight bits, plus the decision: a 1 followed by the bits of
the byte that are already known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import aggregate, with_columns, literal
from holdfast.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    rebatch_by_group,
)
from holdfast.llm.lookup import MAX_BROADCAST_KEYS, Lookup, count_keys, sum_lookups
from holdfast.llm.texts import TextBuffer, sliding_uint64, is_whitespace
from holdfast.sources.workspace import stash

BRANCH_DEPTH = 3
MAX_DEPTH = 6
NGRAMS_PER_BATCH = 1 << 15
# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
BOUNDARY = 0xFF


@dataclass(frozen=True)
class TreeLevel:
    """Nodes at one tree depth in ascending order, with their bit counts and the sum of their children's log ``Pw``."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None

    def log_estimate(self) -> np.ndarray:
        """Return the log of each node's Krichevsky-Trofimov probability ``Pe``."""
        log_numerator = (
            _log_gamma(self.zeros + 0.5)
            + _log_gamma(self.ones + 0.5)
            - 2 * math.lgamma(0.5)
        )
        return log_numerator - _log_gamma(self.zeros + self.ones + 1)

    def parents(self) -> TreeLevel:
        """Aggregate these nodes into their parent level. Totals are partial if a parent has children elsewhere."""
        log_weighted = self.log_estimate()
        if self.log_children is not None:
            log_weighted = np.logaddexp(log_weighted, self.log_children) - math.log(2)
        nodes, parent_idx = np.unique(
            self.nodes >> 16 << 8 | self.nodes & 0xFF, return_inverse=True
        )
        return TreeLevel(
            nodes,
            *(
                np.bincount(parent_idx, values)
                for values in (self.zeros, self.ones, log_weighted)
            ),
        )

    def mixer(self) -> Mixer:
        weights = np.ones(len(self.nodes))
        if self.log_children is not None:
            weights = np.exp(-np.logaddexp(0, self.log_children - self.log_estimate()))
        return Mixer(
            self.nodes, weights, (self.ones + 0.5) / (self.zeros + self.ones + 1)
        )


@dataclass(frozen=True)
class Mixer:
    """Prediction parameters for one level: each node's mixing weight and estimated probability of a 1 bit."""

    nodes: np.ndarray
    weights: np.ndarray
    estimates: np.ndarray

    def mix(self, nodes: np.ndarray, child_probs: np.ndarray | float) -> np.ndarray:
        idx = np.searchsorted(self.nodes, nodes)
        return (
            self.weights[idx] * self.estimates[idx]
            + (1 - self.weights[idx]) * child_probs
        )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values.tolist()), float)[inverse]


def word_keys(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased word, along with per-text offsets."""
    words = texts.words()
    return (
        texts.lowered().hashes(words.starts, words.ends).view(np.int64),
        words.offsets,
    )


def gram_keys(texts: TextBuffer, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key of each encoded byte, along with per-text offsets.

    A text is encoded as its lowercased words, each followed by one space, and then ``BOUNDARY``.
    """
    words = texts.words()
    lengths = words.ends - words.starts
    word_byte_offsets = lengths_to_offsets(lengths + 1)
    text_idx = np.arange(len(words.offsets))
    offsets = word_byte_offsets[words.offsets] + text_idx

    stream = np.full(offsets[-1] + depth * text_idx[-1], BOUNDARY, np.uint8)
    starts = (
        word_byte_offsets[:-1]
        + offsets_to_segment_ids(words.offsets) * (depth + 1)
        + depth
    )
    stream[ranges(starts, lengths)] = texts.lowered().data[~is_whitespace(texts.data)]
    stream[starts + lengths] = ord(" ")

    valid_mask = np.ones(len(stream) - depth, bool)
    valid_mask[
        ranges(offsets[1:-1] + depth * text_idx[:-2], np.full(len(text_idx) - 2, depth))
    ] = False
    return (
        sliding_uint64(stream)[: len(valid_mask)] & np.uint64(256 ** (depth + 1) - 1)
    ).view(np.int64)[valid_mask], offsets


def _nodes(ngrams: np.ndarray, depth: int, level: int) -> np.ndarray:
    """Return the node ids of each n-gram's eight binary decisions, using its last ``level`` context bytes."""
    context = (ngrams & (256**depth - 1)) >> 8 * (depth - level)
    return context[:, None] << 8 | (ngrams >> 8 * depth | 0x100)[:, None] >> np.arange(
        8, 0, -1
    )


def _bits(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return (ngrams >> 8 * depth)[:, None] >> np.arange(7, -1, -1) & 1


def _iter_branch_levels(
    batches: Batches, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[TreeLevel]]]:
    """Yield the n-grams, counts and tree levels (deepest first) for each batch of complete branches."""

    def build_levels(
        branches: list[pa.RecordBatch],
    ) -> tuple[np.ndarray, np.ndarray, list[TreeLevel]]:
        ngrams, counts = (
            np.concatenate([branch[name] for branch in branches])
            for name in ("key", "n")
        )
        leaves, leaf_idx = np.unique(
            _nodes(ngrams, depth, depth).ravel(), return_inverse=True
        )
        ones = _bits(ngrams, depth) * counts[:, None]
        zeros = counts[:, None] - ones
        levels = [
            TreeLevel(
                leaves,
                np.bincount(leaf_idx, zeros.ravel()),
                np.bincount(leaf_idx, ones.ravel()),
                None,
            )
        ]
        for _ in range(depth - BRANCH_DEPTH):
            levels.append(levels[-1].parents())
        return ngrams, counts, levels

    buffer, buffered_rows = [], 0
    for branch in rebatch_by_group(batches, ["branch"]):
        buffer.append(branch)
        buffered_rows += len(branch)
        if buffered_rows >= NGRAMS_PER_BATCH:
            yield build_levels(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield build_levels(buffer)


def compute_code_lengths(ngram_counts_df: DataFrame, depth: int) -> DataFrame:
    """Add a ``bits`` column with the code length of each n-gram's predicted byte, given its context.

    The input holds each n-gram ``key`` and its training count ``n``. N-grams with a count of 0 do not affect the
    model but are still scored.
    """
    branches_df = with_columns(
        ngram_counts_df,
        branch=f"shiftright(key, {8 * (depth - BRANCH_DEPTH)}) & {256**BRANCH_DEPTH - 1}",
    )
    branches_df = branches_df.repartition("branch").sortWithinPartitions("branch")

    def compute_parent_stats(batches: Batches) -> Iterator[Columns]:
        for _, _, levels in _iter_branch_levels(batches, depth):
            parent_level = levels[-1].parents()
            yield parent_level.nodes, parent_level.zeros, parent_level.ones, parent_level.log_children

    partial_stats_df = map_batches(
        branches_df,
        compute_parent_stats,
        "node bigint, zeros double, ones double, below double",
    )
    parent_stats_df = aggregate(
        partial_stats_df,
        ["node"],
        zeros="sum(zeros)",
        ones="sum(ones)",
        below="sum(below)",
    )
    top_levels = [
        TreeLevel(
            *(
                column.to_numpy()
                for column in parent_stats_df.toArrow().sort_by("node").columns
            )
        )
    ]
    while len(top_levels) < BRANCH_DEPTH:
        top_levels.append(top_levels[-1].parents())
    mixers_broadcast = ngram_counts_df.sparkSession.sparkContext.broadcast(
        [level.mixer() for level in top_levels]
    )

    def score_ngrams(batches: Batches) -> Iterator[Columns]:
        for ngrams, counts, levels in _iter_branch_levels(batches, depth):
            prob_one = 0.0
            for height, mixer in enumerate(
                [*(level.mixer() for level in levels), *mixers_broadcast.value]
            ):
                prob_one = mixer.mix(_nodes(ngrams, depth, depth - height), prob_one)
            yield ngrams, counts, -np.log2(
                np.where(_bits(ngrams, depth), prob_one, 1 - prob_one)
            ).sum(axis=1)

    return map_batches(branches_df, score_ngrams, "key bigint, n bigint, bits double")


def score_documents(
    docs_df: DataFrame,
    held_out: Column | None = None,
    depth: int = 5,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    A text is tokenized into ASCII-lowercased words plus an end-of-text token. The model encodes each word followed by
    a space, then the end token, using ``depth`` (3 to 6) bytes of context. The result has ``doc_id``, ``held_out`` and:

    - ``score``: the log10 probability of the text, with its encoded length ``n_bytes`` and ``bits_per_byte``.
    - ``base_score``: the baseline log10 probability under an add-one smoothed unigram model of the training tokens.
    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens``. Words are identified by 64-bit hashes.

    Every row is scored, even with a null id, and duplicate rows each count in training. A null ``held_out`` is treated
    as false. A null or empty text consists of only the end token. Without training data, every byte costs eight bits.
    Texts of any length are scored in full, using about 25 times their size in memory. Other columns are ignored, and
    empty input returns no rows.
    """
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be {BRANCH_DEPTH} to {MAX_DEPTH}")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    corpus_df = docs_df.select("doc_id", "text", is_held_out.alias("held_out"))
    corpus_df = with_columns(
        corpus_df, doc_id="bigint(doc_id)", text="coalesce(string(text), '')"
    )
    train_df = select_id_and_text(corpus_df.filter("NOT held_out"))
    extract_ngrams = partial(gram_keys, depth=depth)

    held_out_ngrams_df = with_columns(
        count_keys(corpus_df.filter("held_out"), extract_ngrams), n="0L"
    )
    ngrams_df = stash(
        aggregate(
            count_keys(train_df, extract_ngrams).union(held_out_ngrams_df),
            ["key"],
            n="sum(n)",
        )
    )
    ngrams_df = stash(compute_code_lengths(ngrams_df, depth))
    word_counts_df = stash(
        aggregate(count_keys(train_df, word_keys), ["key"], n="sum(n)")
    )

    num_end_tokens = train_df.count()
    num_words, num_distinct_words = word_counts_df.selectExpr(
        "coalesce(sum(n), 0L)", "count(*)"
    ).first()
    num_tokens = num_words + num_end_tokens
    vocab_size = num_distinct_words + bool(num_end_tokens)
    lookups = [
        Lookup(
            word_keys,
            with_columns(word_counts_df, known="1L", log_count="log10(n + 1)"),
            ["known", "log_count"],
        ),
        Lookup(extract_ngrams, ngrams_df, ["bits"]),
    ]
    totals_df = with_columns(
        sum_lookups(corpus_df, lookups, broadcast_keys),
        n_tokens="n_keys[0] + 1",
        n_bytes="n_keys[1]",
    )
    log_end_count = literal(math.log10(num_end_tokens + 1))
    log_total = literal(math.log10(num_tokens + vocab_size + 1))
    return totals_df.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        f"bigint(known) + {int(num_end_tokens > 0)} AS n_known",
        f"{num_tokens}L AS train_tokens",
        f"log_count + {log_end_count} - n_tokens * {log_total} AS base_score",
        "-bits * log10(2) AS score",
        "n_bytes",
        "bits / n_bytes AS bits_per_byte",
    )
