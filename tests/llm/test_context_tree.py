"""Tests comparing context-tree weighting with the textbook recursion and the unigram baseline with token counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.llm.context_tree import score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words


def extract_bit_contexts(text, depth):
    """Yield (higher-order bits, context, bit) for each encoded bit, with the most recent context byte first."""
    encoded = (
        b"\xff" * depth
        + "".join(f"{word} " for word in split_words(text)).encode()
        + b"\xff"
    )
    for pos in range(depth, len(encoded)):
        bits = f"{encoded[pos]:08b}"
        yield from (
            (bits[:i], encoded[pos - depth : pos][::-1], int(bits[i])) for i in range(8)
        )


def log_weighted_probability(events, level, depth):
    bit_counts, log_kt = [0, 0], 0.0
    for _, bit in events:
        log_kt += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
    if level == depth:
        return log_kt
    context_bytes = {context[level] for context, _ in events}
    branches = (
        [event for event in events if event[0][level] == byte] for byte in context_bytes
    )
    log_split = sum(
        log_weighted_probability(branch, level + 1, depth) for branch in branches
    )
    return (
        max(log_kt, log_split)
        + math.log1p(math.exp(-abs(log_kt - log_split)))
        - math.log(2)
    )


def compute_reference_score(text, train_texts, depth):
    """Return the log10 probability of the text, scoring each bit as P(training data, bit) / P(training data)."""
    train_events = [
        event
        for train_text in train_texts
        for event in extract_bit_contexts(train_text, depth)
    ]
    total = 0.0
    for prefix, context, bit in extract_bit_contexts(text, depth):
        events = [event[1:] for event in train_events if event[0] == prefix]
        total += log_weighted_probability(
            [*events, (context, bit)], 0, depth
        ) - log_weighted_probability(events, 0, depth)
    return total / math.log(10)


def test_scores_match_reference_when_most_keys_are_not_broadcast(
    spark, as_on_a_cluster
):
    train_texts = ["the cat sat", "The  cat\nran", "a cat é", "", "the cat sat"]
    texts = [*train_texts, "the rat sat", "zq", None]
    scored_df = score_documents(
        documents(spark, enumerate(texts)),
        F.col("doc_id") >= 5,
        depth=5,
        broadcast_keys=3,
    )
    rows = sorted(scored_df.collect())
    assert [row.score for row in rows] == pytest.approx(
        [compute_reference_score(text, train_texts, 5) for text in texts]
    )
    assert [row.n_known for row in rows] == [4, 4, 4, 1, 4, 3, 1, 1]
    assert [row.n_bytes for row in rows[-3:]] == [13, 4, 1]


def test_baseline_counts_every_row_and_model_separates_prose_from_noise(spark):
    held_out = [(1, generate_text(1, 300)), (2, generate_text(2, 300)[::-1])]
    scored = score_documents(
        documents(spark, held_out + EDGE_CASE_ROWS), F.col("doc_id").isin(1, 2)
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in held_out + EDGE_CASE_ROWS
    )

    counts = Counter(
        token for _, text in EDGE_CASE_ROWS for token in [*split_words(text), None]
    )
    total = counts.total()
    texts = dict(held_out + EDGE_CASE_ROWS)
    for row in scored:
        token_freqs = [
            counts[token] for token in [*split_words(texts[row.doc_id]), None]
        ]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_freqs),
            sum(map(bool, token_freqs)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in token_freqs)
        )
        assert row.held_out == (row.doc_id in (1, 2))
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored}
    assert bits_per_byte[1] < 2.5 and bits_per_byte[2] > 8


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(
        documents(spark, [(1, "ab c")]), F.lit(True), depth=3
    ).collect()
    assert (row.bits_per_byte, row.n_known, row.train_tokens, row.base_score) == (
        pytest.approx(8),
        0,
        0,
        0,
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, [])).collect() == []
