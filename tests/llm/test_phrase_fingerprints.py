"""Compare Lempel-Ziv phrases with a reference parser, and fingerprint similarity with exact Jaccard similarity."""

from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.phrase_fingerprints import (
    FINGERPRINT_SIZE,
    fingerprint,
    fingerprint_similarity,
    phrase_ends,
)
from holdfast.sources.readers import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def extract_reference_phrases(text):
    data = (text or "").encode()
    phrases = set()
    start = 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


@given(st.text("ab\x00é", max_size=80))
def test_trie_phrases_match_reference_parser(text):
    data = text.encode()
    assert sorted(
        data[start:end] for start, end in pairwise([0, *phrase_ends(data)])
    ) == sorted(extract_reference_phrases(text))


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    long_text = generate_text(1, 3000)
    pairs = [
        ("abababc", "ababd"),
        ("x", ""),
        (long_text, long_text),
        (long_text, generate_text(1, 2200)),
        (long_text, generate_text(2, 3000)),
    ]
    df = create_local_dataframe(spark, [*pairs, ("", None)], "a string, b string")
    *actual, empty_similarity = [
        row[0]
        for row in df.select(
            fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    expected = [
        len(extract_reference_phrases(a) & extract_reference_phrases(b))
        / len(extract_reference_phrases(a) | extract_reference_phrases(b))
        for a, b in pairs
    ]
    assert (
        actual[:3] == expected[:3]
        and actual == pytest.approx(expected, abs=0.12)
        and empty_similarity == 1
    )
    assert (
        df.select(
            fingerprint_similarity(
                F.expr("CAST(NULL AS array<int>)"), F.expr("array(1)")
            )
        ).first()[0]
        is None
    )


def test_fingerprint_handles_edge_cases_and_empty_input(spark):
    fingerprints = [
        row[0]
        for row in documents(spark, EDGE_CASE_ROWS)
        .select(fingerprint("text"))
        .collect()
    ]
    assert list(map(len, fingerprints)) == [
        min(FINGERPRINT_SIZE, len(extract_reference_phrases(text)))
        for _, text in EDGE_CASE_ROWS
    ]
    assert (
        all(hashes == sorted(set(hashes)) for hashes in fingerprints)
        and fingerprints[4] == fingerprints[5]
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []
