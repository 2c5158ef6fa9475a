"""Tests comparing the q-gram filter with full alignment. Benchmark items and their corrupted copies are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import contamination
from holdfast.llm.contamination import (
    MatchSettings,
    PassageIndex,
    find_benchmark_matches,
    flag_contaminated,
    fold,
)
from holdfast.llm.jobs import benchmark_contamination
from holdfast.sources.readers import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def fewest_edits(passage, text):
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def min_substring_edit_distance(item, text):
    """Return the lowest edit distance over item substrings of 80+ characters with at most 10% edits, or None."""
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros((len(item), len(text) + 1), int)
    distances = []
    for size in range(1, len(item) + 1):
        last_chars = np.array(list(item[size - 1 :]))[:, None]
        next_costs = costs[: len(last_chars)] + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[: len(last_chars), :-1] + (chars != last_chars)
        )
        costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
        if size >= 80 and costs.min() <= size // 10:
            distances.append(costs.min())
    return min(distances, default=None)


def apply_random_edits(text, num_edits, rng):
    edit_ops = rng.choice([[(0, "#")], [(1, "")], [(0, "#"), (1, ""), (1, "#")]])
    for _ in range(num_edits):
        pos, (num_removed, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:pos] + inserted + text[pos + num_removed :]
    return text


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "item_id bigint, text string")
    )


@pytest.mark.parametrize(
    ("error_rate", "hits_at_once"), [(0.1, 1 << 20), (0.1, 50), (0.2, 1 << 20)]
)
def test_qgram_filter_is_lossless_and_banded_edit_distance_is_exact(
    monkeypatch, error_rate, hits_at_once
):
    monkeypatch.setattr(contamination, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(6)
    settings = MatchSettings(error_rate=error_rate)
    passages = [
        generate_text(length, 60)[:length] for length in (24, 30, 57, 100, 128)
    ] + ["ab" * 40]
    texts = []
    for i in range(120):
        passage = rng.choice(passages)
        corrupted = apply_random_edits(
            passage, max(0, settings.budget(len(passage)) + rng.randint(-2, 2)), rng
        )
        texts.append(
            generate_text(1000 + i, i % 3) + corrupted + generate_text(2000 + i, i % 2)
        )

    q = int(
        settings.gram_length(np.array([len(passage) for passage in passages])).min()
    )
    actual = {}
    for columns in PassageIndex(passages, settings, q).search(texts):
        for text, passage, edits in zip(*columns, strict=True):
            actual[text, passage] = min(edits, actual.get((text, passage), edits))
    distances = {
        (t, p): fewest_edits(passage, text)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= settings.budget(len(passages[pair[1]]))
    }
    assert 50 < len(actual) < 120


def test_finds_full_partial_and_reformatted_items_across_blocks(spark):
    short_item = generate_text(1, 9)
    long_item = generate_text(2, 200)
    items = [
        (1, short_item),
        (2, long_item),
        (2, long_item),
        (None, short_item),
        (3, "ba"),
        (4, None),
        (5, ""),
    ]
    rows = [
        (10, f"{generate_text(10, 30)} {short_item.upper().replace(' ', ' \n')}"),
        (11, f"{long_item[300:520]} {generate_text(11, 30)}"),
        (12, long_item[:60] + generate_text(12, 30)),
        (13, short_item[:20] + "#" + short_item[21:]),
    ]
    actual = find_benchmark_matches(
        documents(spark, rows), benchmark(spark, items), block_size=15
    ).collect()
    expected = [(10, 1, 0), (10, None, 0), (11, 2, 0), (13, 1, 1), (13, None, 1)]
    expected += [
        (doc_id, 3, 0) for doc_id, text in rows if "ba" in text.lower().split()
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_short_items_require_exact_whole_word_match(spark):
    items = [(1, "Who wrote Don Quixote?"), (2, "capital of Peru"), (3, " \n")]
    texts = [
        "“WHO wrote\nDon Quixote?”Nobody.",
        "Who wrote Don Quijote?",
        "capital of Peru",
        "the capital of Perugia",
    ]
    actual = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    ).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 0), (2, 2, 0)]


def test_finds_partial_quote_at_every_offset(spark):
    item = generate_text(3, 200)[:700].strip()
    quotes = [
        item[start : start + size]
        for size in (80, 137)
        for start in range(len(item) - size + 1)
    ]
    rows = [
        (
            n,
            f"{generate_text(1000 + n, n % 3)} <{quote}> {generate_text(3000 + n, n % 2)}",
        )
        for n, quote in enumerate(quotes)
    ]
    actual = find_benchmark_matches(
        documents(spark, rows), benchmark(spark, [(1, item)])
    ).collect()
    assert sorted(map(tuple, actual)) == [(doc_id, 1, 0) for doc_id, _ in rows]


def test_partial_quote_edit_distances_match_brute_force(spark):
    rng = random.Random(8)
    item = generate_text(4, 100)[:200].strip()
    texts = [item[:58] + "#" * 12 + item[70:128]]
    for _ in range(60):
        quote = item[rng.randrange(120) :][: rng.randint(70, 170)]
        texts.append(
            fold(apply_random_edits(quote, len(quote) // 10 + rng.randint(-2, 5), rng))
        )
    result_df = flag_contaminated(
        documents(spark, list(enumerate(texts))), benchmark(spark, [(1, item)])
    )
    expected = [min_substring_edit_distance(item, text) for text in texts]
    assert [
        row.fewest_edits for row in result_df.orderBy("doc_id").collect()
    ] == expected
    assert expected[0] == 12 and None in expected


def test_handles_edge_case_rows_and_empty_inputs(spark):
    items_df = benchmark(spark, [(1, EDGE_CASE_ROWS[-1][1][-100:]), (2, "x" * 200)])
    actual = flag_contaminated(documents(spark, EDGE_CASE_ROWS), items_df).collect()
    expected = [
        (i, True, 1, 0) if i in (-9006, 2**62) else (i, False, 0, None)
        for i, _ in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert flag_contaminated(documents(spark, []), items_df).collect() == []
    assert (
        find_benchmark_matches(
            documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
        ).collect()
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, small):
    items = [
        fold(text)
        for _, text in read_sample_rows(small, "benchmark", ("item_id", "text"))
    ]
    texts = {doc_id: fold(text) for doc_id, text in read_sample_rows(small)}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_df = benchmark_contamination(spark, small).filter("contaminated")
    assert expected_ids and {row.doc_id for row in flagged_df.collect()} == expected_ids
