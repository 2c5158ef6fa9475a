"""Tests for Gear content-defined chunking and removal of repeated passages at their exact boundaries."""

import random
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.batches import select_id_and_text
from holdfast.llm.repeated_passages import (
    GEAR_TABLE,
    ChunkingSettings,
    _find_repeats,
    chunk_texts,
    remove_repeated_passages,
    gear_hashes,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    make_texts,
)


def count_words_in_repeated_windows(rows):
    """Count, per document, the words covered by a 50-word window that also occurs in a document with a lower ID."""
    first_doc_by_window, counts = {}, {}
    for doc_id, text in sorted(rows):
        words = text.split()
        is_repeated = np.zeros(len(words), bool)
        for start in range(len(words) - 49):
            is_repeated[start : start + 50] |= (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + 50]), doc_id
                )
                < doc_id
            )
        counts[doc_id] = is_repeated.sum()
    return counts


def words_cut(spark, rows):
    return dict(
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "words_cut")
        .collect()
    )


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(generate_text(1, 40).encode(), np.uint8)
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(data).tolist() == expected[1:]


def test_chunks_cover_all_words_and_are_stable_under_shifts_and_batching():
    text = generate_text(1, 2000)
    _, _, _, word_counts, digests = chunk_texts(make_texts(text), 4)
    assert (
        word_counts.sum() == 2000
        and word_counts[1:-1].min() > 4
        and 8 < word_counts.mean() < 10
    )
    shifted_digests = chunk_texts(
        make_texts(f"new start {text[:5000]}inserted {text[5000:]}"), 4
    )[-1]
    assert len(set(digests) - set(shifted_digests)) <= 5
    text_indices, *_, batch_digests = chunk_texts(
        make_texts("before", "", text, "after"), 4
    )
    assert batch_digests[text_indices == 2].tolist() == digests.tolist()


def test_removes_repeats_at_exact_boundaries_and_keeps_first_occurrence(
    spark, as_on_a_cluster
):
    rng = random.Random(4)
    passages = [
        generate_text(5000 + i, length)
        for i, length in enumerate([30, 49, 3000, *range(50, 90)])
    ]
    rows, expected, seen = [], [], set()
    for doc_id in range(400):
        passage = passages[3] if doc_id % 3 == 0 else rng.choice(passages)
        prefix = f"{generate_text(doc_id, 20)} ({doc_id})"
        suffix = f"[{doc_id}] {generate_text(1000 + doc_id, 20)}"
        rows.append((doc_id, f"{prefix} {passage}\n{suffix}"))
        length = len(passage.split())
        should_remove = passage in seen and length >= 50
        expected.append(
            (doc_id, f"{prefix}\n{suffix}", 1, length)
            if should_remove
            else (*rows[-1], 0, 0)
        )
        seen.add(passage)
    assert (
        sorted(
            map(
                tuple,
                remove_repeated_passages(
                    documents(spark, rows[::-1]).repartition(5)
                ).collect(),
            )
        )
        == expected
    )


def test_periodic_text_matches_reference_across_lengths_and_offsets(spark):
    rng, rows = random.Random(5), []
    for length in (30, 49, 50, 55, 51, 75, 400, 52, 99, 49):
        for pattern in ("la", "hey ho", "one two three", "fee fi fo fum"):
            doc_id = len(rows)
            words = (pattern.split() * 500)[rng.randrange(4) :][:length]
            rows.append(
                (
                    doc_id,
                    f"{generate_text(doc_id, 9)} ({doc_id}) {' '.join(words)} [{doc_id}]",
                )
            )
    assert words_cut(spark, rows) == count_words_in_repeated_windows(rows)


def test_removes_repeat_when_earlier_near_duplicate_shares_most_chunks(spark):
    rows = []
    for seed in range(40):
        words = generate_text(seed, 70).split()
        edited = [*words[:35], "edited", *words[36:]]
        rows += [
            (3 * seed + i, " ".join(version))
            for i, version in enumerate([edited, words, words])
        ]
    assert words_cut(spark, rows) == {
        doc_id: 70 * (doc_id % 3 == 2) for doc_id, _ in rows
    }


@pytest.mark.parametrize(
    ("length", "excerpts"), [(70, [(0, 45), (25, 70)]), (55, [(0, 49)])]
)
def test_removes_repeat_when_earlier_documents_contain_short_excerpts(
    spark, length, excerpts
):
    rows, expected = [], {}
    for seed in range(40):
        words = generate_text(seed, length).split()
        for i, (start, end) in enumerate([*excerpts, *[(0, length)] * 3]):
            expected[len(rows)] = length * (i > len(excerpts))
            rows.append((len(rows), " ".join(words[start:end])))
    assert words_cut(spark, rows) == expected


def test_concatenated_excerpts_match_sliding_window_reference(spark):
    rng, rows = random.Random(7), []
    sources = [
        generate_text(1, 300).split(),
        rng.choices("abc", k=300),
        *(generate_text(n, n).split() * 60 for n in range(2, 9)),
    ]
    for doc_id in range(400):
        words = []
        for source in rng.choices(sources, k=3):
            words += source[rng.randrange(len(source)) :][: rng.randint(30, 56)]
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n\n", "\t "]) for word in words),
            )
        )
    assert words_cut(spark, rows) == count_words_in_repeated_windows(rows)


@pytest.mark.parametrize("tasks", [1, 23])
def test_near_duplicates_and_shifted_excerpts_match_reference_across_partition_counts(
    spark, tasks
):
    rng = random.Random(9)
    source = generate_text(9, 400).split()
    rows = []
    for doc_id in range(120):
        words = source[rng.choice([0, 0, 7, 130]) :][: rng.choice([51, 60, 400])]
        words[rng.choice([0, 25, 50, -1])] = rng.choice(["x", "y", f"edit{doc_id}"])
        rows.append((doc_id, " ".join(words)))
    result_df = remove_repeated_passages(
        documents(spark, rows).repartition(tasks)
    ).select("doc_id", "words_cut")
    assert dict(result_df.collect()) == count_words_in_repeated_windows(rows)


def test_long_passage_is_matched_by_chunk_digests(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 70)} {generate_text(0, 3000)} {generate_text(-doc_id - 9, 70)}",
        )
        for doc_id in (1, 2)
    ]
    (repeats,) = _find_repeats(
        select_id_and_text(documents(spark, rows)), ChunkingSettings()
    ).collect()
    assert 100 < len(repeats.stretches) < 300 and len(repeats.windows) < 60


def test_removal_does_not_affect_other_rows_with_same_id(spark):
    rows = [
        (1, generate_text(1, 60)),
        (2, generate_text(1, 60)),
        (2, generate_text(2, 60)),
        (2, None),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [rows[0], (2, ""), (2, ""), rows[2]]


def test_sample_data_matches_sliding_window_reference(spark, small):
    rows = read_sample_rows(small)
    assert words_cut(spark, rows) == count_words_in_repeated_windows(rows)


def test_handles_duplicates_text_boundaries_and_edge_cases(spark):
    passage = generate_text(1, 60)
    cases = [
        (1, f"{passage} and {passage}", f"{passage} and {passage}", 0, 0),
        (2, passage.replace(" ", "\n"), "", 1, 60),
        (3, f"{passage} mine {passage}\n", "mine", 2, 120),
        (None, passage, passage, 0, 0),
        (5, "first" + " la" * 200, "first" + " la" * 200, 0, 0),
        (6, "and second" + " la" * 70, "and second", 1, 70),
        *[(4, generate_text(2, 60), generate_text(2, 60), 0, 0)] * 2,
        *((doc_id, text, text or "", 0, 0) for doc_id, text in EDGE_CASE_ROWS),
    ]
    actual = remove_repeated_passages(
        documents(spark, [case[:2] for case in cases]), keep=["carried", "start"]
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (case[0], *case[2:], "clash", "clash") for case in cases
    )


def test_handles_empty_input_and_rejects_conflicting_keep_column(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="text"):
        remove_repeated_passages(documents(spark, []), keep=["text"])
