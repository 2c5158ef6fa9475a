"""Compare the conversation prefix trie with a nested-dictionary reference. All turns are synthetic."""

import pytest

from holdfast.llm.jobs import trie_summary
from holdfast.llm.prefix_trie import prefix_trie
from tests.llm.corpus import generate_text
from tests.llm.dialogues import (
    make_conversations_df,
    create_conv_ids_df,
    group_turns_by_conversation,
    generate_random_turns,
    sha256,
    build_expected_trie_rows,
)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: row[:2])


def build_expected_summary(conversations, num_columns=8) -> list[tuple]:
    return sorted(
        (row[:num_columns] for row in build_expected_trie_rows(conversations)),
        key=lambda row: row[:2],
    )


def test_summary_matches_hand_computed_example(spark):
    texts_by_conv_id = {
        3: ["a b", "c"],
        5: ["a b", "c"],
        7: ["a b"],
        9: ["a b", "d e f"],
        11: ["z"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in texts_by_conv_id.items()
        for turn, text in enumerate(texts)
    ]
    assert rows_of(
        trie_summary(
            make_conversations_df(spark, rows), create_conv_ids_df(spark, 1, 3)
        )
    ) == [
        (1, 0, None, 6, 2, 3, 7, sha256("1")),
        (3, 1, 1, 4, 2, 2, 7, sha256("7")),
        (3, 2, 3, 2, 0, 1, 1, sha256("3,5")),
        (9, 2, 3, 1, 0, 1, 0, sha256("9")),
        (11, 1, 1, 1, 0, 1, 0, sha256("11")),
    ]


@pytest.mark.parametrize(("block_turns", "segment_bits"), [(1, 8), (3, 1)])
def test_trie_is_independent_of_block_and_segment_size(
    spark, as_on_a_cluster, block_turns, segment_bits
):
    rows = generate_random_turns(
        block_turns, 400, 14, ["user"], ["one", "one", "one", "one", "two words", None]
    )
    nodes_df, members_df = prefix_trie(
        make_conversations_df(spark, rows), None, block_turns, segment_bits
    )
    conversations = group_turns_by_conversation(rows)
    assert rows_of(nodes_df.drop("ending")) == build_expected_summary(conversations, 7)
    depths_df = members_df.join(nodes_df.select("ending", "depth"), "ending").select(
        "conv_id", "depth"
    )
    assert dict(depths_df.collect()) == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


def test_handles_edge_cases_long_conversations_and_many_duplicates(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        *[
            (conv_id, turn, "user", f"line {turn}")
            for conv_id, n in ((1, 3000), (2, 2999), (3, 1500))
            for turn in range(n)
        ],
        (3, 2000, "user", "another way"),
        *[(i * 997, 0, "user", "the same") for i in range(10, 900)],
        *[
            (conv_id, turn, role, text)
            for conv_id in (4, 5)
            for turn, role, text in [(None, None, None), (0, "", " \t")] * 2
        ],
        *[
            (conv_id, 2**63 - 1, "assistant", long_text)
            for conv_id in (-(2**63), 2**63 - 1)
        ],
        (6, 0, "user", "b"),
        (6, 0, "assistant", "a"),
        (7, 5, "assistant", "a"),
        (8, 0, "assistan", "ta"),
        (None, 0, "user", "in no conversation"),
    ]
    summary_df = trie_summary(
        make_conversations_df(spark, rows), create_conv_ids_df(spark, None, 9, 9)
    )
    assert rows_of(summary_df) == build_expected_summary(
        group_turns_by_conversation(rows) | {9: []}
    )


def test_turn_number_ties_are_broken_by_content(spark):
    texts = [f"line {i % 30}" for i in range(50)]
    rows = [(1, 0, "user", text) for text in texts] + [
        (2, 7, "user", text) for text in reversed(texts)
    ]
    assert [
        row.n_convs
        for row in prefix_trie(
            make_conversations_df(spark, rows), segment_bits=2
        ).nodes.collect()
    ] == [2] * 51


def test_empty_input_yields_at_most_a_root_node(spark):
    assert trie_summary(make_conversations_df(spark, [])).collect() == []
    assert rows_of(
        trie_summary(make_conversations_df(spark, []), create_conv_ids_df(spark, 4))
    ) == build_expected_summary({4: []})
