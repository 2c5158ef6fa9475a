"""Tests comparing conversation repair with an exhaustive search of edit sequences. All turns are synthetic."""

import itertools
import re
from collections import Counter

import pytest

from holdfast.llm.conversation_repair import repair_conversations
from holdfast.llm.jobs import repair_summary
from holdfast.llm.repair_automaton import END, START, EditCosts, SuffixAutomaton
from holdfast.llm.turns import normalize_turns, with_segments
from tests.llm.corpus import generate_text
from tests.llm.dialogues import (
    find_optimal_repair,
    make_conversations_df,
    create_conv_ids_df,
    group_turns_by_conversation,
    generate_random_turns,
    build_expected_repair_row,
    sha256,
)
from tests.support import get_executed_plan

ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "unknown", None]
TEXTS = [
    *(f"Line {i}." for i in range(30)),
    "Why? \n",
    "No!",
    "cut off",
    "also. cut ",
    "",
    " \x0b",
    None,
]


def test_automaton_solves_all_short_signatures_with_one_node_per_suffix():
    signatures = [
        "".join(letters)
        for n in range(5)
        for letters in itertools.product("suaoUA-", repeat=n)
    ]
    automaton = SuffixAutomaton(EditCosts())
    for reversed_signature in sorted(signatures):
        repair = automaton.solve(END, reversed_signature)[START]
        texts = [
            "" if c == "-" else f"{n}" + "." * c.islower()
            for n, c in enumerate(reversed_signature[::-1])
        ]
        rows = [
            (0, letter.lower(), text)
            for letter, text in zip(reversed_signature[::-1], texts, strict=True)
        ]
        assert (repair.cost, repair.audit()) == find_optimal_repair(rows)[:2]
    assert automaton.nodes_made == len(signatures) - 1


def test_repair_summary_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Hi."),
        (1, 5, "user", "And th"),
        (1, 6, "assistant", " "),
    ]
    digest = sha256("system:Be brief.\nuser:Hello?\nassistant:Hi.")
    assert sorted(
        map(
            tuple,
            repair_summary(
                make_conversations_df(spark, rows), create_conv_ids_df(spark, 1, 2)
            ).collect(),
        )
    ) == [
        (1, 2, 1, 1, 1, 3, 7, "KKDRDD", digest),
        (2, 0, 0, 0, 0, 0, 0, "", sha256("")),
    ]


@pytest.mark.parametrize("segment_bits", [1, 3])
def test_repairs_are_independent_of_segment_size(spark, as_on_a_cluster, segment_bits):
    rows = generate_random_turns(segment_bits, 300, 12, ROLES, TEXTS)
    rows += [
        (-99, turn, ROLES[n % 8], TEXTS[n * n % 37])
        for turn in (None, 3)
        for n in range(70)
    ]
    report_df, turns_df = repair_conversations(
        make_conversations_df(spark, rows), segment_bits=segment_bits
    )
    conversations = group_turns_by_conversation(rows)
    assert sorted(map(tuple, report_df.collect())) == sorted(
        build_expected_repair_row(*item)[:-1] for item in conversations.items()
    )
    expected = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(find_optimal_repair(turns)[2])
    ]
    assert sorted(
        map(tuple, turns_df.select("conv_id", "turn", "role", "text").collect())
    ) == sorted(expected)


def test_segment_size_is_bounded_when_turn_numbers_are_null(spark):
    rows = [(1, None, "user", f"Line {i}." if i % 2 else "A copy.") for i in range(500)]
    actual = with_segments(
        normalize_turns(make_conversations_df(spark, rows)), ["role", "text"], bits=3
    ).collect()
    assert max(Counter(row.segment for row in actual).values()) == 8
    assert [
        text for _, text in sorted((row.segment, row.text) for row in actual)
    ] == sorted(row[3] for row in rows)


def test_repair_and_hashing_shuffle_text_once(spark):
    plan = get_executed_plan(
        repair_summary(make_conversations_df(spark, [(1, 0, "user", "A.")]))
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning.*segment", plan)) == 2
    ), "one for the rows, one for their edits"


def test_inserts_missing_turns_when_insert_cost_is_low(spark):
    rows = [
        (1, 0, "assistant", "A."),
        (1, 2, "assistant", "B."),
        (1, 4, "user", "C."),
        (2, 0, "system", "S."),
    ]
    report_df, turns_df = repair_conversations(
        make_conversations_df(spark, rows), None, EditCosts(9, 9, 1), segment_bits=1
    )
    assert sorted(map(tuple, report_df.select("cost", "audit").collect())) == [
        (2, "KII"),
        (3, "IKIKKI"),
    ]
    lines = [
        f"{row.role[0]}:{row.text}"
        for row in turns_df.orderBy("conv_id", "turn").collect()
    ]
    assert lines == ["u:", "a:A.", "u:", "a:B.", "u:C.", "a:", "s:S.", "u:", "a:"]


def test_handles_edge_case_rows_long_conversation_and_many_duplicates(spark):
    rows = [
        *[
            (1, 9 * turn, ROLES[turn * turn % 7], f"Line {turn % 190}.")
            for turn in range(200)
        ],
        *[
            (conv_id, turn, role, "Same.")
            for conv_id in range(100, 700)
            for turn, role in enumerate(["user", "assistant"])
        ],
        *[
            (2, None, role, text)
            for role in ("user", "assistant", None)
            for text in ("B.", "A.", None)
        ]
        * 2,
        (3, 0, "user", generate_text(1, 200_000) + "." + " " * 50_000),
        (3, 0, "assistant", "Ünï \U0001f600?"),
        (3, 1, "assistant", "Yes."),
        (None, 0, "user", "In no conversation."),
    ]
    summary_df = repair_summary(
        make_conversations_df(spark, rows), create_conv_ids_df(spark, None, 4)
    )
    expected = [
        build_expected_repair_row(*item)
        for item in (group_turns_by_conversation(rows) | {4: []}).items()
    ]
    assert sorted(map(tuple, summary_df.collect())) == sorted(expected)


def test_handles_empty_input_and_gap_count_overflow(spark):
    assert repair_summary(make_conversations_df(spark, [])).collect() == []
    rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    report = repair_conversations(make_conversations_df(spark, rows)).report.first()
    assert (report.gaps, report.audit) == (None, "KK")
