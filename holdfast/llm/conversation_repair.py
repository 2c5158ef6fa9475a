"""Repair conversations so that each has an optional system turn followed by user/assistant turn pairs.

Each conversation is reduced to a signature of roles and faults. Signatures are deduplicated across the table, sorted
by suffix and solved with an automaton that shares common suffixes (:mod:`holdfast.llm.repair_automaton`), so solving
scales with the number of distinct signatures rather than conversations. In a multi-segment conversation, each segment
is solved for every pair of entry and exit grammar states, and only those costs are combined to find the best path.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, with_columns, case_when, literal
from holdfast.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from holdfast.llm.repair_automaton import (
    END,
    START,
    UNREACHABLE_COST,
    EditCosts,
    SuffixAutomaton,
    find_min_cost_path,
)
from holdfast.llm.turns import (
    WHITESPACE_CHARS,
    SEGMENT_KEYS,
    SEGMENT_BITS,
    conversation_ids,
    normalize_turns,
    with_segments,
)
from holdfast.sources.workspace import stash

FAULTS = ("blank", "duplicate", "truncated")

_SEGMENT_WINDOW = "OVER (PARTITION BY conv_id, segment ORDER BY turn, role, text)"
_CONVERSATION_WINDOW = "OVER (PARTITION BY conv_id ORDER BY segment)"
_TRAILING_WHITESPACE = literal(" \t\n\x0b\x0c\r")


class RepairResult(NamedTuple):
    """A ``report`` with one row per conversation, and the repaired ``turns``."""

    report: DataFrame
    turns: DataFrame


def _with_segment_row_numbers(turns_df: DataFrame, segment_bits: int) -> DataFrame:
    """Normalize turns and add ``segment`` and the zero-based row ``number`` within each segment."""
    return with_columns(
        with_segments(normalize_turns(turns_df), ["role", "text"], segment_bits),
        number=f"row_number() {_SEGMENT_WINDOW} - 1",
    )


def _ordered_concat(order: str, value: str) -> str:
    return f"array_join(sort_array(collect_list(struct({order}, {value} AS value))).value, '')"


def _segments(numbered_df: DataFrame) -> DataFrame:
    """Aggregate turns into one row per segment with its reversed signature, counts and ``first``/``last`` flags."""
    features_df = numbered_df.selectExpr(
        *SEGMENT_KEYS,
        "number",
        "turn",
        "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial",
        f"NOT regexp_like(text, {literal(f'[^{WHITESPACE_CHARS}]')}) AS blank",
        f"right(trim(TRAILING {_TRAILING_WHITESPACE} FROM text), 1) NOT IN ('.', '!', '?') AS unfinished",
        "xxhash64(1, role, text) AS high",
        "xxhash64(2, role, text) AS low",
    )
    features_df = stash(features_df)
    first_seen_df = aggregate(
        features_df, ["conv_id", "high", "low"], place="min(struct(segment, number))"
    )
    first_seen_df = first_seen_df.selectExpr("conv_id", "place.*", "true AS original")
    fault_conditions = dict(
        zip(FAULTS, ["blank", "isnull(original)", "unfinished"], strict=True)
    )
    classified_df = with_columns(
        features_df.join(
            first_seen_df.hint("merge"), [*SEGMENT_KEYS, "number"], "left"
        ),
        fault=case_when(fault_conditions),
    )
    symbol_expr = "CASE WHEN isnull(fault) THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '-' END"
    segments_df = aggregate(
        classified_df,
        SEGMENT_KEYS,
        backwards=_ordered_concat("-number", symbol_expr),
        initials=_ordered_concat("number", "initial"),
        lowest="min(turn)",
        highest="max(turn)",
        numbered="size(collect_set(turn))",
        **{fault: f"count_if(fault = {literal(fault)})" for fault in FAULTS},
    )
    segments_df = with_columns(
        segments_df,
        initials=f"concat(lag(right(initials, 1), 1, '') {_CONVERSATION_WINDOW}, initials)",
        numbered=f"numbered - if(lowest = lag(highest) {_CONVERSATION_WINDOW}, 1, 0)",
        first=f"isnull(lag(segment) {_CONVERSATION_WINDOW})",
        last=f"isnull(lead(segment) {_CONVERSATION_WINDOW})",
    )
    illegal_count_expr = (
        "length(initials) - 1 - regexp_count(initials, '[sa](?=u)|u(?=a)')"
    )
    return stash(with_columns(segments_df, illegal=illegal_count_expr).drop("initials"))


def _compute_segment_options(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the minimum ``cost`` and its ``audit`` for each segment and feasible (``entry``, ``goal``) state pair."""

    def solve_signatures(batches: Batches) -> Iterator[Columns]:
        automaton = SuffixAutomaton(costs)
        for batch in batches:
            solutions = map(
                automaton.solve,
                batch["goal"].to_pylist(),
                batch["backwards"].to_pylist(),
            )
            yield *batch.columns, [
                [(path.cost, path.audit()) for path in paths] for paths in solutions
            ]

    # A few signatures dominate, so salt the join key to avoid skew and replicate each solution to the salts in use.
    num_salts = segments_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted_df = with_columns(
        segments_df.select(*SEGMENT_KEYS, "backwards", "first", "last"),
        salt=f"pmod(xxhash64(conv_id, segment), {num_salts})",
        goal=f"explode(if(last, array({END}), sequence(0, {END - 1})))",
    )
    signatures_df = stash(
        aggregate(salted_df, ["goal", "backwards"], salts="collect_set(salt)")
    )
    sorted_df = signatures_df.repartitionByRange(
        "goal", "backwards"
    ).sortWithinPartitions("goal", "backwards")
    schema = "goal int, backwards string, salts array<bigint>, ways array<struct<cost: bigint, audit: string>>"
    solutions_df = with_columns(
        map_batches(sorted_df, solve_signatures, schema), salt="explode(salts)"
    )
    options_df = salted_df.join(
        solutions_df.hint("merge"), ["goal", "backwards", "salt"]
    ).selectExpr(
        *SEGMENT_KEYS,
        "first",
        "first AND last AS whole",
        "goal",
        "posexplode(ways) AS (entry, way)",
    )
    feasible_df = options_df.filter(
        f"way.cost < {UNREACHABLE_COST} AND (entry = {START} OR NOT first)"
    )
    return stash(feasible_df.select(*SEGMENT_KEYS, "whole", "entry", "goal", "way.*"))


def _select_best_options(options_df: DataFrame) -> DataFrame:
    """Select the option for each segment that lies on its conversation's minimum-cost path."""

    def find_best_paths(batches: Batches) -> Iterator[Columns]:
        for group in rebatch_by_group(batches, ["conv_id"]):
            yield group["conv_id"], group["segment"], *zip(
                *find_min_cost_path(group["options"].to_pylist()), strict=True
            )

    multi_segment_df = options_df.filter("NOT whole")
    options_expr = "sort_array(collect_list(struct(audit, array(entry, goal, cost) AS option))).option"
    sorted_df = (
        aggregate(multi_segment_df, SEGMENT_KEYS, options=options_expr)
        .repartition("conv_id")
        .sortWithinPartitions(*SEGMENT_KEYS)
    )
    states_df = map_batches(
        sorted_df,
        find_best_paths,
        f"{multi_segment_df.select(*SEGMENT_KEYS).schema.toNullable().toDDL()}, entry int, goal int",
    )
    return stash(
        options_df.filter("whole").unionByName(
            multi_segment_df.join(states_df.hint("merge"), states_df.columns)
        )
    )


def _build_report(
    segments_df: DataFrame,
    best_options_df: DataFrame,
    conversations_df: DataFrame | None,
) -> DataFrame:
    combined_df = segments_df.unionByName(best_options_df, allowMissingColumns=True)
    if conversations_df is not None:
        combined_df = combined_df.unionByName(
            conversation_ids(conversations_df), allowMissingColumns=True
        )
    turn_span_expr = "CAST(max(highest) AS decimal(20, 0)) - min(lowest) + 1"
    return aggregate(
        combined_df,
        ["conv_id"],
        gaps=f"try_cast(coalesce({turn_span_expr} - sum(numbered), 0) AS bigint)",
        **{
            metric: f"coalesce(sum({metric}), 0)"
            for metric in (*FAULTS, "illegal", "cost")
        },
        audit=_ordered_concat("segment", "audit"),
    )


def _apply_edits(turns_df: DataFrame, best_options_df: DataFrame) -> DataFrame:
    """Apply each segment's edit script (``audit``) to its turns.

    User/assistant pairs align with the end of a repaired conversation, so a turn's position determines its role.
    """
    edit_plans_df = with_columns(
        best_options_df, n="length(replace(audit, 'D'))"
    ).selectExpr(
        *SEGMENT_KEYS,
        "whole",
        "regexp_extract_all(audit, 'I*[DKR](I+$)?', 0) AS edits",
        f"sum(n) {_CONVERSATION_WINDOW} - n AS n_before",
        "sum(n) OVER (PARTITION BY conv_id) AS n_turns",
    )
    turns_df = with_columns(
        turns_df.join(edit_plans_df.hint("merge"), SEGMENT_KEYS),
        edits="replace(edits[number], 'D')",
    )
    running_count_expr = (
        "sum(length(edits)) OVER (PARTITION BY conv_id, segment ORDER BY number)"
    )
    turns_df = with_columns(
        turns_df, n_before=f"n_before + {running_count_expr} - length(edits)"
    )
    turns_df = turns_df.selectExpr(
        "*", "posexplode(regexp_extract_all(edits, '.', 0)) AS (nth, edit)"
    )
    return turns_df.selectExpr(
        "conv_id",
        "n_before + nth AS turn",
        "if(edit = 'K', role, if((n_turns - n_before - nth) % 2 = 0, 'user', 'assistant')) AS role",
        "if(edit = 'I', '', text) AS text",
        "edit",
        "segment",
        "whole",
    )


def repair_conversations(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    segment_bits: int = SEGMENT_BITS,
) -> RepairResult:
    """Detect faults in each conversation and apply minimum-cost edits so its role initials match ``(s?(ua)+)?``.

    Each row is assigned the first fault that applies: ``blank`` (empty or whitespace only), ``duplicate`` (same role
    and text as an earlier turn, by 128-bit hash) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). The edits
    are keep (K), reassign the role to user or assistant (R), delete (D) and insert an empty turn at any position (I).
    Blank and duplicate rows are always deleted.

    The report contains the three fault counts, ``gaps`` (missing numbers between the first and last turn; null on
    bigint overflow), ``illegal`` (role transitions other than su, ua or au), ``cost`` and ``audit`` (the edit script,
    one letter per edit). Cost ties go to the first script in ASCII order. Repaired turns are numbered from 0 and
    include their ``edit``, their source ``segment`` and ``whole``, which is true for single-segment conversations.

    ``conversations_df`` may supply additional ``conv_id`` values; those without turns get zeros and an empty audit.
    Rows are ordered by ``turn`` (nulls first), then role and text, so a repeated row counts as a duplicate. A null
    role or text is treated as empty, and rows with a null ``conv_id`` are dropped. A very long text is sorted as a
    single row and is never sent to Python. Other columns are ignored, and empty input returns empty results.
    """
    numbered_df = _with_segment_row_numbers(turns_df, segment_bits)
    segments_df = _segments(numbered_df)
    best_options_df = _select_best_options(_compute_segment_options(segments_df, costs))
    return RepairResult(
        _build_report(segments_df, best_options_df, conversations_df),
        _apply_edits(numbered_df, best_options_df),
    )
