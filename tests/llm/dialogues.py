"""Synthetic test conversations and brute-force reference implementations of the trie and conversation repair."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.readers import create_local_dataframe
from tests.llm.corpus import split_words

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "segment position depth level path start number words high low salt first last cost audit goal edit".split()


def make_conversations_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (conv_id, turn, role, text) rows, with extra columns to test for name collisions."""
    df = create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMNS))


def create_conv_ids_df(spark: SparkSession, *ids: int | None) -> DataFrame:
    return create_local_dataframe(
        spark, [(conv_id,) for conv_id in ids], "conv_id bigint"
    )


def generate_random_turns(
    seed: int, num_conversations: int, max_turns: int, roles: Sequence, texts: Sequence
) -> list[tuple]:
    """Generate shuffled conversation rows whose turn numbers have gaps and may be negative or null."""
    rng, rows = random.Random(seed), []
    for conv_id in rng.sample(range(-50, 100_000), num_conversations):
        turns = rng.sample([None, *range(-3, 2 * max_turns)], rng.randint(1, max_turns))
        rows += [
            (conv_id, turn, rng.choice(roles), rng.choice(texts)) for turn in turns
        ]
    rng.shuffle(rows)
    return rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_turns_by_conversation(rows: Iterable[Sequence]) -> dict[int, list[tuple]]:
    """Return sorted (turn, role, text) rows per conversation, replacing null roles and texts with empty strings."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        for key, turns in grouped.items()
    }


def build_expected_trie_rows(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """Build the expected trie summary rows using an in-memory trie of nested dictionaries."""
    root = {
        "depth": 0,
        "words": 0,
        "members": [],
        "ends": [],
        "children": {},
        "parent": None,
    }
    nodes = [root]
    for conv_id in sorted(conversations):
        node = root
        node["members"].append(conv_id)
        for _, role, text in conversations[conv_id]:
            if (role, text) not in node["children"]:
                child_attrs = {
                    "depth": node["depth"] + 1,
                    "words": len(split_words(text)),
                    "parent": node["members"][0],
                }
                nodes.append(child_attrs | {"members": [], "ends": [], "children": {}})
                node["children"][role, text] = nodes[-1]
            node = node["children"][role, text]
            node["members"].append(conv_id)
        node["ends"].append(conv_id)
    rows = set()
    for node in reversed(nodes if conversations else []):
        children, size = node["children"].values(), len(node["members"])
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (size - 1) * node["words"] + sum(
            child["saved"] for child in children
        )
        counts = size, len(children), node["leaves"], node["saved"]
        rows.add(
            (
                node["members"][0],
                node["depth"],
                node["parent"],
                *counts,
                sha256(",".join(map(str, node["ends"]))),
            )
        )
    return rows


def detect_turn_faults(rows: Sequence[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        if not split_words(text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if split_words(text)[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _generate_candidate_edits(row: tuple | None, fault: str | None) -> Iterator[tuple]:
    """Yield each possible next edit as (cost, operation code, number of rows consumed, emitted turns)."""
    yield from ((5, "I", 0, ((role, ""),)) for role in ("user", "assistant"))
    if row:
        yield 2, "D", 1, ()
        if fault in (None, "truncated"):
            penalty = 5 * bool(fault)
            yield penalty, "K", 1, (row[1:],)
            yield from (
                (1 + penalty, "R", 1, ((role, row[2]),))
                for role in ("user", "assistant")
            )


def find_optimal_repair(rows: Sequence[tuple]) -> tuple[int, str, tuple]:
    """Return (cost, audit string, turns) for the minimum-cost edit sequence whose output matches the role regex."""
    faults = detect_turn_faults(rows)

    @cache
    def search(
        position: int, role_codes: str, consecutive_inserts: int
    ) -> tuple | None:
        if consecutive_inserts > 2 or not re.fullmatch("s?(ua)*u?", role_codes):
            return None
        at_end = position == len(rows)
        candidates = (
            [(0, "", ())] if at_end and re.fullmatch("(s?(ua)+)?", role_codes) else []
        )
        for cost, op_code, consumed, emitted in _generate_candidate_edits(
            *((None, None) if at_end else (rows[position], faults[position]))
        ):
            next_codes = role_codes + "".join(role[:1] or "?" for role, _ in emitted)
            if suffix := search(
                position + consumed,
                next_codes.replace("uaua", "ua"),
                0 if consumed else consecutive_inserts + 1,
            ):
                candidates.append(
                    (cost + suffix[0], op_code + suffix[1], emitted + suffix[2])
                )
        return min(candidates, default=None)

    return search(0, "", 0)


def build_expected_repair_row(conv_id: int, rows: Sequence[tuple]) -> tuple:
    """Build the expected repair summary row for a conversation."""
    turns = {turn for turn, _, _ in rows if turn is not None}
    faults = detect_turn_faults(rows)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, repaired = find_optimal_repair(rows)
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        conv_id,
        gaps,
        *fault_counts,
        invalid_transitions,
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired))),
    )
