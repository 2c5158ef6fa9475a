"""Build a trie of shared conversation prefixes by hashing fixed-size blocks of turns.

A node is a distinct prefix of turns. A conversation has one *step* out of each node on its path: its next turn or,
at its last node, an end marker. Steps are grouped into blocks. A block's ``path`` digest covers that block and all
preceding ones, so a single aggregation finds the *branches* (distinct block paths) at every depth.

A branch without siblings contains no fork, so its nodes are derived directly. Only branches with siblings are exploded
into steps and aggregated again to find the turn at which they diverge.

Subtree totals need no tree traversal. A step is *owned* by the lowest ``conv_id`` that contains it, so a conversation
shares its steps up to its fork and owns all later ones. Its contribution to any ancestor node can therefore be
computed per conversation, and these contributions are summed by the same two aggregations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, with_columns, alias_expressions
from holdfast.llm.turns import (
    SEGMENT_KEYS,
    SEGMENT_BITS,
    conversation_ids,
    with_preceding_totals,
    segment_of,
    normalize_turns,
    with_positions,
    word_count,
)
from holdfast.sources.workspace import stash

BLOCK_TURNS = 4

# A digest has two 64-bit halves. A path's digest is the XOR of its step digests, each salted with the step's depth.
_DIGEST_HALVES = ("high", "low")
# Sentinel value for both digest halves of the step that ends a conversation.
_END = "1L"


class Trie(NamedTuple):
    """The trie's ``nodes``, and ``members``, which maps each ``conv_id`` to the ``ending`` key of its terminal node."""

    nodes: DataFrame
    members: DataFrame


def _digest_expr(template: str) -> str:
    """Build the SQL expression for a digest struct by formatting ``template`` once per ``{half}``."""
    return f"struct({', '.join(alias_expressions({half: template.format(half=half) for half in _DIGEST_HALVES}))})"


def _build_blocks(
    turns: DataFrame, conversations: DataFrame | None, size: int, segment_bits: int
) -> DataFrame:
    """Return one row per conversation and ``level``, with the block's ``steps`` and ``start`` and ``path`` digests.

    ``steps.words`` holds the word count of each node's last turn, and is null past the end of the conversation.
    """
    digests = ("xxhash64(1, role, text) AS high", "xxhash64(2, role, text) AS low")
    hashed = stash(
        normalize_turns(turns).selectExpr(
            "conv_id", "turn", "role", *digests, f"{word_count('text')} AS words"
        )
    )
    step_sql = "position, if(position = 0, 0L, NULL), xxhash64(position, high, low), xxhash64(position, low, high)"
    step_parts = with_positions(
        hashed, ["role", *_DIGEST_HALVES], segment_bits
    ).selectExpr(
        "conv_id",
        f"stack(2, {step_sql}, position + 1, words, NULL, NULL) AS (depth, words, high, low)",
    )
    if conversations is not None:
        step_parts = step_parts.union(
            conversation_ids(conversations).selectExpr(
                "conv_id", "0L", "0L", "NULL", "NULL"
            )
        )

    def array_expr(column: str) -> str:
        return f"array({', '.join(f'max(if(depth % {size} = {slot}, {column}, NULL))' for slot in range(size))})"

    blocks = aggregate(
        with_columns(step_parts, level=f"depth div {size}"),
        ["conv_id", "level"],
        steps=f"struct({', '.join(alias_expressions({column: array_expr(column) for column in ('words', *_DIGEST_HALVES)}))})",
        last=f"count(high) < {size}",
        words="coalesce(sum(words), 0)",
        **{
            half: f"coalesce(bit_xor({half}), 0) ^ if(count(high) < {size}, {_END}, 0)"
            for half in _DIGEST_HALVES
        },
    )
    totals = {
        "words_before": ("sum", "words"),
        **{f"{half}_before": ("bit_xor", half) for half in _DIGEST_HALVES},
    }
    cumulative = with_preceding_totals(
        with_columns(stash(blocks), segment=segment_of("level", segment_bits)),
        ["level"],
        totals,
    )
    digest_exprs = {
        "start": _digest_expr("{half}_before"),
        "path": _digest_expr("{half}_before ^ {half}"),
    }
    return stash(
        cumulative.selectExpr(
            "conv_id",
            "level",
            "steps",
            "last",
            "words_before",
            *alias_expressions(digest_exprs),
        )
    )


def _with_sibling_stats(df: DataFrame, parent_col: str) -> DataFrame:
    """Add ``diverges`` (whether other rows share ``parent_col``) and ``eldest`` (the group's minimum ``conv_id``).

    To avoid skew, each parent's rows are salted across the shuffle partitions and pre-aggregated to one row per salt.
    """
    num_salts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    df = stash(with_columns(df, salt=f"pmod(xxhash64(conv_id), {num_salts})"))
    window = f"OVER (PARTITION BY {parent_col})"
    sibling_stats = aggregate(
        df, [parent_col, "salt"], n="count(*)", eldest="min(conv_id)"
    ).selectExpr(
        parent_col,
        "salt",
        f"sum(n) {window} > 1 AS diverges",
        f"min(eldest) {window} AS eldest",
    )
    return df.join(sibling_stats.hint("merge"), [parent_col, "salt"]).drop("salt")


def _explode_steps(branches: DataFrame, size: int) -> DataFrame:
    """Explode branches into one row per step, with its source ``node``, that node's ``depth`` and the step's digest.

    ``words_above`` is the word count of the node's prefix excluding its last turn; ``words_through`` includes it.
    """

    def step_expr(slot: int) -> str:
        words_above = " + ".join(
            ["words_before", *(f"steps.words[{i}]" for i in range(slot))]
        )
        fields = {
            "depth": f"level * {size} + {slot}",
            "node": _digest_expr(
                " ^ ".join(
                    ["start.{half}", *(f"steps.{{half}}[{i}]" for i in range(slot))]
                )
            ),
            "step": _digest_expr(f"coalesce(steps.{{half}}[{slot}], {_END})"),
            "ends": f"isnull(steps.high[{slot}])",
            "words_above": words_above,
            "words_through": f"{words_above} + steps.words[{slot}]",
        }
        return f"struct({', '.join(alias_expressions(fields))})"

    steps = branches.selectExpr(
        "*", f"inline(array({', '.join(map(step_expr, range(size)))}))"
    )
    return steps.filter("isnotnull(words_through)")


def _compute_fork_stats(branches: DataFrame, size: int) -> DataFrame:
    """Compute the fork point and ancestor contributions of each distinct conversation, keyed by its lowest ``conv_id``.

    ``shared`` counts words before the fork, ``copied`` counts words in duplicates, and ``leaf`` is 1 if none extend it.
    """
    distinct_steps = aggregate(
        _explode_steps(branches.filter("diverges"), size),
        ["node", "step", "depth", "ends", "words_through"],
        conv_id="min(conv_id)",
        n_convs="sum(n_convs)",
    )
    distinct_steps = _with_sibling_stats(distinct_steps, "node")
    unforked_steps = _explode_steps(
        branches.filter("last AND NOT diverges"), size
    ).select(*distinct_steps.columns)
    is_fork = "conv_id != eldest"
    return aggregate(
        distinct_steps.union(unforked_steps).filter(f"ends OR {is_fork}"),
        ["conv_id"],
        length="max(depth)",
        fork_depth=f"max(if({is_fork}, depth, -1))",
        forked_from=f"max(if({is_fork}, eldest, NULL))",
        shared=f"max(if({is_fork}, words_through, 0))",
        copied="max(if(ends, (n_convs - 1) * words_through, 0))",
        leaf="count_if(ends AND NOT diverges)",
    )


def _nodes(branches: DataFrame, size: int) -> DataFrame:
    """Build nodes from branches that have summed member stats, and the lowest ``conv_id``'s stats as ``owner``."""
    steps = with_columns(
        _explode_steps(branches, size),
        n_children="bigint(depth >= owner.fork_depth AND NOT ends)",
        ending="if(ends, path, NULL)",
    )
    merged_nodes = aggregate(
        steps.filter("diverges"),
        ["node", "depth", "words_above"],
        owner="min(owner)",
        ending="max(ending)",
        **{
            column: f"sum({column})"
            for column in ("n_convs", "n_children", "n_leaves", "repeated")
        },
    )
    nodes = merged_nodes.union(
        steps.filter("NOT diverges").select(*merged_nodes.columns)
    )
    return nodes.selectExpr(
        "owner.conv_id",
        "depth",
        "if(depth = owner.fork_depth + 1, owner.forked_from, owner.conv_id) AS parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "repeated - owner.shared - (n_convs - 1) * words_above AS saved_tokens",
        "ending",
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
    segment_bits: int = SEGMENT_BITS,
) -> Trie:
    """Build a prefix trie over the turns (role and text) of all conversations, with an empty root at depth 0.

    A node's members are the conversations that start with its prefix. Its key is ``conv_id`` (the lowest member id) and
    ``depth``, which together identify the turn that holds its text. The other columns are ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (leaf nodes in its subtree, including itself),
    ``saved_tokens`` (words saved by storing its subtree once instead of once per member) and ``ending``, the join key
    to the ``members`` that end at the node (null if there are none). Turns are compared by 128-bit digest. The result
    does not depend on ``block_turns`` or ``segment_bits``.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. Turns are ordered
    by ``turn``, nulls first, with ties broken by role and then by text digest. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Text is only hashed and
    counted, never shuffled, so a very long text adds no cost beyond its own row. Other columns are ignored. If there
    are no conversations, the result has no nodes, not even a root.
    """
    if block_turns < 1 or segment_bits < 1:
        raise ValueError(
            "a block needs at least one turn, and a segment at least one bit"
        )
    blocks = _build_blocks(turns, conversations, block_turns, segment_bits)
    branches = aggregate(
        blocks,
        blocks.drop("conv_id").columns,
        conv_id="min(conv_id)",
        n_convs="count(*)",
    )
    branches = stash(_with_sibling_stats(branches, "start"))

    segments_expr = f"explode(sequence(0L, {segment_of(f'length div {block_turns}', segment_bits)}))"
    fork_stats = with_columns(
        _compute_fork_stats(branches, block_turns), segment=segments_expr
    )
    path_totals = aggregate(
        with_columns(blocks, segment=segment_of("level", segment_bits)).join(
            fork_stats.hint("merge"), SEGMENT_KEYS
        ),
        ["path"],
        owner="min(struct(conv_id, fork_depth, forked_from, shared))",
        n_leaves="sum(leaf)",
        repeated="sum(shared + copied)",
    )
    nodes = _nodes(stash(branches.join(path_totals.hint("merge"), "path")), block_turns)
    return Trie(nodes, blocks.filter("last").selectExpr("conv_id", "path AS ending"))
