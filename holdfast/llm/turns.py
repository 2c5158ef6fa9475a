"""Ordered operations on conversations of any length, stored as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

No step sorts a whole conversation in one task. Turns are split into segments that are processed independently, and
only per-segment aggregates are carried across segments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, with_columns, literal
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.running import with_row_numbers
from holdfast.sources.workspace import stash

SEGMENT_BITS = 8
SEGMENT_KEYS = ["conv_id", "segment"]
# A turn range that averages more than this many rows per turn number is split further.
SKEW_THRESHOLD = 8
# Word delimiters, as the body of a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_OPERATORS = {"sum": "+", "bit_xor": "^"}


def normalize_turns(turns: DataFrame, fill_value: str = "") -> DataFrame:
    """Only the four columns, with a null role or text replaced. A row without ``conv_id`` is in no conversation."""
    fill_exprs = (
        f"coalesce(string({name}), {literal(fill_value)}) AS {name}"
        for name in ("role", "text")
    )
    return turns.selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", *fill_exprs
    ).filter("isnotnull(conv_id)")


def conversation_ids(df: DataFrame) -> DataFrame:
    """Return the distinct, non-null values of ``conv_id``."""
    return (
        df.selectExpr("bigint(conv_id) AS conv_id")
        .filter("isnotnull(conv_id)")
        .distinct()
    )


def word_count(text: str) -> str:
    """Return a SQL expression that counts the words in ``text``."""
    return f"bigint(regexp_count({text}, {literal(f'[^{WHITESPACE_CHARS}]+')}))"


def segment_of(expr: str, bits: int = SEGMENT_BITS) -> str:
    """Return a SQL expression that buckets ``expr`` into ranges of ``2 ** bits`` integers. Nulls sort first."""
    return f"coalesce(shiftright({expr}, {bits}), {-(2**63)}L)"


def with_segments(
    df: DataFrame, tiebreakers: Sequence[str], bits: int = SEGMENT_BITS
) -> DataFrame:
    """Add ``segment``, which splits each conversation, ordered by ``turn`` and ``tiebreakers``, into bounded chunks.

    A segment is a range of turn numbers. Rows in skewed ranges (e.g. when every turn is null) are ranked with a
    distributed sort and split further by rank.
    """
    range_keys = ["conv_id", "run"]
    columns = df.columns
    df = with_columns(df, run=segment_of("turn", bits), piece="0L")
    skewed_keys = stash(
        aggregate(df, range_keys, n="count(*)")
        .filter(f"n > {SKEW_THRESHOLD << bits}")
        .select(*range_keys)
    )
    if not skewed_keys.isEmpty():
        skewed_keys = broadcast_if_small(skewed_keys)
        skewed_df = with_columns(
            df.join(skewed_keys, range_keys, "left_semi"),
            copy="monotonically_increasing_id()",
        )
        skewed_df = with_columns(
            with_row_numbers(
                skewed_df, range_keys, ["turn", *tiebreakers, "copy"], "rank"
            ),
            piece=segment_of("rank", bits),
        )
        df = df.join(skewed_keys, range_keys, "left_anti").unionByName(
            stash(skewed_df.drop("copy", "rank"))
        )
    # Match the type of a materialized segment, so that joining with one needs no cast and preserves partitioning.
    return df.selectExpr(
        *columns,
        "CAST(struct(run, piece) AS struct<run: bigint, piece: bigint>) AS segment",
    )


def with_preceding_totals(
    df: DataFrame, order: Sequence[str], totals: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add exclusive running ``totals`` per conversation, each specified as ``sum`` or ``bit_xor`` and an expression.

    ``df`` must have a ``segment`` column consistent with ``order``. It is scanned twice.
    """
    conversation_window = (
        f"OVER (PARTITION BY conv_id ORDER BY segment {_PRECEDING_ROWS_FRAME})"
    )
    segment_window = f"OVER (PARTITION BY conv_id, segment ORDER BY {', '.join(order)} {_PRECEDING_ROWS_FRAME})"

    segment_totals = aggregate(
        df,
        SEGMENT_KEYS,
        **{name: f"{agg}({expr})" for name, (agg, expr) in totals.items()},
    )
    offsets = with_columns(
        segment_totals,
        **{
            name: f"{agg}({name}) {conversation_window}"
            for name, (agg, _) in totals.items()
        },
    ).dropna()
    total_exprs = {
        name: f"coalesce({name}, 0) {_OPERATORS[agg]} coalesce({agg}({expr}) {segment_window}, 0)"
        for name, (agg, expr) in totals.items()
    }
    return with_columns(
        df.join(stash(offsets), SEGMENT_KEYS, "left"), **total_exprs
    ).drop("segment")


def with_positions(
    df: DataFrame, tiebreakers: Sequence[str], bits: int = SEGMENT_BITS
) -> DataFrame:
    """Add a zero-based ``position`` within each conversation, ordered by ``turn`` (nulls first) and ``tiebreakers``."""
    return with_preceding_totals(
        with_segments(df, tiebreakers, bits),
        ["turn", *tiebreakers],
        {"position": ("sum", "1L")},
    )
