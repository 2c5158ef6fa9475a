"""Running totals and row numbers over groups of any size.

A window partitioned by model, split or feature sorts each whole group in one task. This module range-partitions the
rows into slices instead, sums each slice of a group independently, and combines only the slice totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, with_columns, literal, quoted
from holdfast.sources.workspace import materialize

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 8


def sample_slice_bounds(rows: DataFrame, key_exprs: Sequence[str]) -> list[tuple]:
    """Return ascending boundary values of ``key_exprs`` that split the rows into slices of similar size.

    Bounds are hash-sampled from existing keys. Their number scales with the shuffle partitions, not the row count.
    """
    num_slices = SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    stride = max(1, rows.count() // (num_slices * SAMPLES_PER_SLICE))
    sample_df = rows.selectExpr(f"struct({', '.join(key_exprs)}) AS key").filter(
        f"pmod(xxhash64(key), {stride}) = 0"
    )
    (sampled_keys,) = sample_df.selectExpr("array_sort(collect_set(key))").first()
    return [
        tuple(bound) for bound in sampled_keys[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]


def slice_index_sql(
    rows: DataFrame, key_exprs: Sequence[str], bounds: Sequence[tuple]
) -> str:
    """Build a SQL expression that uses binary search to count the ``bounds`` at or below a row's key."""
    if not bounds:
        return "0"
    row_key = (
        f"struct({', '.join(f'{expr} AS part{i}' for i, expr in enumerate(key_exprs))})"
    )
    key_type = rows.selectExpr(row_key).dtypes[0][1]
    bounds_sql = ", ".join(
        f"struct({', '.join(map(literal, bound))})" for bound in bounds
    )
    steps = ", ".join(
        str(1 << power) for power in reversed(range(len(bounds).bit_length()))
    )
    bound_reached = f"try_element_at(CAST(array({bounds_sql}) AS array<{key_type}>), _below + _step) <= {row_key}"
    return f"aggregate(array({steps}), 0, (_below, _step) -> if({bound_reached}, _below + _step, _below))"


def running_totals(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive cumulative sum as ``{amount}_through`` and its total as ``{amount}_total``.

    Rows are sorted by the ``order`` expressions, ascending with nulls first; ties are broken arbitrarily.
    The rows are shuffled once.
    """
    rows = materialize(rows)
    key_exprs = [*map(quoted, by), *order]
    slice_index = slice_index_sql(rows, key_exprs, sample_slice_bounds(rows, key_exprs))
    sliced_df = with_columns(
        rows,
        _slice=f"struct({', '.join([*map(quoted, by), f'{slice_index} AS _part'])})",
    )

    partition_clause = f"PARTITION BY {', '.join(f'_slice.{quoted(name)}' for name in by) or '_slice._part < 0'}"
    offsets_df = aggregate(
        sliced_df, ["_slice"], **{amount: f"sum({amount})" for amount in amounts}
    ).selectExpr(
        "_slice",
        *(
            f"sum({amount}) OVER ({partition_clause} ORDER BY _slice._part) - {amount} AS {amount}_before"
            for amount in amounts
        ),
        *(
            f"sum({amount}) OVER ({partition_clause}) AS {amount}_total"
            for amount in amounts
        ),
    )

    running_window = f"OVER (PARTITION BY _slice ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    partial_sums_df = with_columns(
        sliced_df,
        **{
            f"{amount}_through": f"sum({amount}) {running_window}" for amount in amounts
        },
    )
    totals_df = with_columns(
        partial_sums_df.join(offsets_df, "_slice"),
        **{
            f"{amount}_through": f"{amount}_before + {amount}_through"
            for amount in amounts
        },
    )
    return totals_df.drop("_slice", *(f"{amount}_before" for amount in amounts))


def with_row_numbers(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column`` with the zero-based row number within each group."""
    numbered_df = running_totals(with_columns(rows, _row="1L"), by, order, ["_row"])
    return with_columns(numbered_df, **{output_column: "_row_through - 1"}).drop(
        "_row", "_row_through", "_row_total"
    )
