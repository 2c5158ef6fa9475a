"""Ordinal encoding of categorical columns. Codes are stored in a lookup table, so cardinality is not limited."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import with_columns, literal, quoted
from holdfast.operators.running import with_row_numbers


def encode_categories(
    dfs_by_column: Mapping[str, DataFrame], across_columns: bool = False
) -> DataFrame:
    """Build a lookup table of ``attribute``, ``category`` and ``code`` from each column's distinct values.

    Codes are assigned from 0 in code point order, with nulls last. They restart for each column unless
    ``across_columns`` is set.
    """
    value_dfs = [
        df.selectExpr(
            f"{position} AS position",
            f"{literal(name)} AS attribute",
            f"{quoted(name)} AS category",
        )
        for position, (name, df) in enumerate(dfs_by_column.items())
    ]
    categories_df = reduce(DataFrame.union, value_dfs).distinct()
    partition_cols = [] if across_columns else ["attribute"]
    codes_df = with_row_numbers(
        categories_df,
        partition_cols,
        ["position", "isnull(category)", "category"],
        "code",
    )
    return codes_df.selectExpr("attribute", "category", "int(code) AS code")


def encode(df: DataFrame, codes_df: DataFrame, column: str) -> DataFrame:
    """Replace a categorical column's values with their codes, or null for unseen categories.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits skewed join partitions.
    """
    lookup_df = codes_df.filter(f"attribute = {literal(column)}").selectExpr(
        "category AS _category", "code AS _code"
    )
    joined_df = df.join(lookup_df, F.expr(f"{quoted(column)} <=> _category"), "left")
    return with_columns(joined_df, **{column: "_code"}).drop("_category", "_code")
