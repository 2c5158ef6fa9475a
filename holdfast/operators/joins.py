"""Broadcast join hints guarded by a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_CELLS = 2_000_000

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date"}


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit; otherwise return it unchanged for a shuffle join.

    This triggers a count, so ``df`` should be materialized. A row count bounds the size only for fixed-width columns.
    """
    is_fixed_width = all(dtype in _FIXED_WIDTH_TYPES for _, dtype in df.dtypes)
    return (
        F.broadcast(df)
        if is_fixed_width and df.count() * len(df.columns) <= MAX_BROADCAST_CELLS
        else df
    )
