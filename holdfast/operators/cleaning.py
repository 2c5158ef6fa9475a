"""Deduplication and spelling normalization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.dates import month_of
from holdfast.functions.sql import aggregate, with_columns, quoted
from holdfast.sources.schemas import CUSTOMERS, Source

# Maps city name variants to their canonical spelling.
CITY_SPELLINGS = {"HaNoi": "Ha Noi"}
# With at least this many columns, packing them into a struct is faster than hashing and comparing each one.
_WIDE_TABLE_COLUMNS = 16


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row of ``keys`` and ``value_cols`` per key, assuming rows that share a key are exact duplicates.

    Only the selected columns are read and shuffled, and duplicates are dropped map-side before the shuffle.
    """
    if len(value_cols) < _WIDE_TABLE_COLUMNS:
        return rows.selectExpr(*keys, *map(quoted, value_cols)).distinct()
    packed_df = rows.selectExpr(
        *keys, f"struct({', '.join(map(quoted, value_cols))}) AS _row"
    )
    return packed_df.dropDuplicates(list(keys)).selectExpr(*keys, "_row.*")


def latest_versions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``. Each task shuffles at most one row per key."""
    value_cols_sql = ", ".join(
        quoted(name) for name in rows.columns if name not in keys
    )
    latest_df = aggregate(
        rows,
        keys,
        _latest=f"max_by(struct({value_cols_sql}), struct({', '.join(order)}))",
    )
    return latest_df.select(*keys, "_latest.*")


def canonicalize(
    rows: DataFrame, column: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace exact matches in a string column with their canonical spelling, leaving other values unchanged."""
    return rows.replace(dict(replacements), subset=[column])


def normalize_city_names(rows: DataFrame) -> DataFrame:
    """Replace known city name variants with their canonical spelling."""
    return canonicalize(rows, "city", CITY_SPELLINGS)


def with_month(rows: DataFrame, source: Source) -> DataFrame:
    """Add ``month``, the partition column of Silver tables, derived from the event time."""
    return with_columns(rows, month=month_of(source.time))


def clean_source_table(rows: DataFrame, source: Source) -> DataFrame:
    """Prepare a source table for Silver by normalizing customer city names and dropping duplicate rows."""
    return (normalize_city_names(rows) if source == CUSTOMERS else rows).distinct()
