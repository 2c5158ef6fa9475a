"""Helpers for building Spark SQL expressions as strings.

Feature tables have hundreds of columns. An expression string needs a single JVM call, whereas the same
expression built from ``Column`` objects needs one call per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python value as an SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literal_array(values: Iterable[object]) -> str:
    """Build an SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build ``expression IN (values)``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def case_when(conditions: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the key of the first true condition, or ``otherwise`` if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(key)}" for key, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build ``expression AS name`` strings for ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection; replaced columns keep their position."""
    if expressions.keys().isdisjoint(rows.columns):
        return rows.selectExpr("*", *alias_expressions(expressions))
    return rows.selectExpr(
        *alias_expressions({name: quoted(name) for name in rows.columns} | expressions)
    )


def aggregate(rows: DataFrame, by: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by the ``by`` columns and compute the named aggregate expressions."""
    return rows.groupBy(*map(quoted, by)).agg(
        *map(F.expr, alias_expressions(expressions))
    )


def melt(
    rows: DataFrame,
    id_cols: Sequence[str],
    name: str,
    fields: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot each row into one row per key of ``fields``: ``id_cols``, the key in column ``name``, and its fields."""
    structs = [
        f"struct({', '.join(alias_expressions({name: literal(key), **values}))})"
        for key, values in fields.items()
    ]
    return rows.selectExpr(
        *map(quoted, id_cols), f"inline(array({', '.join(structs)}))"
    )


def union_by_model(rows: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-model DataFrames, adding the model name as a ``model`` column."""
    return reduce(
        DataFrame.unionByName,
        (with_columns(df, model=literal(name)) for name, df in rows.items()),
    )
