"""Exact quantiles and moments for many columns at once, without collecting any column into a single task."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from holdfast.functions.numeric import is_finite
from holdfast.functions.sql import aggregate
from holdfast.functions.vectors import cells, iter_matrices, vectorize
from holdfast.operators.running import running_totals
from holdfast.sources.readers import create_local_dataframe
from holdfast.sources.workspace import ship_package

# Bits of precision added by each pass that refines a bracket.
BITS_PER_PASS = 16

_SUM_COLUMNS = ("cells", "gaps", "offsets", "squares")
_GROUPS_DDL = (
    "position bigint, stretch bigint, prefix bigint, low double, high double, "
    "cells bigint, gaps bigint, offsets double, squares double"
)


@dataclass(frozen=True)
class QuantileSketch:
    """Summary statistics for a column with ``count`` finite values and ``missing`` null or non-finite values.

    ``values`` is an ascending subset of the distinct values, and ``ranks`` is the number of values at or below each.
    ``squares`` is the sum of squared deviations from the ``mean`` and is exactly 0 for a constant column.
    """

    count: int = 0
    missing: int = 0
    mean: float = 0.0
    squares: float = 0.0
    values: Sequence[float] = ()
    ranks: Sequence[int] = ()

    def _at_rank(self, rank: int) -> float:
        return self.values[bisect_left(self.ranks, rank)]

    @property
    def median(self) -> float:
        """The median, averaging the two middle values for an even count; 0 if there are no finite values."""
        if not self.count:
            return 0.0
        return (
            self._at_rank((self.count + 1) // 2) / 2
            + self._at_rank(self.count // 2 + 1) / 2
        )

    def filled_moments(self) -> tuple[float, float]:
        """Return the mean and population standard deviation after imputing missing values with the median."""
        if not self.squares:
            return self.median, 0.0
        row_count = self.count + self.missing
        offset = self.median - self.mean
        sum_squares = (
            self.squares + offset * offset * self.count * self.missing / row_count
        )
        return self.mean + offset * self.missing / row_count, math.sqrt(
            sum_squares / row_count
        )

    def quantiles(self, parts: int) -> list[float]:
        """Return the smallest value whose cumulative fraction is at least ``j / parts``, for each ``0 < j < parts``."""
        return (
            [self._at_rank(-(-j * self.count // parts)) for j in range(1, parts)]
            if self.count
            else []
        )


def get_bracket_fractions(quantiles: int, margin: float) -> list[float]:
    """Return the cumulative fractions at both bounds of each bracket, for the median and the quantiles in order."""
    fractions = sorted({0.5, *(j / quantiles for j in range(1, quantiles))})
    return [
        min(max(fraction + sign * margin, 0.0), 1.0)
        for fraction in fractions
        for sign in (-1, 1)
    ]


def contains_quantile_sql(quantiles: int) -> str:
    """Build a SQL predicate on ``cells`` and its running totals that matches groups with the median or a quantile."""
    count_below = "(cells_through - cells)"
    conditions = [
        f"2 * cells_through >= cells_total AND 2 * {count_below} <= cells_total"
    ]
    if quantiles:
        quantiles_reached = (
            f"least(cells_through * {quantiles} div cells_total, {quantiles - 1})"
        )
        conditions.append(
            f"{quantiles_reached} > {count_below} * {quantiles} div cells_total"
        )
    return " OR ".join(conditions)


class _QuantileBrackets(NamedTuple):
    """Half-open intervals that contain a column's quantiles, stored in ``edges`` as alternating lower and upper bounds.

    Within a bracket, values are grouped if they differ only in their lowest ``coarse_bits`` bits, giving 64 groups per
    power of two by default. Each interval outside the brackets is one group. Moments are computed about ``center``.
    """

    edges: Sequence[float] = (-math.inf, math.inf)
    coarse_bits: int = 46
    center: float = 0.0

    def groups(self, position: int, column: np.ndarray) -> pa.RecordBatch:
        """Aggregate a batch of the column's values into groups, preceded by an empty one that counts missing values."""
        values = np.sort(column[np.isfinite(column)]) + 0.0
        interval_ids = np.searchsorted(self.edges, values, side="right")
        prefixes = (values.view(np.int64) >> self.coarse_bits) * (interval_ids & 1)
        starts = np.flatnonzero(
            np.diff(interval_ids, prepend=-1) | np.diff(prefixes, prepend=0)
        )
        sizes = np.diff(starts, append=len(values))
        offsets = values - self.center
        return pa.record_batch(
            {
                "position": np.full(len(starts) + 1, position),
                "stretch": np.append(-1, interval_ids[starts]),
                "prefix": np.append(0, prefixes[starts]),
                "low": np.append(-math.inf, values[starts]),
                "high": np.append(-math.inf, values[starts + sizes - 1]),
                "cells": np.append(0, sizes),
                "gaps": np.append(len(column) - len(values), np.zeros_like(sizes)),
                "offsets": np.append(0.0, np.add.reduceat(offsets, starts)),
                "squares": np.append(0.0, np.add.reduceat(offsets * offsets, starts)),
            }
        )

    def narrowed(self, groups: Sequence[Row], rank_error: float) -> _QuantileBrackets:
        """Return refined brackets that cover only ``groups``, centered on the column's mean."""
        count = groups[0].cells_total
        can_rank_exactly = all(
            group.low == group.high
            or group.cells <= max(rank_error * count, 2**BITS_PER_PASS)
            for group in groups
        )
        return _QuantileBrackets(
            [
                edge
                for group in groups
                for edge in (group.low, math.nextafter(group.high, math.inf))
            ],
            0 if can_rank_exactly else max(self.coarse_bits - BITS_PER_PASS, 0),
            self.center + groups[0].offsets_total / count,
        )

    def landmarks(self, groups: Sequence[Row]) -> QuantileSketch:
        """Build the column's sketch from ``groups``, each of which must contain a single distinct value."""
        first = groups[0]
        count = first.cells_total
        shift = first.offsets_total / first.cells_total
        sum_squares = (
            max(first.squares_total - count * shift * shift, 0.0)
            if first.cells < count
            else 0.0
        )
        values, ranks = zip(
            *((group.low, group.cells_through) for group in groups), strict=True
        )
        return QuantileSketch(
            count, first.gaps_total, self.center + shift, sum_squares, values, ranks
        )


def _find_quantile_groups(
    rows: DataFrame, brackets: Mapping[int, _QuantileBrackets], quantiles: int
) -> dict[int, list[Row]]:
    """Return the sorted groups that contain a quantile, with column totals, for each non-empty column in ``brackets``."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matrix in iter_matrices(batches):
            group_batches = [
                column_brackets.groups(position, matrix[:, position].copy())
                for position, column_brackets in brackets.items()
            ]
            yield from pa.Table.from_batches(
                group_batches
            ).combine_chunks().to_batches()

    ship_package(rows.sparkSession)
    groups_df = aggregate(
        rows.select("x").mapInArrow(aggregate_batches, _GROUPS_DDL),
        ["position", "stretch", "prefix"],
        low="min(low)",
        high="max(high)",
        **{column: f"sum({column})" for column in _SUM_COLUMNS},
    )
    ranked_df = running_totals(groups_df, ["position"], ["low"], _SUM_COLUMNS)
    quantile_groups = ranked_df.filter(
        f"cells > 0 AND ({contains_quantile_sql(quantiles)})"
    ).collect()
    quantile_groups.sort(key=attrgetter("position", "low"))
    return {
        position: list(groups)
        for position, groups in groupby(quantile_groups, attrgetter("position"))
    }


def landmarks(
    rows: DataFrame,
    columns: Sequence[str],
    quantiles: int = 0,
    rank_error: float = 0.0005,
) -> dict[str, QuantileSketch]:
    """Compute a sketch of the finite values in each of the ``columns``, read from the vector column ``x``.

    Each sketch gives the exact median and, if requested, the exact ``quantiles``-quantiles. The first pass counts
    values by their leading bits to bracket each quantile. The second ranks the distinct values within the brackets and
    computes the moments. A large bracket with more than ``rank_error`` of the values is refined by extra passes first.
    Tasks pre-aggregate whole batches of vectors, so values are never exploded into rows and only counts are shuffled.
    """
    brackets = dict.fromkeys(range(len(columns)), _QuantileBrackets())
    quantile_groups = _find_quantile_groups(rows, brackets, quantiles)
    while quantile_groups:
        brackets = {
            position: brackets[position].narrowed(groups, rank_error)
            for position, groups in quantile_groups.items()
        }
        quantile_groups = _find_quantile_groups(rows, brackets, quantiles)
        if all(
            group.low == group.high
            for groups in quantile_groups.values()
            for group in groups
        ):
            break
    sketches = {
        columns[position]: brackets[position].landmarks(groups)
        for position, groups in quantile_groups.items()
    }
    return dict.fromkeys(columns, QuantileSketch()) | sketches


def approximate_medians(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return ``feature``, ``n_values`` and a ``median`` within ``rank_error``, in one pass that shuffles only sketches."""
    medians_df = aggregate(
        cells(vectorize(rows, columns)).filter(is_finite("value")),
        ["position"],
        n_values="count(*)",
        median=f"approx_percentile(value, 0.5D, {round(2 / rank_error)})",
    )
    names_df = create_local_dataframe(
        rows.sparkSession, enumerate(columns), "position int, feature string"
    )
    return names_df.join(medians_df, "position", "left").drop("position").fillna(0)
