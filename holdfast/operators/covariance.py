"""Single-pass computation of the covariance matrix of feature vectors.

Each task uses batched matrix multiplication and emits a single scatter matrix, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from holdfast.functions.vectors import iter_matrices
from holdfast.sources.workspace import ship_package

# Features with variance at or below this value are treated as constant, as in MLlib.
ZERO_VARIANCE_TOLERANCE = 1e-12


class _ScatterStats(NamedTuple):
    """A partial aggregate of row count, mean and scatter matrix (summed outer products of deviations from the mean)."""

    rows: int
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> _ScatterStats:
        mean = x.mean(axis=0)
        centred = x - mean
        return cls(len(x), mean, centred.T @ centred)

    @classmethod
    def from_row(cls, row: Row) -> _ScatterStats:
        mean = np.frombuffer(row.mean)
        return cls(row.n, mean, np.frombuffer(row.products).reshape(len(mean), -1))

    def merged(self, other: _ScatterStats) -> _ScatterStats:
        num_rows = self.rows + other.rows
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.rows * other.rows / num_rows)
        return _ScatterStats(
            num_rows,
            self.mean + delta * (other.rows / num_rows),
            self.products + other.products + correction,
        )


def compute_covariance_matrix(
    df: DataFrame, preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> np.ndarray:
    """Compute the sample covariance matrix of ``x``. The input must be non-empty, and finite after ``preprocess``."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_stats = (_ScatterStats.of(preprocess(x)) for x in iter_matrices(batches))
        if first := next(batch_stats, None):
            num_rows, mean, products = reduce(_ScatterStats.merged, batch_stats, first)
            yield pa.record_batch(
                {
                    "n": [num_rows],
                    "mean": [mean.tobytes()],
                    "products": [products.tobytes()],
                }
            )

    ship_package(df.sparkSession)
    partition_stats_df = df.select("x").mapInArrow(
        summarize_partition, "n bigint, mean binary, products binary"
    )
    total_stats = partition_stats_df.rdd.map(_ScatterStats.from_row).treeReduce(
        _ScatterStats.merged
    )
    return total_stats.products / max(total_stats.rows - 1, 1)


def covariance_to_correlation(covariance: np.ndarray) -> np.ndarray:
    """Convert covariances to Pearson correlations. Constant features get 1 on the diagonal and 0 elsewhere."""
    variances = np.diag(covariance)
    stddevs = np.where(variances > ZERO_VARIANCE_TOLERANCE, np.sqrt(variances), np.inf)
    correlation = np.clip(covariance / np.outer(stddevs, stddevs), -1, 1)
    np.fill_diagonal(correlation, 1)
    return correlation
