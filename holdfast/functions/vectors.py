"""Helpers for feature vectors stored in a single ``array<double>`` column, ``x``.

Training and scoring use this representation. With one array column, query planning and compilation are as fast for
379 features as for three, and the column converts to a NumPy matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import quoted
from holdfast.sources.workspace import ship_package

NULL_ELEMENT_COUNT = "size(x) - size(array_compact(x))"


def vectorize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with an array column ``x``, in the order given by ``features``."""
    feature_set = set(features)
    string_cols = [
        name
        for name, sql_type in df.dtypes
        if name in feature_set and sql_type == "string"
    ]
    if string_cols or not feature_set:
        raise ValueError(
            f"features must be numbers; encode {', '.join(string_cols)} first"
            if string_cols
            else "no features"
        )
    feature_exprs = ", ".join(f"double({quoted(name)})" for name in features)
    passthrough_cols = [
        quoted(name) for name in df.columns if name not in feature_set and name != "x"
    ]
    return df.selectExpr(*passthrough_cols, f"array({feature_exprs}) AS x")


def cells(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``x`` into one row per element, with the ``keep`` columns, ``position`` and ``value``."""
    return df.selectExpr(*keep, "posexplode_outer(x) AS (position, value)")


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert an Arrow batch of equal-length arrays to a matrix with one row per array. Null elements become NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the non-null ``x`` vectors of each Arrow batch as a matrix, skipping batches that have none."""
    return (
        to_matrix(vectors)
        for batch in batches
        if len(vectors := batch["x"].drop_null())
    )


def map_vectors(
    df: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply a matrix-to-matrix function to ``x``, one batch of rows at a time."""

    def transform_batch(x: pa.Array) -> pa.Array:
        matrix = transform(to_matrix(x))
        return pa.ListArray.from_arrays(
            np.arange(len(x) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
        )

    ship_package(df.sparkSession)
    return df.withColumn("x", F.arrow_udf(transform_batch, "array<double>")("x"))


def _to_vector_structs(x: pa.Array) -> pa.Array:
    """Convert a batch of arrays to MLlib vector structs. A sparse entry takes 12 bytes with its index, a dense one 8."""
    matrix = to_matrix(x)
    (n_rows, n_features), nonzero_mask = matrix.shape, matrix != 0
    offsets = np.append(0, np.count_nonzero(nonzero_mask, axis=1).cumsum())
    if 12 * offsets[-1] < 8 * matrix.size:
        flat_indices = np.flatnonzero(nonzero_mask)
        vector_type = 0
        size = pa.array(np.full(n_rows, n_features, np.int32))
        indices = pa.ListArray.from_arrays(
            offsets, flat_indices.astype(np.int32) % n_features
        )
        values = pa.ListArray.from_arrays(offsets, matrix.take(flat_indices))
    else:
        vector_type = 1
        size = pa.nulls(n_rows, pa.int32())
        indices = pa.nulls(n_rows, pa.list_(pa.int32()))
        values = x
    fields = [pa.array(np.full(n_rows, vector_type, np.int8)), size, indices, values]
    return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)


def to_mllib_vectors(df: DataFrame) -> DataFrame:
    """Convert ``x``, which must be finite, to MLlib vectors. A batch uses the sparse format if that is smaller."""
    ship_package(df.sparkSession)
    return df.withColumn("x", F.arrow_udf(_to_vector_structs, VectorUDT())("x"))
