"""Feature attributions for customers flagged by a model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import literal_array
from holdfast.functions.vectors import to_matrix
from holdfast.models.bundle import ModelBundle
from holdfast.models.trees import sum_leaf_values
from holdfast.sources.schemas import SNAPSHOT_KEY
from holdfast.sources.workspace import ship_package

EFFECT_DECIMALS = 9


def top_risk_drivers(bundle: ModelBundle, df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` features that raise the log-odds most for each row flagged by a single-booster bundle.

    A feature's effect is the drop in log-odds when that feature alone is replaced by the bundle's median, so
    missing values have no effect. Only positive effects are returned, with ties broken by feature name. Rows are
    explained independently and deduplicated at the end, once they are narrow.
    """
    if list(bundle.base_models) != list(bundle.forests)[:1]:
        raise ValueError("only a bundle with a single booster can be explained")
    (forest,), imputer = bundle.forests.values(), bundle.imputer
    vector_indices = [bundle.features.index(name) for name in forest.features]
    medians = [imputer.medians[name] for name in forest.features]

    def compute_effects(x: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(imputer.fill(to_matrix(x)).T[vector_indices])
        effects = np.zeros((len(x), len(imputer.medians)))
        for feature, (vector_index, median) in enumerate(
            zip(vector_indices, medians, strict=True)
        ):
            trees = [tree for tree in forest.trees if feature in tree["feature"]]
            original_values = columns[feature].copy()
            effects[:, vector_index] = sum_leaf_values(trees, columns)
            columns[feature] = median
            effects[:, vector_index] -= sum_leaf_values(trees, columns)
            columns[feature] = original_values
        return pa.array(list(effects))

    ship_package(df.sparkSession)
    flagged = bundle.score(df).filter("prediction = 1")
    flagged = flagged.withColumn(
        "effects", F.arrow_udf(compute_effects, "array<double>")("x")
    )
    candidate_expr = (
        f"struct(-round(effect, {EFFECT_DECIMALS}) AS loss, {literal_array(bundle.features)}[place] AS feature, "
        f"x[place] AS feature_value, {literal_array(imputer.medians.values())}[place] AS typical_value)"
    )
    ranked_expr = f"sort_array(filter(transform(effects, (effect, place) -> {candidate_expr}), found -> found.loss < 0))"
    drivers = flagged.selectExpr(
        *SNAPSHOT_KEY,
        "p",
        f"posexplode(slice({ranked_expr}, 1, {k})) AS (above, found)",
    )
    driver_columns = (
        "found.feature",
        "found.feature_value",
        "found.typical_value",
        "-found.loss AS effect",
    )
    return drivers.selectExpr(
        *SNAPSHOT_KEY, "above + 1 AS driver_rank", *driver_columns, "p"
    ).distinct()
