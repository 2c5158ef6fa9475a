"""L2-regularized logistic regression trained with MLlib.

The loss is the summed log loss plus ``1 / (2 C)`` times the squared coefficients; the intercept is not penalized.

Lagged and rolling features are nearly collinear, so the solver needs hundreds of iterations to converge. To avoid
this, features are rotated onto their principal axes before fitting and the weights are rotated back afterwards. Both
the predictions and the L2 penalty are invariant under rotation, so the optimum is unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.numeric import sigmoid
from holdfast.functions.sql import (
    aggregate,
    with_columns,
    literal,
    literal_array,
    quoted,
)
from holdfast.functions.vectors import map_vectors
from holdfast.models.task_sizes import task_count
from holdfast.operators.covariance import (
    covariance_to_correlation,
    compute_covariance_matrix,
)
from holdfast.session import run_concurrently
from holdfast.sources.readers import create_local_dataframe
from holdfast.sources.workspace import materialize

# Use a tight tolerance because the loss plateaus long before the coefficients converge.
TOLERANCE = 1e-12
# Rotation gives no speedup while the condition number of the correlation matrix is at or below this value.
MAX_CONDITION_NUMBER = 200
# On axes with variance below this multiple of the penalty, regularization dominates the curvature of the loss.
WEAK_VARIANCE = 100
# Every iteration is a Spark job, so each task needs enough values to amortize its startup overhead.
MIN_VALUES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class LogisticModel:
    """Fitted feature weights and intercept. ``indicator_weights`` is indexed by the one-hot indices in ``ones``."""

    weights: dict[str, float]
    intercept: float
    indicator_weights: tuple[float, ...] = ()

    def probability(self, feature_to_sql: Callable[[str], str] = quoted) -> str:
        """Return SQL for the positive-class probability. ``feature_to_sql`` maps a feature name to its expression."""
        terms = [
            literal(self.intercept),
            *(
                f"{literal(w)} * ({feature_to_sql(name)})"
                for name, w in self.weights.items()
            ),
        ]
        if self.indicator_weights:
            terms.append(
                f"aggregate(ones, 0D, (total, one) -> total + {literal_array(self.indicator_weights)}[one])"
            )
        return sigmoid(" + ".join(terms))

    def log_odds(self, array_expr: str, features: Iterable[str]) -> str:
        """Return SQL for the log-odds, excluding one-hot terms. ``array_expr`` holds the values of ``features``."""
        weights = literal_array(self.weights[name] for name in features)
        terms = f"zip_with({array_expr}, {weights}, (value, weight) -> weight * value)"
        return f"aggregate({terms}, {literal(self.intercept)}, (total, term) -> total + term)"

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with ``feature`` and ``coefficient`` columns."""
        return create_local_dataframe(
            spark, self.weights.items(), "feature string, coefficient double"
        )


def _compute_rotation(covariance: np.ndarray, reg_param: float) -> np.ndarray:
    """Return an orthogonal matrix whose columns are the principal axes, with the low-variance axes mixed.

    MLlib scales each input to unit variance, which would amplify the penalty on a low-variance axis without bound.
    Applying a discrete cosine transform to those axes and the next-largest one roughly equalizes their variances.
    """
    variances, axes = np.linalg.eigh(covariance)
    n_mixed = min(
        np.count_nonzero(variances < WEAK_VARIANCE * reg_param) + 1, len(variances)
    )
    dct_basis = np.cos(
        np.outer(np.arange(n_mixed)[::-1], np.arange(n_mixed) + 0.5) * np.pi / n_mixed
    )
    axes[:, :n_mixed] = axes[:, :n_mixed] @ (
        dct_basis / np.linalg.norm(dct_basis, axis=1, keepdims=True)
    )
    return axes


def _decorrelate_features(
    df: DataFrame, reg_param: float
) -> tuple[DataFrame, np.ndarray]:
    """Convert ``x`` to an ML vector, rotating it if features are collinear. Return the DataFrame and the rotation."""
    covariance = compute_covariance_matrix(df)
    if np.linalg.cond(covariance_to_correlation(covariance)) <= MAX_CONDITION_NUMBER:
        return df.withColumn("x", array_to_vector("x")), np.eye(len(covariance))
    rotation = _compute_rotation(covariance, reg_param)
    return (
        materialize(
            map_vectors(df, lambda x: x @ rotation).withColumn(
                "x", array_to_vector("x")
            )
        ),
        rotation,
    )


def fit_logistic_models(
    df: DataFrame,
    features: Sequence[str],
    indicators: int = 0,
    c: float = 1.0,
    max_iterations: int = 1000,
) -> dict[str, LogisticModel]:
    """Fit ``y`` on the finite feature vector ``x`` for each ``model`` group, skipping single-class groups.

    ``indicators`` is the number of additional one-hot features; the ``ones`` column lists their active indices.
    """
    input_cols = ["x", "indicators"] if indicators else ["x"]
    if indicators:
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, range(indicators))), "ones", "indicators"
        )
        df = vectorizer.transform(with_columns(df, ones="cast(ones AS array<string>)"))
    df = materialize(df.select("model", "y", *input_cols))

    def fit_model(model_name: str, num_rows: int) -> LogisticModel:
        # MLlib averages the log loss, so the penalty is divided by the row count.
        reg_param = 1 / (c * num_rows)
        estimator = LogisticRegression(
            labelCol="y",
            regParam=reg_param,
            standardization=False,
            maxIter=max_iterations,
            tol=TOLERANCE,
        )
        num_cols = len(features) + 1
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = task_count(
            num_rows, num_cols, num_cores, math.ceil(MIN_VALUES_PER_TASK / num_cols)
        )
        train_df, rotation = _decorrelate_features(
            df.filter(f"model = {literal(model_name)}").coalesce(num_tasks), reg_param
        )
        lr_model = estimator.fit(
            VectorAssembler(inputCols=input_cols, outputCol="features").transform(
                train_df
            )
        )
        rotated_weights, indicator_weights = np.split(
            lr_model.coefficients.toArray(), [len(features)]
        )
        weights = dict(
            zip(features, (rotation @ rotated_weights).tolist(), strict=True)
        )
        return LogisticModel(
            weights, lr_model.intercept, tuple(indicator_weights.tolist())
        )

    groups = (
        aggregate(df, ["model"], n="count(*)", mixed="min(y) < max(y)")
        .filter("mixed")
        .collect()
    )
    models = run_concurrently(
        df.sparkSession, *(partial(fit_model, group.model, group.n) for group in groups)
    )
    return {group.model: model for group, model in zip(groups, models, strict=True)}
