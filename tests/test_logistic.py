"""Tests that logistic regression converges to the same solution as a local solver and reports it correctly."""

import numpy as np
import pandas as pd
import pytest

from holdfast.models import logistic
from holdfast.sources.readers import create_local_dataframe
from tests import brute_force

KEY_COLUMNS = ["customer_id", "snapshot_date"]
SCHEMA_DDL = "model string, y int, x array<double>, ones array<int>"


def _fit_local_baseline(
    pdf: pd.DataFrame, columns: list[str]
) -> tuple[pd.Series, pd.Series]:
    """Fit the baseline locally and return its coefficients and the predicted probabilities for all rows."""
    is_train = pdf.split == "train"
    x = brute_force.standardized(pdf[columns], is_train)
    weights, intercept = brute_force.logistic(x[is_train], pdf.y[is_train])
    return pd.Series(weights, columns), brute_force.sigmoid(x @ weights + intercept)


def test_each_model_matches_local_solver(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 2))
    category = rng.integers(0, 4, 200)
    noisy_labels = x[:, 0] + category + rng.logistic(size=200) > 2
    labels = {"noisy": noisy_labels, "separable": x[:, 1] > 0, "one_class": x[:, 0] > 9}
    rows = [
        (model, int(y[i]), x[i].tolist(), [int(category[i])] if category[i] < 3 else [])
        for model, y in labels.items()
        for i in range(200)
    ]
    fits = logistic.fit_logistic_models(
        create_local_dataframe(spark, rows, SCHEMA_DDL), ["a", "b"], indicators=3, c=2.0
    )
    assert set(fits) == {"noisy", "separable"}
    for model, fit in fits.items():
        weights, intercept = brute_force.logistic(
            np.column_stack([x, np.eye(4)[category, :3]]), labels[model], c=2.0
        )
        actual = [*fit.weights.values(), *fit.indicator_weights, fit.intercept]
        assert actual == pytest.approx([*weights, intercept], abs=1e-4)


def test_converges_in_few_iterations_with_collinear_features(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(2000, 1)) + rng.normal(size=(2000, 20)) * np.geomspace(
        1, 0.02, 20
    )
    x = np.column_stack([x, x[:, 0], x[:, 1] - x[:, 2], np.full(2000, 3.0)])
    y = x[:, 0] + 10 * (x[:, 19] - x[:, 18]) + rng.logistic(size=2000) > 0
    train_df = create_local_dataframe(
        spark,
        [
            ("only", int(label), row.tolist(), [])
            for label, row in zip(y, x, strict=True)
        ],
        SCHEMA_DDL,
    )
    fit = logistic.fit_logistic_models(
        train_df, [f"x{i}" for i in range(23)], max_iterations=30
    )["only"]
    weights, intercept = brute_force.logistic(x, y)
    assert [*fit.weights.values(), fit.intercept] == pytest.approx(
        [*weights, intercept], abs=1e-4
    )


def test_constant_features_produce_intercept_only_model(spark):
    train_df = create_local_dataframe(
        spark, [("only", int(i < 2), [0.0, 5.0], []) for i in range(8)], SCHEMA_DDL
    )
    fit = logistic.fit_logistic_models(train_df, ["a", "b"])["only"]
    assert [*fit.weights.values(), fit.intercept] == pytest.approx(
        [0, 0, np.log(2 / 6)]
    )
