"""Feature vector statistics are exact and computed per batch rather than per value."""

import numpy as np
import pytest

from holdfast.models import training
from holdfast.models.training import TrainingSet
from holdfast.operators import quantiles
from holdfast.operators.covariance import (
    covariance_to_correlation,
    compute_covariance_matrix,
)
from holdfast.operators.quantiles import QuantileSketch, landmarks
from holdfast.sources.readers import create_local_dataframe
from tests.support import get_executed_plan, settings


def _create_vectors_df(spark, x: np.ndarray):
    return create_local_dataframe(
        spark, [("train", row) for row in x.tolist()], "split string, x array<double>"
    ).repartition(3)


def test_quantile_sketches_are_exact_without_exploding_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    row_count = 70_000
    plans = []
    original_running_totals = quantiles.running_totals
    columns = {
        "spread": rng.normal(size=row_count) * 10.0 ** rng.integers(-9, 9, row_count),
        "crowded": 1e9 + rng.random(row_count),
        "gappy": rng.choice([-2.0, -0.0, 0.0, 0.5, np.nan, np.inf, -np.inf], row_count),
        "constant": np.full(row_count, 0.1),
    }

    def record_plan(groups_df, *args):
        plans.append(get_executed_plan(groups_df))
        return original_running_totals(groups_df, *args)

    monkeypatch.setattr(quantiles, "running_totals", record_plan)
    df = _create_vectors_df(
        spark, np.column_stack([*columns.values(), np.full(row_count, np.nan)])
    )
    sketches = landmarks(df, [*columns, "absent"], quantiles=4)
    assert plans and not any("Generate" in plan for plan in plans)
    assert sketches["absent"] == QuantileSketch() and sketches["constant"].squares == 0
    for name, column in columns.items():
        sketch = sketches[name]
        values = column[np.isfinite(column)]
        assert (sketch.count, sketch.missing, sketch.median) == (
            len(values),
            row_count - len(values),
            np.median(values),
        )
        assert (
            sketch.quantiles(4)
            == np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf").tolist()
        )
        assert (sketch.mean, sketch.squares) == pytest.approx(
            (values.mean(), values.var() * len(values)), rel=1e-9
        )


def test_covariance_merge_across_batches_and_tasks_is_numerically_stable(spark):
    x = np.random.default_rng(4).normal(size=(200, 3)) @ [
        [1, 1, 0, 0],
        [0, 1, 0, 0],
        [0, 0, 5, 0],
    ] + [1e7, 0, -3, 0.1]
    df = _create_vectors_df(spark, x)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        covariance = compute_covariance_matrix(df.union(df.filter("x[0] < 0")))
    np.testing.assert_allclose(covariance, np.cov(x.T), atol=1e-7)
    np.testing.assert_array_equal(
        covariance_to_correlation(covariance)[3], [0, 0, 0, 1]
    )


def test_logistic_preprocessing_is_vectorized_and_matches_scoring(spark, monkeypatch):
    x = np.random.default_rng(6).choice([-1.5, 0.1, 7.0, 1e6, np.nan, np.inf], (100, 3))
    dataset = TrainingSet.from_vectors(_create_vectors_df(spark, x), ["a", "b", "c"])
    monkeypatch.setattr(training, "fit_logistic_models", lambda df, _: df.select("x"))
    training_df = dataset.fit_logistic_models(dataset.rows)
    scoring_expr = dataset.scaler.standardized(dataset.imputer.filled())
    assert "lambdafunction" not in get_executed_plan(training_df)
    assert sorted(training_df.collect()) == sorted(
        dataset.rows.selectExpr(scoring_expr).collect()
    )
