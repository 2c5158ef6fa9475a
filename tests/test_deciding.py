"""Tests for the ``pyspark.ml`` calibration, threshold tuning and evaluation stages."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import TrainValidationSplit
from holdfast.sources.readers import create_local_dataframe
from holdfast.stages.deciding import (
    CalibratedClassifier,
    PlattCalibrator,
    ProbabilityEvaluator,
    ThresholdTuner,
)


@pytest.fixture(scope="module")
def scores(spark):
    valid_rows = [(0.9, 1), (0.6, 0), (0.6, 1), (0.205, 0)]
    invalid_rows = [(None, 1), (float("nan"), 0), (0.99, None), (0.1, 2)]
    return create_local_dataframe(
        spark, [*valid_rows, *invalid_rows], "probability double, label int"
    )


def test_evaluator_matches_hand_computed_metrics_and_raises_when_undefined(scores):
    expected = {
        "pr_auc": (1 + 2 / 3) / 2,
        "roc_auc": 3.5 / 4,
        "f1": 0.8,
        "brier": (0.01 + 0.36 + 0.16 + 0.205**2) / 4,
    }
    for metric, value in expected.items():
        evaluator = ProbabilityEvaluator(metricName=metric)
        assert evaluator.evaluate(scores) == pytest.approx(
            value
        ) and evaluator.isLargerBetter() == (metric != "brier")
    with pytest.raises(ValueError, match="undefined"):
        ProbabilityEvaluator().evaluate(scores.filter("label = 0"))


def test_tuner_selects_lowest_optimal_threshold_and_predicts_null_for_missing_scores(
    scores,
):
    model = ThresholdTuner().fit(scores)
    assert model.getThreshold() == pytest.approx(0.21)
    assert [row.prediction for row in model.transform(scores).collect()] == [
        1,
        1,
        1,
        0,
        None,
        None,
        1,
        0,
    ]
    with pytest.raises(ValueError, match="no row"):
        ThresholdTuner().fit(scores.filter("false"))
    with pytest.raises(ValueError, match="both classes"):
        PlattCalibrator().fit(scores.filter("label = 1"))


def test_calibrated_mllib_estimator_supports_persistence_and_tuning(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [
        (x, int(x + rng.normal() > 0), i % 3 == 0)
        for i, x in enumerate(rng.normal(size=600).tolist())
    ]
    df = create_local_dataframe(spark, rows, "x double, label int, later boolean")
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    CalibratedClassifier(LogisticRegression(), validationIndicatorCol="later").save(
        str(tmp_path / "recipe")
    )
    classifier = CalibratedClassifier.load(str(tmp_path / "recipe"))

    param_grid = [{classifier.learner.maxIter: iterations} for iterations in (0, 20)]
    tuner = TrainValidationSplit(
        estimator=classifier,
        estimatorParamMaps=param_grid,
        evaluator=ProbabilityEvaluator(),
    )
    tuned_model = tuner.setSeed(1).fit(df)
    assert tuned_model.validationMetrics[1] > tuned_model.validationMetrics[0] + 0.2
    tuned_model.bestModel.save(str(tmp_path / "chain"))
    loaded_model = PipelineModel.load(str(tmp_path / "chain"))
    assert (
        loaded_model.transform(df).collect()
        == tuned_model.bestModel.transform(df).collect()
    )
