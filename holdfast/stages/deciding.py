"""Pipeline stages for probability calibration and thresholding, plus an evaluator for Spark ML model selection.

All accept the positive-class probability as a double (the output of this package's learners) or an MLlib vector.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasThreshold,
    HasValidationIndicatorCol,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numeric import sigmoid
from holdfast.functions.sql import literal, quoted
from holdfast.models.calibration import fit_calibrators
from holdfast.operators.metrics import VALID_SCORE, find_best_thresholds, evaluate
from holdfast.sources.readers import require_columns
from holdfast.sources.workspace import materialize
from holdfast.stages.base import INPUT, Stage, StageWithParts, adding, param

METRICS = ("pr_auc", "roc_auc", "brier", "f1", "precision", "recall")

_MODEL_NAME = "stage"


def _get_positive_probability(df: DataFrame, col_name: str) -> Column:
    """Return the positive-class probability, with NaN replaced by null."""
    require_columns(df, [col_name], INPUT)
    column = F.col(quoted(col_name))
    value = (
        vector_to_array(column)[1]
        if isinstance(df.schema[col_name].dataType, VectorUDT)
        else column.cast("double")
    )
    return F.nanvl(value, F.lit(None))


class _ScoreInputMixin(Stage, HasLabelCol, HasProbabilityCol):
    def _scores(self, dataset: DataFrame) -> DataFrame:
        """Return rows with a binary label and a valid probability, in the long format the metrics expect."""
        require_columns(dataset, [self.getLabelCol()], INPUT)
        y = F.col(quoted(self.getLabelCol()))
        p = _get_positive_probability(dataset, self.getProbabilityCol())
        df = dataset.filter(y.isin(0, 1)).select(
            F.lit(_MODEL_NAME).alias("model"), y.cast("int").alias("y"), p.alias("p")
        )
        return df.filter(VALID_SCORE)


class _PlattParams(_ScoreInputMixin, HasOutputCol):
    def _defaults(self) -> dict:
        return {"outputCol": "calibrated"}


class PlattCalibrator(_PlattParams, Estimator):
    """Fits Platt scaling, a logistic regression of the label on the raw probability. Requires both classes."""

    def _fit(self, dataset: DataFrame) -> PlattModel:
        fit = fit_calibrators(self._scores(dataset)).get(_MODEL_NAME)
        if fit is None:
            raise ValueError("the rows to calibrate on must have both classes")
        return self._copyValues(
            PlattModel(slope=fit.weights["slope"], intercept=fit.intercept)
        )


class PlattModel(_PlattParams, Model):
    """Adds a calibrated probability column, which is null where the input probability is missing."""

    slope = param(
        "slope", "the log-odds gained from probability 0 to 1", TypeConverters.toFloat
    )
    intercept = param(
        "intercept", "the log-odds at probability 0", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slope, intercept = (
            literal(self.getOrDefault(term)) for term in (self.slope, self.intercept)
        )
        df = dataset.withColumn(
            "_values", _get_positive_probability(dataset, self.getProbabilityCol())
        )
        return adding(
            df,
            {self.getOutputCol(): F.expr(sigmoid(f"{slope} * _values + {intercept}"))},
        )


class ThresholdTuner(_ScoreInputMixin, HasPredictionCol, Estimator):
    """Finds the lowest threshold that maximizes F1, searching 0.01 to 0.99 in steps of 0.01 in a single pass."""

    def _fit(self, dataset: DataFrame) -> ThresholdModel:
        best = find_best_thresholds(self._scores(dataset), ["model"]).first()
        if best is None:
            raise ValueError("no row has both a label and a probability")
        return self._copyValues(ThresholdModel(threshold=best.threshold))


class ThresholdModel(Stage, HasProbabilityCol, HasPredictionCol, HasThreshold, Model):
    """Predicts 1 at or above the threshold, 0 below it, and null where the probability is missing."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_positive = (
            _get_positive_probability(dataset, self.getProbabilityCol())
            >= self.getThreshold()
        )
        return adding(dataset, {self.getPredictionCol(): is_positive.cast("int")})


class CalibratedClassifier(
    StageWithParts, _PlattParams, HasPredictionCol, HasValidationIndicatorCol, Estimator
):
    """Fits any ``learner``, then a calibrator and threshold on held-out data, and returns one ``PipelineModel``.

    Rows flagged in ``validationIndicatorCol`` are used only for calibration and threshold tuning; the rest are used
    only to train the learner. ``probabilityCol`` names the learner's output. The added columns default to
    ``calibrated`` and ``decision``, because MLlib's learners already add a ``prediction`` column.
    """

    def __init__(self, learner: Estimator | None = None, **params):
        super().__init__(**params)
        self.learner = learner

    def _defaults(self) -> dict:
        return super()._defaults() | {"predictionCol": "decision"}

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        label_col = self.getLabelCol()
        raw_col = self.getProbabilityCol()
        calibrated_col = self.getOutputCol()
        require_columns(dataset, [label_col, self.getValidationIndicatorCol()], INPUT)
        is_validation = f"({quoted(self.getValidationIndicatorCol())} IS TRUE)"
        model = self.learner.fit(dataset.filter(f"NOT {is_validation}"))
        scores_df = materialize(
            model.transform(dataset.filter(is_validation)).select(
                quoted(label_col), quoted(raw_col)
            )
        )
        calibrator = PlattCalibrator(
            labelCol=label_col, probabilityCol=raw_col, outputCol=calibrated_col
        )
        tuner = ThresholdTuner(
            labelCol=label_col,
            probabilityCol=calibrated_col,
            predictionCol=self.getPredictionCol(),
        )
        return PipelineModel(
            [model, *Pipeline(stages=[calibrator, tuner]).fit(scores_df).stages]
        )

    def copy(self, extra: dict | None = None) -> CalibratedClassifier:
        """Return a copy with ``extra`` also applied to the learner, so Spark's tuners can set its hyperparameters."""
        copied = super().copy(extra)
        copied.learner = self.learner.copy(extra)
        return copied

    def save_parts(self, spark: SparkSession, folder: str) -> None:
        Pipeline(stages=[self.learner]).save(folder)

    def load_parts(self, spark: SparkSession, folder: str) -> None:
        (self.learner,) = Pipeline.load(folder).getStages()


class ProbabilityEvaluator(_ScoreInputMixin, HasThreshold, Evaluator):
    """Computes an exact metric (average precision by default) over all scored rows, for tuners like ``CrossValidator``.

    Spark's built-in evaluator bins scores and linearly interpolates the precision-recall curve, which inflates the
    metric for models with few distinct scores. An undefined metric raises ``ValueError`` instead of being ranked.
    """

    metricName = param(
        "metricName", f"one of {', '.join(METRICS)}", TypeConverters.toString
    )

    def _defaults(self) -> dict:
        return {"metricName": METRICS[0]}

    def _evaluate(self, dataset: DataFrame) -> float:
        metric = self.getOrDefault(self.metricName)
        if metric not in METRICS:
            raise ValueError(f"the metric must be one of {', '.join(METRICS)}")
        result = evaluate(
            materialize(self._scores(dataset)), ["model"], self.getThreshold()
        ).first()
        if result is None or result[metric] is None:
            raise ValueError(f"{metric} is undefined on these rows")
        return result[metric]

    def isLargerBetter(self) -> bool:
        return self.getOrDefault(self.metricName) != "brier"
