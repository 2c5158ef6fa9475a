"""Score feature vectors with fitted models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numeric import sigmoid
from holdfast.functions.sql import with_columns, melt, quoted
from holdfast.models.jvm_forest import JvmForest
from holdfast.models.logistic import LogisticModel
from holdfast.models.preprocessing import MedianImputer, Standardizer
from holdfast.models.trees import Forest


def score_column(model: str) -> str:
    """Return the name of a model's probability column."""
    return f"p_{model.removeprefix('boost_')}"


def with_probabilities(
    df: DataFrame,
    models: Mapping[str, Forest | LogisticModel],
    imputer: MedianImputer,
    scaler: Standardizer | None = None,
) -> DataFrame:
    """Add a :func:`score_column` for each model. Column ``x`` must hold the imputer's features.

    Tree models use imputed features; logistic models use imputed and standardized ones. Scoring runs fully in the JVM.
    """
    features = list(imputer.medians)
    df = with_columns(df, _filled=imputer.filled())
    for name, model in models.items():
        if isinstance(model, Forest):
            df = JvmForest.of(df.sparkSession, model, features).with_log_odds(
                df, "_filled", "_log_odds"
            )
        else:
            df = with_columns(
                df, _log_odds=model.log_odds(scaler.standardized("_filled"), features)
            )
        df = with_columns(df, **{score_column(name): sigmoid("_log_odds")}).drop(
            "_log_odds"
        )
    return df.drop("_filled")


def unpivot_scores(
    df: DataFrame, model_names: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot each model's :func:`score_column` into long format: ``id_cols``, ``model`` and ``p``."""
    return melt(
        df,
        id_cols,
        "model",
        {model: {"p": quoted(score_column(model))} for model in model_names},
    )
