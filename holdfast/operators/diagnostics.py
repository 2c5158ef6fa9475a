"""Leakage, overfitting and stability diagnostics based on ROC-AUC and model coefficients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numeric import is_finite, ratio
from holdfast.functions.sql import aggregate, with_columns, case_when, literal
from holdfast.functions.vectors import cells, vectorize
from holdfast.operators.metrics import evaluate
from holdfast.sources.readers import create_local_dataframe

# Each band is (exclusive ROC-AUC lower bound, leakage status, recommended action).
LEAKAGE_BANDS = (
    (0.99, "severe", "stop"),
    (0.95, "review", "inspect_features"),
    (0.80, "normal", "proceed"),
    (float("-inf"), "weak", "add_features"),
)
# Near-perfect train AUC with a similar test AUC suggests leakage; a large gap either way suggests overfitting.
SUSPICIOUS_AUC = 0.99
NEGLIGIBLE_GAP = 0.02
OVERFIT_GAP = 0.05
# Absolute standardized coefficients above these thresholds warrant review or suggest leakage, respectively.
LARGE_COEFFICIENT = 2.0
LEAKY_COEFFICIENT = 3.0


def leakage_status(auc: str) -> str:
    """Return a SQL expression that maps a ROC-AUC to its leakage status, or to null if the AUC is null."""
    return case_when(
        {
            status: f"{auc} > {literal(threshold)}"
            for threshold, status, _ in LEAKAGE_BANDS
        }
    )


def diagnose_leakage_and_overfitting(
    metrics_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each group's gaps to train AUC, leakage status, action and gap verdict from ``roc_auc`` per ``split``."""
    auc_exprs = {
        f"{split}_auc": f"max(if(split = '{split}', roc_auc, NULL))"
        for split in ("train", "validation", "test")
    }
    gap = "abs(train_auc - test_auc)"
    gap_verdicts = {
        "leakage": f"{gap} < {literal(NEGLIGIBLE_GAP)} AND train_auc > {literal(SUSPICIOUS_AUC)}",
        "overfit": f"{gap} > {literal(OVERFIT_GAP)}",
    }
    return with_columns(
        aggregate(metrics_df, by, **auc_exprs),
        validation_gap="train_auc - validation_auc",
        test_gap="train_auc - test_auc",
        leakage_status=leakage_status("test_auc"),
        action=case_when(
            {
                action: f"test_auc > {literal(threshold)}"
                for threshold, _, action in LEAKAGE_BANDS
            }
        ),
        gap_verdict=case_when(gap_verdicts, "stable"),
    )


def compute_monthly_auc(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC-AUC, row count and churn rate for each group and snapshot that contains both classes."""
    metrics_df = with_columns(
        evaluate(scores_df, [*by, "snapshot_date"]),
        churn_rate=ratio("positives", "n_rows"),
    )
    return metrics_df.filter("roc_auc IS NOT NULL").select(
        *by, "snapshot_date", "roc_auc", "n_rows", "churn_rate"
    )


def compute_univariate_auc(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's ROC-AUC against label ``y`` over its finite values. ``strength`` ignores direction."""
    values_df = (
        cells(vectorize(df, columns), keep=["y"])
        .filter(is_finite("value"))
        .withColumnRenamed("value", "p")
    )
    feature_names_df = create_local_dataframe(
        df.sparkSession, enumerate(columns), "position int, feature string"
    )
    strength = "greatest(roc_auc, 1D - roc_auc)"
    return feature_names_df.join(
        evaluate(values_df, ["position"]), "position", "left"
    ).selectExpr(
        "feature",
        "coalesce(n_rows, 0) AS n_rows",
        "roc_auc",
        f"{strength} AS strength",
        f"{leakage_status(strength)} AS status",
    )


def rank_coefficients(coefficients_df: DataFrame) -> DataFrame:
    """Add magnitude, rank and a warning flag to a model's ``feature`` and ``coefficient`` rows."""
    magnitude = "abs(coefficient)"
    flags = {
        "possible_leak": f"{magnitude} > {literal(LEAKY_COEFFICIENT)}",
        "large": f"{magnitude} > {literal(LARGE_COEFFICIENT)}",
    }
    rank = f"row_number() OVER (ORDER BY {magnitude} DESC, feature)"
    return with_columns(
        coefficients_df,
        abs_coef=magnitude,
        coef_rank=rank,
        flag=case_when(flags, "none"),
    )
