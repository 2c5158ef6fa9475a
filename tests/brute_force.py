"""Brute-force NumPy reference implementations of the metrics and model fits, used to verify Spark results."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd


def roc_auc(y, p) -> float:
    y, p = np.asarray(y), np.asarray(p)
    return (np.sign(np.subtract.outer(p[y == 1], p[y == 0])).mean() + 1) / 2


def average_precision(y, p) -> float:
    y, p = np.asarray(y), np.asarray(p)
    return np.mean([y[p >= score].mean() for score in p[y == 1]])


def f1(y, p, threshold: float) -> float:
    y = np.asarray(y)
    y_pred = np.asarray(p) >= threshold
    return 2 * y[y_pred].sum() / max(y.sum() + y_pred.sum(), 1)


def best_threshold(y, p) -> float:
    return max(
        (0.01 * step + 0.01 for step in range(99)),
        key=lambda threshold: f1(y, p, threshold),
    )


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def logistic(x, y, c: float = 1.0) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression with damped Newton steps and return the coefficients and intercept."""
    design = np.column_stack([np.asarray(x, float), np.ones(len(y))])
    penalty = np.diag([1 / c] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(80):
        p = sigmoid(design @ weights)
        gradient = design.T @ (p - np.asarray(y)) + penalty @ weights
        weights -= (
            np.linalg.solve(design.T * (p * (1 - p)) @ design + penalty, gradient) / 2
        )
    assert np.abs(gradient).max() < 1e-8
    return weights[:-1], weights[-1]


def standardized(df: pd.DataFrame, is_train: pd.Series) -> pd.DataFrame:
    """Median-impute and standardize each column using training set statistics."""
    finite_df = df.astype(float).replace([np.inf, -np.inf], np.nan)
    imputed_df = finite_df.fillna(finite_df[is_train].median()).fillna(0.0)
    train_df = imputed_df[is_train]
    return (imputed_df - train_df.mean()) / train_df.std(ddof=0).where(
        train_df.nunique() > 1, 1.0
    )


def dickey_fuller(series, lags: int) -> float | None:
    """Compute the ADF statistic by exact Gaussian elimination; None for collinear regressors or a perfect fit."""
    levels = np.array([Fraction(value) for value in series], object)
    diffs = np.diff(levels)
    dof = len(diffs) - 2 * lags - 2
    if dof < 1:
        return None
    rows = [
        [Fraction(1), *diffs[t - lags : t], levels[t], diffs[t]]
        for t in range(lags, len(diffs))
    ]
    gram = np.array(rows, object).T @ np.array(rows, object)
    for _ in range(lags + 1):
        if not gram[0, 0]:
            return None
        gram = gram[1:, 1:] - np.outer(gram[1:, 0], gram[0, 1:]) / gram[0, 0]
    (sxx, sxy), (_, syy) = gram
    determinant = sxx * syy - sxy * sxy
    return (
        math.copysign(math.sqrt(dof * sxy * sxy / determinant), sxy)
        if determinant
        else None
    )


def with_split(df: pd.DataFrame) -> pd.DataFrame:
    dates = pd.to_datetime(df.snapshot_date)
    split = pd.Series(None, df.index, object)
    split[dates.between("2024-09-01", "2025-08-01")] = "train"
    split[dates.between("2025-09-01", "2026-02-01")] = "validation"
    split[dates.between("2026-03-01", "2026-06-01")] = "test"
    return df.assign(split=split)
