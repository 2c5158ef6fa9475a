"""Parallel ARIMA forecasting for many monthly time series.

Each series needs a small iterative fit, for which Spark has no built-in aggregate. Spark builds and distributes the
series, and each fit processes the few dozen months of a single series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.sql import with_columns
from holdfast.sources.workspace import ship_package
from holdfast.timeline import shift_month


def _apply_per_series(
    series_df: DataFrame,
    by: Sequence[str],
    result_ddl: str,
    fit_fn: Callable[[list, date], Iterable[tuple]],
) -> DataFrame:
    """Apply ``fit_fn(totals, last_month)`` to each series and prepend the group key to each result row."""
    spark = series_df.sparkSession
    ship_package(spark)
    schema = StructType(
        [*(series_df.schema[name] for name in by), *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("month")
        key = [group[name][0].as_py() for name in by]
        results = fit_fn(group["total"].to_pylist(), group["month"][-1].as_py())
        rows = [
            dict(zip(arrow_schema.names, (*key, *result), strict=True))
            for result in results
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    # Fitting is CPU-heavy on little data, so set the partition count explicitly rather than by shuffle size.
    return (
        series_df.repartition(spark.sparkContext.defaultParallelism, *by)
        .groupBy(*by)
        .applyInArrow(fit_group, schema)
    )


def _build_lag_polynomial(params: np.ndarray, lag_step: int) -> np.ndarray:
    """Map unconstrained parameters, via partial autocorrelations, to a polynomial with all roots outside the unit circle."""
    coefficients = np.ones(1)
    for partial_autocorr in np.tanh(params):
        coefficients = np.append(coefficients, 0.0)
        coefficients = coefficients - partial_autocorr * coefficients[::-1]
    polynomial = np.zeros(len(params) * lag_step + 1)
    polynomial[::lag_step] = coefficients
    return polynomial


def _solve_least_squares(
    residual_fn: Callable[[np.ndarray], np.ndarray],
    n_params: int,
    max_iterations: int = 50,
) -> np.ndarray:
    """Minimize the squared residuals by Levenberg-Marquardt, starting from zero with a finite-difference Jacobian."""
    params, damping = np.zeros(n_params), 1.0
    residuals = residual_fn(params)
    for _ in range(max_iterations if n_params else 0):
        jacobian_t = np.stack(
            [
                (residual_fn(params + delta) - residuals) / 1e-6
                for delta in 1e-6 * np.eye(n_params)
            ]
        )
        trial_params = params - np.linalg.solve(
            jacobian_t @ jacobian_t.T + damping * len(residuals) * np.eye(n_params),
            jacobian_t @ residuals,
        )
        trial_residuals = residual_fn(trial_params)
        improvement = residuals @ residuals - trial_residuals @ trial_residuals
        if abs(improvement) <= 1e-7 * (residuals @ residuals):
            break
        if improvement > 0:
            params, residuals = trial_params, trial_residuals
        damping = max(damping / 4, 1e-9) if improvement > 0 else damping * 8
    return params


def _apply_ar_filter(
    history: np.ndarray, ar: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Extend ``history`` with the autoregressive filter, one step per input, and return the new values."""
    for value in inputs:
        history = np.append(history, value - ar[1:] @ history[::-1][: len(ar) - 1])
    return history[-len(inputs) :]


@dataclass(frozen=True)
class Arima:
    """An ARIMA model with ``order`` (p, d, q), ``seasonal_order`` (P, D, Q) and a seasonal ``period`` in months.

    Models with at most one order of differencing include a constant term (the mean or the drift).
    """

    order: tuple[int, int, int]
    seasonal_order: tuple[int, int, int] = (0, 0, 0)
    period: int = 12

    def forecast(
        self, totals: Sequence, steps: int = 1
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Fit by conditional least squares. Return forecasts and standard errors, or None if the series is too short."""
        (p, d, q), (seasonal_p, seasonal_d, seasonal_q) = (
            self.order,
            self.seasonal_order,
        )
        values = np.array(totals, dtype=float)
        n_params = p + q + seasonal_p + seasonal_q
        diff_polynomial = np.ones(1)
        for lag in [1] * d + [self.period] * seasonal_d:
            diff_polynomial = np.convolve(
                diff_polynomial, np.r_[1.0, np.zeros(lag - 1), -1.0]
            )
        n_obs = len(values) - (len(diff_polynomial) - 1) - p - seasonal_p * self.period
        if n_obs < n_params + 2:
            return None

        differenced = np.convolve(values, diff_polynomial, "valid")
        constant = differenced.mean() if d + seasonal_d <= 1 else 0.0
        scale = np.abs(differenced - constant).mean() or 1.0
        lag_matrix = np.subtract.outer(np.arange(n_obs), np.arange(n_obs))

        def build_polynomials(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ar = params[: p + seasonal_p]
            ma = params[p + seasonal_p :]
            return (
                np.convolve(
                    _build_lag_polynomial(ar[:p], 1),
                    _build_lag_polynomial(ar[p:], self.period),
                ),
                np.convolve(
                    _build_lag_polynomial(ma[:q], 1),
                    _build_lag_polynomial(ma[q:], self.period),
                ),
            )

        def compute_residuals(params: np.ndarray) -> np.ndarray:
            ar, ma = build_polynomials(params)
            ma_matrix = np.append(ma, np.zeros(n_obs))[lag_matrix]
            return np.linalg.solve(
                ma_matrix, np.convolve((differenced - constant) / scale, ar, "valid")
            )

        fitted_params = _solve_least_squares(compute_residuals, n_params)
        (ar, ma), residuals = (
            build_polynomials(fitted_params),
            compute_residuals(fitted_params) * scale,
        )
        integrated_ar = np.convolve(ar, diff_polynomial)
        ma_terms = np.convolve(np.append(residuals, np.zeros(steps)), ma)[
            n_obs : n_obs + steps
        ]
        forecasts = _apply_ar_filter(
            values, integrated_ar, ma_terms + constant * ar.sum()
        )
        impulse_response = _apply_ar_filter(
            np.zeros(len(integrated_ar)),
            integrated_ar,
            np.append(ma, np.zeros(steps))[:steps],
        )
        return forecasts, np.sqrt(
            residuals @ residuals / (n_obs - n_params) * np.cumsum(impulse_response**2)
        )


MODELS = {"arima": Arima((1, 1, 1)), "seasonal_arima": Arima((1, 1, 1), (0, 1, 1))}


def arima_forecast(
    series_df: DataFrame,
    by: Sequence[str],
    models: Mapping[str, Arima] = MODELS,
    steps: int = 1,
    n_backtests: int = 3,
) -> DataFrame:
    """Compute each model's ``forecast`` and ``std_error`` for ``steps`` months, skipping series too short for it.

    ``backtest_mae`` is the mean absolute error of one-step-ahead forecasts for the last ``n_backtests`` months,
    refitting on the data before each one. ``naive_mae`` is the error of a baseline that repeats the previous month.
    ``is_best`` marks the model with the lowest backtest error.
    """

    def fit_models(totals: list, last_month: date) -> Iterable[tuple]:
        values = np.array(totals, dtype=float)
        holdout_indices = range(max(len(values) - n_backtests, 1), len(values))
        for name, model in models.items():
            prediction = model.forecast(values, steps)
            if prediction is None:
                continue
            backtest_results = {t: model.forecast(values[:t]) for t in holdout_indices}
            errors = [
                (result[0][0] - values[t], values[t - 1] - values[t])
                for t, result in backtest_results.items()
                if result
            ]
            maes = (
                np.abs(errors).mean(axis=0)
                if errors and len(errors) == n_backtests
                else (None, None)
            )
            for step, (forecast, std_error) in enumerate(
                zip(*prediction, strict=True), 1
            ):
                yield name, shift_month(last_month, step), forecast, std_error, *maes

    ddl = "model string, forecast_month date, forecast double, std_error double, backtest_mae double, naive_mae double"
    rank_window = (
        f"PARTITION BY {', '.join(by)} ORDER BY backtest_mae NULLS LAST, model"
    )
    return with_columns(
        _apply_per_series(series_df, by, ddl, fit_models),
        is_best=f"rank() OVER ({rank_window}) = 1",
    )
