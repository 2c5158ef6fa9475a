"""Test time-series statistics against reference linear algebra and forecasts against known processes."""

import random
from decimal import Decimal

import numpy as np
import pytest

from holdfast.operators.forecasting import Arima
from holdfast.operators.series import build_customer_series
from holdfast.operators.stationarity import run_adf_test
from holdfast.plans import timeseries
from holdfast.plans.sql import render_sql
from holdfast.sources.readers import create_local_dataframe, read_silver
from holdfast.timeline import DEFAULT_TIMELINE, month_start
from tests import brute_force
from tests.support import day, get_executed_plan, run_sql


def test_partial_autocorrelations_solve_yule_walker_equations(spark, awkward):
    expected = {}
    acf_pdf = (
        run_sql(awkward, render_sql("customer_autocorrelation"))
        .to_pandas()
        .sort_values("lag")
    )
    for (customer_id, metric, n_months), group in acf_pdf.groupby(
        ["customer_id", "metric", "n_months"]
    ):
        acf = np.append(1.0, group.acf)
        for lag in group.lag[2 * group.lag < n_months]:
            acf_matrix = acf[np.abs(np.subtract.outer(range(lag), range(lag)))]
            expected[customer_id, metric, lag, n_months] = np.linalg.solve(
                acf_matrix, acf[1 : lag + 1]
            )[-1]
    actual = {
        tuple(row[:4]): row.pacf
        for row in timeseries.customer_partial_autocorrelation(spark, awkward).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-9)


def _compute_t_statistic(levels: np.ndarray, lags: int) -> float:
    diffs = np.diff(levels)
    design = np.array(
        [[levels[t], 1.0, *diffs[t - lags : t]] for t in range(lags, len(diffs))]
    )
    if (
        np.linalg.matrix_rank(np.column_stack([design, diffs[lags:]]))
        <= design.shape[1]
    ):
        return np.nan
    coefficients, (rss,), _, _ = np.linalg.lstsq(design, diffs[lags:])
    return coefficients[0] / np.sqrt(
        rss / (len(design) - design.shape[1]) * np.linalg.inv(design.T @ design)[0, 0]
    )


@pytest.mark.parametrize("lags", [1, 3])
def test_adf_statistic_matches_ols_t_statistic(spark, awkward, lags):
    totals = (
        run_sql(awkward, render_sql("behavior_series")).to_pandas().sort_values("month")
    )
    expected = {
        key: _compute_t_statistic(group.total.to_numpy(), lags)
        for key, group in totals.groupby(["level", "city", "metric"])
    }
    rows = timeseries.city_stationarity_test(spark, awkward, lags=lags).collect()
    actual = {
        tuple(row[:3]): row.statistic for row in rows if row.statistic is not None
    }
    assert actual == pytest.approx(
        {key: value for key, value in expected.items() if not np.isnan(value)}, rel=1e-7
    )
    assert len(actual) < len(rows) == len(expected)
    assert all(
        row.stationary == (None if row.statistic is None else row.statistic < -2.86)
        for row in rows
    )


def _approx_values(values: dict) -> dict:
    return {
        key: None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)
        for key, value in values.items()
    }


@pytest.mark.parametrize("lags", [0, 1, 2])
def test_adf_statistic_is_exact_for_scaled_shifted_and_degenerate_series(spark, lags):
    rng = random.Random(lags)
    series = [
        [rng.randint(0, max_value) for _ in range(rng.randint(1, 38))]
        for max_value in (1, 50)
        for _ in range(100)
    ]
    series += [
        [7] * 20,
        list(range(20)),
        [0, 3] * 10,
        [2**month for month in range(20)],
    ]
    series += [[0] * 19 + [4], [4] + [0] * 19]
    series += [
        [rng.randint(0, 50) + 10**7 * (month == spike_month) for month in range(38)]
        for spike_month in range(38)
    ]
    rows = []
    for series_id, totals in enumerate(series):
        scale, shift = rng.randint(1, 10**6), rng.randint(-(10**19), 10**19)
        rows += [
            (series_id, month_start(i), Decimal(total * scale + shift) / 100)
            for i, total in enumerate(totals)
        ]
    adf_df = run_adf_test(
        create_local_dataframe(spark, rows, "id int, month date, total decimal(38,2)"),
        ["id"],
        lags,
    )
    expected = {
        series_id: brute_force.dickey_fuller(totals, lags)
        for series_id, totals in enumerate(series)
    }
    assert dict(adf_df.select("id", "statistic").collect()) == _approx_values(expected)


def test_customer_adf_runs_in_jvm_without_extra_shuffle(spark, awkward):
    series_df = build_customer_series(
        read_silver(spark, awkward), DEFAULT_TIMELINE.history
    )
    adf_df = timeseries.customer_stationarity_test(spark, awkward)
    assert "Python" not in get_executed_plan(adf_df)
    assert get_executed_plan(adf_df).count("Exchange") == get_executed_plan(
        series_df
    ).count("Exchange")
    groups = (
        series_df.toPandas().sort_values("month").groupby(["customer_id", "metric"])
    )
    expected = {key: brute_force.dickey_fuller(group.total, 1) for key, group in groups}
    assert {row[:2]: row.statistic for row in adf_df.collect()} == _approx_values(
        expected
    )


def test_arima_extrapolates_trend_and_seasonality():
    months = np.arange(40)
    seasonal = 100 + 2 * months + 30 * (months % 12 == 2)
    assert Arima((1, 1, 1), (0, 1, 1)).forecast(seasonal[:38], 2)[0] == pytest.approx(
        seasonal[38:]
    )
    assert Arima((1, 1, 1)).forecast(5 + 3 * months[:38], 2)[0] == pytest.approx(
        [119, 122]
    )
    assert Arima((1, 1, 1), (0, 1, 1)).forecast(seasonal[:15]) is None


def test_arima_recovers_simulated_arma_process():
    shocks = np.random.default_rng(4).normal(size=400)
    values = [0.0]
    for previous_shock, shock in zip(shocks, shocks[1:], strict=False):
        values.append(0.7 * values[-1] + shock + 0.4 * previous_shock)
    forecasts, std_errors = Arima((1, 0, 1)).forecast(np.add(values, 50), 2)
    conditional_mean = 0.7 * values[-1] + 0.4 * shocks[-1]
    assert forecasts == pytest.approx(
        [50 + conditional_mean, 50 + 0.7 * conditional_mean], abs=0.3
    )
    assert std_errors == pytest.approx([1.0, np.hypot(1.0, 1.1)], rel=0.1)


def test_every_city_series_gets_both_forecasts(spark, small):
    totals = (
        run_sql(small, render_sql("behavior_series")).to_pandas().sort_values("month")
    )
    forecasts = timeseries.seasonal_forecast(spark, small).toPandas()
    group_columns = ["level", "city", "metric"]
    assert len(forecasts) == 2 * totals.groupby(group_columns).ngroups
    assert set(forecasts.forecast_month) == {day("2026-09-01")}
    assert np.isfinite(
        forecasts[["forecast", "std_error", "backtest_mae", "naive_mae"]]
    ).all(axis=None)
    assert (forecasts.groupby(group_columns).is_best.sum() == 1).all()
    total_usage_filter = "level == 'total' and metric == 'usage'"
    assert (
        forecasts.query(total_usage_filter).backtest_mae.max()
        < 0.15 * totals.query(total_usage_filter).total.iloc[-1]
    )
