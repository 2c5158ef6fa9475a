"""Time series analysis jobs for monthly usage, orders and spend, per customer and per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import with_columns
from holdfast.operators import forecasting, series
from holdfast.operators.series import (
    CITY_SERIES_KEY,
    CUSTOMER_SERIES_KEY,
    build_city_series,
    build_customer_series,
)
from holdfast.operators.stationarity import run_adf_test
from holdfast.sources.readers import read_silver
from holdfast.timeline import DEFAULT_TIMELINE, Timeline


def behavior_series(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build gap-filled monthly totals of usage, orders and spend, overall and per city."""
    return with_columns(
        build_city_series(read_silver(spark, data_dir), timeline.history),
        total="double(total)",
    )


def customer_autocorrelation(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute the autocorrelation (ACF) of each customer's monthly series to detect persistence and yearly seasonality."""
    return series.autocorrelation(
        build_customer_series(read_silver(spark, data_dir), timeline.history),
        CUSTOMER_SERIES_KEY,
    )


def customer_partial_autocorrelation(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute the partial autocorrelation (PACF) of each customer's monthly series to help choose the lag order."""
    monthly_df = build_customer_series(read_silver(spark, data_dir), timeline.history)
    return series.partial_autocorrelation(monthly_df, CUSTOMER_SERIES_KEY)


def customer_next_month_forecast(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast next month's values for each customer with an AR(1) model per series."""
    monthly_df = build_customer_series(read_silver(spark, data_dir), timeline.history)
    return series.autoregressive_forecast(monthly_df, CUSTOMER_SERIES_KEY)


def city_stationarity_test(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = DEFAULT_TIMELINE,
    lags: int = 1,
) -> DataFrame:
    """Test the overall and per-city monthly totals for stationarity (augmented Dickey-Fuller)."""
    return run_adf_test(
        build_city_series(read_silver(spark, data_dir), timeline.history),
        CITY_SERIES_KEY,
        lags,
    )


def customer_stationarity_test(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = DEFAULT_TIMELINE,
    lags: int = 1,
) -> DataFrame:
    """Test each customer's monthly series for stationarity to distinguish stable behavior from drift."""
    return run_adf_test(
        build_customer_series(read_silver(spark, data_dir), timeline.history),
        CUSTOMER_SERIES_KEY,
        lags,
    )


def seasonal_forecast(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast next month's overall and per-city totals with ARIMA and seasonal ARIMA, and backtest both."""
    return forecasting.arima_forecast(
        build_city_series(read_silver(spark, data_dir), timeline.history),
        CITY_SERIES_KEY,
    )
