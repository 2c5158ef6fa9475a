"""Monthly activity time series and their autocorrelation.

A series is the set of rows that share the key columns ``by``, with one ``total`` per ``month`` and no gaps.
Its length is bounded by the calendar, regardless of the number of underlying events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import ratio
from holdfast.functions.sql import aggregate, with_columns, literal_array, melt
from holdfast.operators.activity import SPEND
from holdfast.operators.cleaning import normalize_city_names
from holdfast.operators.panel import (
    SAME_MONTH,
    Measure,
    event_count,
    build_snapshot_panel,
)
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import CUSTOMERS, ORDERS, USAGE
from holdfast.timeline import Period, month_start

MAX_LAG = 12

METRICS = (
    event_count("usage", USAGE, SAME_MONTH),
    event_count("orders", ORDERS, SAME_MONTH),
    Measure("spend", ORDERS, SAME_MONTH, SPEND),
)
CUSTOMER_SERIES_KEY = ("customer_id", "metric")
CITY_SERIES_KEY = ("level", "city", "metric")


def _unpivot_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    fields = {
        m.name: {"month": "snapshot_date", "total": f"cast({m.name} AS decimal(38,2))"}
        for m in METRICS
    }
    return melt(df, keys, "metric", fields)


def build_customer_series(silver: Silver, period: Period) -> DataFrame:
    """Build monthly usage, orders and spend per customer, from the signup month through the closure month."""
    return _unpivot_metrics(
        build_snapshot_panel(silver, METRICS, period), ["customer_id"]
    )


def build_city_series(silver: Silver, period: Period) -> DataFrame:
    """Build monthly usage, orders and spend per city and overall, including events after account closure."""
    customers = normalize_city_names(silver[CUSTOMERS])
    customers = with_columns(
        customers, city="coalesce(city, 'unknown')", closed_date="date(NULL)"
    )
    silver_without_closures = Silver(
        lambda source: customers if source == CUSTOMERS else silver[source]
    )
    panel_df = build_snapshot_panel(silver_without_closures, METRICS, period).join(
        customers.select("customer_id", "city"), "customer_id"
    )

    all_months_sql = (
        f"explode({literal_array(map(month_start, period.months))}) AS snapshot_date"
    )
    month_spine_df = (
        customers.select("city").distinct().selectExpr("city", all_months_sql)
    )
    sum_exprs = {metric.name: f"coalesce(sum({metric.name}), 0)" for metric in METRICS}
    city_totals_df = aggregate(
        panel_df.unionByName(month_spine_df, allowMissingColumns=True),
        ["city", "snapshot_date"],
        **sum_exprs,
    )

    rollup_df = city_totals_df.groupingSets(
        [["snapshot_date", "city"], ["snapshot_date"]], "snapshot_date", "city"
    ).agg(
        F.expr("if(grouping(city) = 1, 'total', 'city') AS level"),
        *(F.sum(name).alias(name) for name in sum_exprs),
    )
    return _unpivot_metrics(
        with_columns(rollup_df, city="coalesce(city, 'all')"), ["level", "city"]
    )


def _series_window_sql(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)} ORDER BY month"


def _compute_correlogram(
    series_df: DataFrame, by: Sequence[str], max_lag: int
) -> DataFrame:
    """Return one row per non-constant series, with ``n_months`` and the autocorrelations ``r_1`` to ``r_{max_lag}``."""
    full_window = f"{_series_window_sql(by)} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    lags = range(1, max_lag + 1)
    lagged_df = with_columns(
        with_columns(series_df, total="double(total)"),
        mean=f"avg(total) OVER ({full_window})",
        **{
            f"back_{lag}": f"lag(total, {lag}) OVER ({_series_window_sql(by)})"
            for lag in lags
        },
    )
    sum_squares = "sum((total - mean) * (total - mean))"
    correlations = {
        f"r_{lag}": ratio(f"sum((total - mean) * (back_{lag} - mean))", sum_squares)
        for lag in lags
    }
    summary_df = aggregate(
        lagged_df,
        by,
        n_months="int(count(*))",
        varies="min(total) < max(total)",
        **correlations,
    )
    return summary_df.filter("varies")


def _unpivot_lags(
    df: DataFrame, by: Sequence[str], prefix: str, max_lag: int, value_column: str
) -> DataFrame:
    return melt(
        df,
        by,
        "lag",
        {
            k: {"n_months": "n_months", value_column: f"{prefix}_{k}"}
            for k in range(1, max_lag + 1)
        },
    )


def autocorrelation(
    series_df: DataFrame, by: Sequence[str], max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute ``acf`` for each ``lag`` below the series length, centered on the mean of the whole series."""
    return _unpivot_lags(
        _compute_correlogram(series_df, by, max_lag), by, "r", max_lag, "acf"
    ).filter("lag < n_months")


def partial_autocorrelation(
    series_df: DataFrame, by: Sequence[str], max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute ``pacf`` for each ``lag`` below half the series length.

    The Durbin-Levinson recursion solves the Yule-Walker equations with two projections per order.
    """
    df = with_columns(_compute_correlogram(series_df, by, max_lag), unexplained="1D")
    for order in range(1, max_lag + 1):
        predicted = " + ".join(
            ["0D", *(f"weight_{j} * r_{order - j}" for j in range(1, order))]
        )
        pacf_column = f"partial_{order}"
        df = with_columns(
            with_columns(
                df, **{pacf_column: ratio(f"r_{order} - ({predicted})", "unexplained")}
            ),
            unexplained=f"unexplained * (1D - {pacf_column} * {pacf_column})",
            **{
                f"weight_{j}": f"weight_{j} - {pacf_column} * weight_{order - j}"
                for j in range(1, order)
            },
            **{f"weight_{order}": pacf_column},
        )
    return _unpivot_lags(df, by, "partial", max_lag, "pacf").filter(
        "2 * lag < n_months"
    )


def autoregressive_forecast(
    series_df: DataFrame, by: Sequence[str], min_months: int = 4
) -> DataFrame:
    """Fit an AR(1) model per series and forecast one month ahead, using the mean if the predictor is constant."""
    lagged_df = with_columns(
        with_columns(series_df, total="double(total)"),
        previous=f"lag(total) OVER ({_series_window_sql(by)})",
    )
    slope = f"if(min(previous) < max(previous), {ratio('covar_pop(total, previous)', 'var_pop(previous)')}, 0D)"
    intercept = f"regr_avgy(total, previous) - {slope} * avg(previous)"
    forecasts_df = aggregate(
        lagged_df,
        by,
        n_months="int(count(*))",
        slope=slope,
        intercept=intercept,
        forecast_month="add_months(max(month), 1)",
        forecast=f"{intercept} + {slope} * max_by(total, month)",
    )
    return forecasts_df.filter(f"n_months >= {min_months}")
