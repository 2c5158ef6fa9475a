"""The augmented Dickey-Fuller test for any number of monthly series, using cross products aggregated in Spark.

The regressors are orthogonalized one at a time (modified Gram-Schmidt) with window functions that share a single
shuffle. Solving the normal equations instead would square the condition number, so a single very large order could
exhaust the floating-point precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numeric import ratio, ratio_or_zero
from holdfast.functions.sql import aggregate, with_columns, literal

# The large-sample 5% critical value of the Dickey-Fuller test with a constant and no trend.
CRITICAL_VALUE = -2.86
# A column retaining less than this fraction of its sum of squares is collinear; the residual is rounding error.
COLLINEARITY_TOLERANCE = 1e-24


def run_adf_test(
    series_df: DataFrame, by: Sequence[str], num_lags: int = 1
) -> DataFrame:
    """Return the ADF ``statistic`` of each series and whether it is ``stationary`` at the 5% level.

    The statistic is the t-value of the lagged level when regressing the first difference on that level, a constant and
    ``num_lags`` lagged differences. Both outputs are null if the series is too short, the regressors are collinear or
    the fit is perfect.
    """
    if num_lags < 0:
        raise ValueError("the number of lagged differences can't be negative")
    series_window = f"PARTITION BY {', '.join(by)} ORDER BY month"
    full_window = f"OVER ({series_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    lag_exprs = [
        "total",
        *(
            f"lag(total, {lag}) OVER ({series_window})"
            for lag in range(1, num_lags + 2)
        ),
    ]
    terms = {
        f"_lag_{lag}": f"{lag_exprs[lag]} - {lag_exprs[lag + 1]}"
        for lag in range(1, num_lags + 1)
    }
    terms |= {"_level": lag_exprs[1], "_change": f"total - {lag_exprs[1]}"}

    # Take differences and subtract the minimum before casting to double, so these steps are exact for decimals.
    df = with_columns(
        series_df,
        **{
            name: f"if(isnull({lag_exprs[-1]}), NULL, {term})"
            for name, term in terms.items()
        },
    )
    df = with_columns(
        df,
        **{
            f"{name}_raw": f"double({name} - min({name}) {full_window})"
            for name in terms
        },
    )
    df = with_columns(
        df, **{name: f"{name}_raw - avg({name}_raw) {full_window}" for name in terms}
    )
    names = list(terms)
    for i, pivot in enumerate(names[:-1], 1):
        sum_squares = f"sum({pivot} * {pivot}) {full_window}"
        slopes = {
            f"{name}_slope": ratio_or_zero(
                f"sum({pivot} * {name}) {full_window}", sum_squares
            )
            for name in names[i:]
        }
        df = with_columns(
            with_columns(df, **slopes),
            **{name: f"{name} - {name}_slope * {pivot}" for name in names[i:]},
        )

    residual_dof = f"(count(_change) - {num_lags + 2})"
    independence_checks = (
        f"sum({name} * {name}) > {literal(COLLINEARITY_TOLERANCE)} * sum({name}_raw * {name}_raw)"
        for name in names
    )
    t_value = f"max(_change_slope) * sqrt({ratio(f'{residual_dof} * sum(_level * _level)', 'sum(_change * _change)')})"
    statistics_df = aggregate(
        df,
        by,
        statistic=f"if({residual_dof} > 0 AND {' AND '.join(independence_checks)}, {t_value}, NULL)",
    )
    return with_columns(
        statistics_df, stationary=f"statistic < {literal(CRITICAL_VALUE)}"
    )
