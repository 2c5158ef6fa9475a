"""Temporal features: lags, rolling statistics and trends of the monthly variables, and recency.

A feature is named after its variable and its transform, as in ``spend_rolling_mean_3m``. The only window
functions are the lags of each variable; every transform is plain arithmetic on those. All 379 features
therefore take one window pass, and requesting a subset computes only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.sql import with_columns, literal
from holdfast.operators.activity import DOWNGRADE
from holdfast.operators.monthly import MONTHLY_VARIABLES, get_required_measures
from holdfast.operators.panel import (
    Measure,
    days_since,
    lag_sql,
    last_day,
    build_snapshot_panel,
)
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import (
    ORDERS,
    PAYMENTS,
    SNAPSHOT_KEY,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
)
from holdfast.timeline import Period

LAGS = (1, 2, 3)
ROLLING_MONTHS = (1, 3, 6)
# Minimum denominator for a relative change. The result isn't clipped, so going from 0 to 1 gives a million.
MIN_DENOMINATOR = 1e-6


class RollingWindow(NamedTuple):
    """Column names and SQL expressions for statistics over a variable's most recent monthly values.

    Rolling statistics ignore nulls and return null if every value is null.
    """

    variable: str
    months: int

    @property
    def values(self) -> list[str]:
        """Column names of the current and lagged values, newest first."""
        return [f"{self.variable}_back_{lag}" for lag in range(self.months)]

    @property
    def shared(self) -> dict[str, str]:
        """Intermediate columns shared by several rolling statistics."""
        if self.months == 1 or self.months not in ROLLING_MONTHS:
            return {}
        return {
            self._column("count"): " + ".join(
                f"double(isnotnull({value}))" for value in self.values
            ),
            self._column("total"): _null_safe_sum_sql(reversed(self.values)),
            self._column("low"): f"least({', '.join(self.values)})",
        }

    def _column(self, name: str) -> str:
        return f"{self.variable}_{name}_of_{self.months}"

    def rolling(self, statistic: str) -> str:
        """Return SQL for the rolling sum, mean, min, max or sample standard deviation.

        The standard deviation uses offsets from the minimum, so it is exactly 0 when all values are equal.
        """
        if self.months == 1:
            return (
                f"{self.values[0]} - {self.values[0]}"
                if statistic == "std"
                else self.values[0]
            )
        count, total, minimum = self.shared
        offsets = [f"{value} - {minimum}" for value in self.values]
        variance_numerator = f"{count} * {_null_safe_sum_sql(f'pow({offset}, 2D)' for offset in offsets)} - pow({_null_safe_sum_sql(offsets)}, 2D)"
        return {
            "sum": f"if({count} > 0D, {total}, NULL)",
            "mean": f"try_divide({total}, {count})",
            "std": f"if({count} > 0D, sqrt(({variance_numerator}) / greatest({count} * ({count} - 1D), 1D)), NULL)",
            "min": minimum,
            "max": f"greatest({', '.join(self.values)})",
        }[statistic]

    def oldest(self) -> str:
        """Return the column name of the oldest value in the window."""
        return self.values[-1]

    def change(self) -> str:
        """Return SQL for the newest value minus the oldest."""
        return f"({self.values[0]} - {self.oldest()})"

    def relative_change(self) -> str:
        """Return SQL for the change as a fraction of the oldest value's magnitude."""
        return f"{self.change()} / greatest(abs({self.oldest()}), {literal(MIN_DENOMINATOR)})"

    def slope(self) -> str:
        """Return SQL for the change per month, which equals the least-squares slope for a three-month window."""
        return f"{self.change()} / {self.months - 1}D"


def _null_safe_sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(f'coalesce({term}, 0D)' for term in terms)})"


# The 22 transforms of the full feature set, mapping each name suffix to its window length in months and its formula.
TRANSFORMS: dict[str, tuple[int, Callable[[RollingWindow], str]]] = {
    "": (1, RollingWindow.oldest),
    **{f"_lag_{lag}": (lag + 1, RollingWindow.oldest) for lag in LAGS},
    **{
        f"_rolling_{statistic}_{months}m": (
            months,
            partial(RollingWindow.rolling, statistic=statistic),
        )
        for months in ROLLING_MONTHS
        for statistic in ("sum", "mean", "std", "min", "max")
    },
    "_change_1m": (2, RollingWindow.change),
    "_pct_change_1m": (2, RollingWindow.relative_change),
    "_slope_3m": (3, RollingWindow.slope),
}
# Transform aliases used by the reduced feature set.
_TRANSFORM_ALIASES = {
    "_count_3m": TRANSFORMS["_rolling_sum_3m"],
    "_count_6m": TRANSFORMS["_rolling_sum_6m"],
    "_count_slope_3m": TRANSFORMS["_slope_3m"],
}

_WINDOW_FEATURES = {
    variable + suffix: (RollingWindow(variable, months), formula)
    for variable in MONTHLY_VARIABLES
    for suffix, (months, formula) in (TRANSFORMS | _TRANSFORM_ALIASES).items()
}

RECENCY_FEATURES = {
    "days_since_last_usage": last_day("last_usage", USAGE),
    "days_since_last_order": last_day("last_order", ORDERS),
    "days_since_last_payment": last_day("last_payment", PAYMENTS),
    "days_since_last_support_ticket": last_day("last_ticket", TICKETS),
    "days_since_last_downgrade": last_day(
        "last_downgrade", SUBSCRIPTIONS, where=DOWNGRADE
    ),
}

FULL_FEATURES = (
    *(variable + suffix for variable in MONTHLY_VARIABLES for suffix in TRANSFORMS),
    *RECENCY_FEATURES,
)

# The 66 window features of the reduced feature set, by business area.
ENGAGEMENT_FEATURES = (
    "usage_lag_1",
    "usage_lag_2",
    "usage_lag_3",
    "usage_rolling_mean_3m",
    "usage_rolling_mean_6m",
    "usage_rolling_std_3m",
    "usage_pct_change_1m",
    "active_days_lag_1",
    "active_days_lag_2",
    "active_days_lag_3",
    "active_days_rolling_mean_3m",
    "active_days_rolling_mean_6m",
    "active_days_rolling_min_3m",
    "active_days_slope_3m",
)
SPEND_ORDER_FEATURES = (
    "spend_lag_1",
    "spend_lag_2",
    "spend_lag_3",
    "spend_rolling_mean_3m",
    "spend_rolling_mean_6m",
    "spend_rolling_std_3m",
    "spend_rolling_min_3m",
    "spend_change_1m",
    "spend_pct_change_1m",
    "spend_slope_3m",
    "orders_lag_1",
    "orders_lag_2",
    "orders_lag_3",
    "orders_rolling_mean_3m",
    "orders_rolling_mean_6m",
    "orders_pct_change_1m",
    "completed_orders_lag_1",
    "completed_orders_lag_2",
    "completed_orders_lag_3",
    "completed_orders_rolling_mean_3m",
    "completed_orders_rolling_std_6m",
)
PAYMENT_FEATURES = (
    "payment_count_lag_1",
    "payment_count_rolling_mean_6m",
    "payment_count_rolling_min_6m",
    "payment_success_rolling_mean_6m",
    "payment_success_rolling_sum_3m",
    "payment_success_rolling_sum_6m",
    "payment_success_count_slope_3m",
    "payment_failure_rolling_max_6m",
    "payment_success_rate_rolling_mean_3m",
    "payment_success_rate_rolling_min_3m",
    "payment_success_rate_rolling_std_6m",
    "payment_success_rate_lag_3",
    "payment_success_rate_slope_3m",
)
SUPPORT_FEATURES = (
    "support_ticket_lag_1",
    "support_ticket_rolling_sum_3m",
    "support_ticket_rolling_std_6m",
    "csat_rolling_mean_3m",
    "csat_rolling_min_6m",
)
PLAN_CHANGE_FEATURES = (
    "downgrade_lag_1",
    "downgrade_count_3m",
    "downgrade_count_6m",
    "upgrade_count_6m",
    "subscription_change_count_3m",
    "subscription_change_rolling_std_6m",
)
MARKETING_FEATURES = (
    "marketing_interaction_lag_1",
    "marketing_interaction_rolling_mean_6m",
    "marketing_interaction_rolling_std_3m",
    "marketing_interaction_slope_3m",
    "marketing_click_rate_rolling_mean_3m",
    "marketing_click_rate_rolling_mean_6m",
    "marketing_click_rate_rolling_min_6m",
)
REDUCED_FEATURES = (
    *ENGAGEMENT_FEATURES,
    *SPEND_ORDER_FEATURES,
    *PAYMENT_FEATURES,
    *SUPPORT_FEATURES,
    *PLAN_CHANGE_FEATURES,
    *MARKETING_FEATURES,
    *RECENCY_FEATURES,
)


def variable_of(feature: str) -> str:
    """Return the monthly variable that a feature is computed from, or ``recency`` for a recency feature."""
    return (
        "recency"
        if feature in RECENCY_FEATURES
        else _WINDOW_FEATURES[feature][0].variable
    )


class TemporalFeatures:
    """A list of temporal features, with the panel measures and lookback required to compute them."""

    def __init__(self, names: Sequence[str] = FULL_FEATURES):
        unknown = [
            name
            for name in names
            if name not in _WINDOW_FEATURES and name not in RECENCY_FEATURES
        ]
        if unknown:
            raise ValueError(f"unknown temporal features: {', '.join(unknown)}")
        self.names = tuple(names)
        self._windows = {
            name: _WINDOW_FEATURES[name] for name in names if name in _WINDOW_FEATURES
        }
        self._longest = {
            window.variable: window
            for window in sorted(window for window, _ in self._windows.values())
        }

    @property
    def measures(self) -> list[Measure]:
        """The panel measures required by the features."""
        recency_measures = [
            RECENCY_FEATURES[name] for name in self.names if name in RECENCY_FEATURES
        ]
        return get_required_measures(self._longest) + recency_measures

    @property
    def lookback(self) -> int:
        """The number of earlier snapshots required by the features."""
        return max((window.months for window in self._longest.values()), default=1) - 1

    def select(
        self, panel_df: DataFrame, calendar: Period, keep: Sequence[str] = SNAPSHOT_KEY
    ) -> DataFrame:
        """Return the ``keep`` columns and the features for the panel rows within ``calendar``."""
        return self.from_histories(self.with_histories(panel_df, calendar), keep)

    def with_histories(self, panel_df: DataFrame, calendar: Period) -> DataFrame:
        """Add each variable's current and lagged monthly values, then filter the panel to ``calendar``."""
        history_columns = {
            variable: window.values for variable, window in self._longest.items()
        }
        current_df = with_columns(
            panel_df,
            **{
                columns[0]: MONTHLY_VARIABLES[name].expression
                for name, columns in history_columns.items()
            },
        )
        lag_exprs = {
            name: lag_sql(current_column, lag)
            for current_column, *lag_columns in history_columns.values()
            for lag, name in enumerate(lag_columns, 1)
        }
        return with_columns(current_df, **lag_exprs).filter(calendar.holds())

    def from_histories(
        self, df: DataFrame, keep: Sequence[str] = SNAPSHOT_KEY
    ) -> DataFrame:
        """Return the ``keep`` columns and the features from :meth:`with_histories` output, regardless of row order."""
        shared_exprs = {
            name: sql
            for window, _ in self._windows.values()
            for name, sql in window.shared.items()
        }
        feature_exprs = {
            name: formula(window) for name, (window, formula) in self._windows.items()
        }
        feature_exprs |= {
            name: days_since(measure.name) for name, measure in RECENCY_FEATURES.items()
        }
        return with_columns(df, **shared_exprs).selectExpr(
            *keep, *(f"{feature_exprs[name]} AS {name}" for name in self.names)
        )


def compute_temporal_features(
    silver: Silver, calendar: Period, names: Sequence[str] = FULL_FEATURES
) -> DataFrame:
    """Compute the named features for every customer snapshot, using only events strictly before the snapshot date."""
    features = TemporalFeatures(names)
    return features.select(
        build_snapshot_panel(silver, features.measures, calendar, features.lookback),
        calendar,
    )
