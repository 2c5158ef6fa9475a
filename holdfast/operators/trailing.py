"""Features over the last 30, 60 or 90 days before a snapshot, or over the whole history up to it."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.dates import month_start_of
from holdfast.functions.numeric import flag, ratio
from holdfast.functions.sql import aggregate, with_columns, is_in, alias_expressions
from holdfast.operators.activity import ACTIVITIES, PAID_TIERS, SPEND, SUCCESSFUL
from holdfast.operators.grid import MONTHS_SINCE_SIGNUP
from holdfast.operators.panel import (
    TO_DATE,
    Measure,
    day_count,
    days_since,
    lag_sql,
    event_count,
    join_snapshots,
    last_day,
    rolling_sql,
    build_snapshot_panel,
    trailing,
)
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import (
    CUSTOMERS,
    MARKETING,
    ORDERS,
    PAYMENTS,
    SNAPSHOT_KEY,
    TICKETS,
    USAGE,
)
from holdfast.timeline import Period

# No trailing feature looks further back than two snapshots.
LOOKBACK_MONTHS = 2


class FeatureGroup(NamedTuple):
    """Features defined as SQL expressions over the panel columns of ``measures``."""

    measures: tuple[Measure, ...]
    columns: dict[str, str]


_DAYS_SINCE_ACTIVITY = days_since(
    f"greatest({', '.join(f'last_active_{a.kind}' for a in ACTIVITIES)})"
)
ACTIVITY_RECENCY = FeatureGroup(
    (
        *(
            last_day(f"last_active_{a.kind}", a.source, where=a.condition)
            for a in ACTIVITIES
        ),
        last_day("last_login", USAGE, where="event_type = 'login'"),
    ),
    {
        "days_since_last_activity": _DAYS_SINCE_ACTIVITY,
        "days_since_last_activity_lag1m": lag_sql(_DAYS_SINCE_ACTIVITY),
        "days_since_last_login": days_since("last_login"),
        "days_since_last_usage_event": days_since("last_active_usage"),
    },
)

_ACTIVITY_SLOPE = f"(days_30 - {lag_sql('days_30', 2)}) / 2D"
ACTIVE_DAYS = FeatureGroup(
    (
        *(day_count(f"days_{days}", USAGE, trailing(days)) for days in (30, 60, 90)),
        # The first day of a 31-day month falls outside every snapshot's 30-day window.
        last_day(
            "last_windowed_use",
            USAGE,
            where="datediff(last_day(event_date), event_date) < 30",
        ),
    ),
    {
        **{f"total_active_days_{days}d": f"int(days_{days})" for days in (30, 60, 90)},
        "activity_slope_3m": _ACTIVITY_SLOPE,
        "is_declining_engagement": flag(f"{_ACTIVITY_SLOPE} < 0"),
        "reactivation_flag": flag(
            f"days_30 > 0 AND {lag_sql('days_30')} = 0 AND {lag_sql('last_windowed_use')} IS NOT NULL"
        ),
    },
)

_MEAN_SESSION = ratio("session_time_30", "timed_sessions_30")
USAGE_SESSIONS = FeatureGroup(
    (
        event_count("events_30", USAGE, trailing(30)),
        event_count("events_60", USAGE, trailing(60)),
        event_count(
            "timed_sessions_30", USAGE, trailing(30), "session_duration_sec IS NOT NULL"
        ),
        Measure("session_time_30", USAGE, trailing(30), "session_duration_sec"),
    ),
    {
        "num_usage_events_30d": "events_30",
        "num_usage_events_30d_lag1m": lag_sql("events_30"),
        "num_usage_events_60d": "events_60",
        "num_usage_events_roll3m_sum": rolling_sql("sum(events_30)", 3),
        "avg_session_duration_30d": _MEAN_SESSION,
        "avg_session_duration_roll3m_mean": rolling_sql(f"avg({_MEAN_SESSION})", 3),
        "total_session_time_30d": "session_time_30",
        "session_duration_trend": f"{_MEAN_SESSION} - {lag_sql(_MEAN_SESSION)}",
        "usage_trend_30d": f"events_30 - {lag_sql('events_30')}",
    },
)

ORDER_WINDOWS = FeatureGroup(
    (
        event_count("orders_30", ORDERS, trailing(30)),
        event_count("orders_90", ORDERS, trailing(90)),
        Measure("spend_to_date", ORDERS, TO_DATE, SPEND),
    ),
    {
        "orders_last_30d": "orders_30",
        "orders_last_90d": "orders_90",
        "orders_roll3m_sum": rolling_sql("sum(orders_30)", 3),
        "avg_spend_to_date_per_month": ratio(
            "spend_to_date", f"greatest({MONTHS_SINCE_SIGNUP}, 1)"
        ),
    },
)

PAYMENT_RELIABILITY = FeatureGroup(
    (
        event_count("payments_to_date", PAYMENTS, TO_DATE),
        event_count("successes_to_date", PAYMENTS, TO_DATE, SUCCESSFUL),
    ),
    {
        "payments_success_rate": ratio("successes_to_date", "payments_to_date"),
        "payments_success_rate_missing": flag("payments_to_date = 0"),
    },
)

SUPPORT_STATE = FeatureGroup(
    (
        event_count("tickets_90", TICKETS, trailing(90)),
        event_count("never_resolved", TICKETS, TO_DATE, "resolved_at IS NULL"),
        last_day("last_resolution", TICKETS, of="resolved_at"),
        event_count("csat_answers", TICKETS, TO_DATE, "csat_score IS NOT NULL"),
        Measure("csat_points", TICKETS, TO_DATE, "csat_score"),
    ),
    {
        "num_tickets_90d": "tickets_90",
        "has_unresolved_ticket": flag(
            "never_resolved > 0 OR last_resolution >= snapshot_date"
        ),
        "avg_csat_score": ratio("csat_points", "csat_answers"),
        "avg_csat_score_missing": flag("csat_answers = 0"),
    },
)

MARKETING_WINDOWS = FeatureGroup(
    (
        event_count("messages_30", MARKETING, trailing(30)),
        event_count("opens_30", MARKETING, trailing(30), "opened"),
        event_count("clicks_30", MARKETING, trailing(30), "clicked"),
    ),
    {
        "open_rate_30d": ratio("opens_30", "messages_30"),
        "has_marketing_click_30d": flag("clicks_30 > 0"),
    },
)

# Features of the active plan, derived from the struct added by ``asof.with_plan``.
PLAN_FEATURES = {
    "subscription_tier": "plan.plan_tier",
    "is_paid_tier": flag(is_in("plan.plan_tier", PAID_TIERS)),
    "auto_renew": "int(plan.auto_renew)",
}


def combine(groups: Sequence[FeatureGroup]) -> FeatureGroup:
    """Merge feature groups so they can be computed from a single panel."""
    return FeatureGroup(
        tuple(measure for group in groups for measure in group.measures),
        {
            name: expression
            for group in groups
            for name, expression in group.columns.items()
        },
    )


def compute_trailing_features(
    silver: Silver, calendar: Period, group: FeatureGroup
) -> DataFrame:
    """Compute the group's features for every customer snapshot."""
    panel_df = build_snapshot_panel(silver, group.measures, calendar, LOOKBACK_MONTHS)
    return panel_df.selectExpr(*SNAPSHOT_KEY, *alias_expressions(group.columns)).filter(
        calendar.holds()
    )


def with_event_type_diversity(
    df: DataFrame, silver: Silver, days: int = 30
) -> DataFrame:
    """Add ``event_type_diversity_{days}d``, the number of distinct usage event types in the trailing window.

    To avoid collecting sets, each event type is aggregated to its latest date in the window and counted
    only if that date is on or after signup.
    """
    first_month, last_month = trailing(days).snapshots
    usage_df = (
        silver[USAGE]
        .filter("event_type IS NOT NULL")
        .selectExpr("customer_id", "event_type", "event_date AS day")
    )
    exploded_df = usage_df.filter(f"{first_month} <= {last_month}").selectExpr(
        "*", f"explode(sequence({first_month}, {last_month})) AS month"
    )
    last_seen_df = aggregate(
        exploded_df, ["customer_id", "month", "event_type"], day="max(day)"
    )
    daily_counts_df = aggregate(
        last_seen_df, ["customer_id", "month", "day"], types="count(*)"
    ).repartition("customer_id")
    since_signup_df = daily_counts_df.join(silver[CUSTOMERS], "customer_id").filter(
        "day >= signup_date"
    )
    diversity_df = aggregate(
        with_columns(since_signup_df, snapshot_date=month_start_of("month")),
        SNAPSHOT_KEY,
        types="sum(types)",
    )
    joined_df = join_snapshots(df, diversity_df, "left")
    return with_columns(
        joined_df, **{f"event_type_diversity_{days}d": "int(coalesce(types, 0))"}
    ).drop("types")
