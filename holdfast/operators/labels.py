"""Churn labels, based on customer events in the prediction horizon that starts at each snapshot.

The current label (v2) is 1 if any of three rules holds:

1. the account is closed;
2. the customer is on a paid tier, downgrades to Free and shows no activity;
3. the customer is already on Free, doesn't downgrade to it and shows no activity.

The legacy label (v1) covers only account closures, and downgrades to any tier with no activity.

The horizon is measured in days, not months: with 30 days, the 31st of a month falls in no horizon and 1 March in two.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from holdfast.functions.numeric import flag, ratio
from holdfast.functions.sql import (
    aggregate,
    with_columns,
    case_when,
    is_in,
    literal,
    alias_expressions,
)
from holdfast.operators.activity import ACTIVITIES, DOWNGRADE, FREE_TIER, PAID_TIERS
from holdfast.operators.asof import with_plan
from holdfast.operators.panel import (
    FROM_SNAPSHOT,
    Measure,
    first_day,
    horizon,
    last_day,
    build_snapshot_panel,
)
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import LABEL, SNAPSHOT_KEY, SUBSCRIPTIONS
from holdfast.timeline import Timeline

RULE_VERSION = "v2"
LEGACY_LABEL = "churn_v1"

# Rule column names in priority order: the first matching rule sets the churn reason.
RULES = (
    "rule1_closed",
    "rule2_downgrade_to_free_inactive",
    "rule3_free_at_snapshot_inactive",
)
LABEL_COLUMNS = (LABEL, *RULES, "churn_reason", "tier_at_snapshot")

_ACTIVITY_DATE = (
    f"least({', '.join(f'coming_{activity.kind}' for activity in ACTIVITIES)})"
)


def build_horizon_measures(
    horizon_days: int, measure_fn: Callable[..., Measure] = last_day
) -> list[Measure]:
    """Build a date measure for each event type the rules use, which is null if the horizon has no such event."""
    span = horizon(horizon_days)
    return [
        *(
            measure_fn(
                f"coming_{activity.kind}", activity.source, span, activity.condition
            )
            for activity in ACTIVITIES
        ),
        measure_fn(
            "coming_drop",
            SUBSCRIPTIONS,
            span,
            f"{DOWNGRADE} AND plan_tier = {literal(FREE_TIER)}",
        ),
        measure_fn("coming_downgrade", SUBSCRIPTIONS, span, DOWNGRADE),
    ]


def _closes_within_sql(horizon_days: int) -> str:
    return f"closed_date >= snapshot_date AND datediff(closed_date, snapshot_date) < {horizon_days}"


def _build_churn_rules(
    horizon_days: int, tier: str, downgraded_to_free: str, is_active: str
) -> dict[str, str]:
    conditions = (
        _closes_within_sql(horizon_days),
        f"{is_in(tier, PAID_TIERS)} AND ({downgraded_to_free}) AND NOT ({is_active})",
        f"{tier} = {literal(FREE_TIER)} AND NOT ({downgraded_to_free}) AND NOT ({is_active})",
    )
    return dict(zip(RULES, conditions, strict=True))


def _build_final_rules(horizon_days: int) -> dict[str, str]:
    return _build_churn_rules(
        horizon_days,
        "plan.plan_tier",
        "coming_drop IS NOT NULL",
        f"{_ACTIVITY_DATE} IS NOT NULL",
    )


def with_labels(panel_df: DataFrame, silver: Silver, horizon_days: int) -> DataFrame:
    """Add :data:`LABEL_COLUMNS` to a panel that contains the measures from :func:`build_horizon_measures`."""
    rules = _build_final_rules(horizon_days)
    return with_columns(
        with_plan(panel_df, silver),
        **{LABEL: flag(" OR ".join(rules.values()))},
        **{rule: flag(condition) for rule, condition in rules.items()},
        churn_reason=case_when(rules),
        tier_at_snapshot="plan.plan_tier",
    )


def legacy_label_columns(horizon_days: int) -> dict[str, str]:
    """Return SQL expressions for the legacy label and its two components, based on :func:`build_horizon_measures`."""
    closed = _closes_within_sql(horizon_days)
    downgraded_inactive = f"coming_downgrade IS NOT NULL AND {_ACTIVITY_DATE} IS NULL"
    return {
        "closed": flag(closed),
        "downgraded_inactive": flag(downgraded_inactive),
        LEGACY_LABEL: flag(f"{closed} OR {downgraded_inactive}"),
    }


def label_snapshots(silver: Silver, timeline: Timeline) -> DataFrame:
    """Return every customer snapshot with its label, three rule flags, churn reason and tier."""
    panel_df = build_snapshot_panel(
        silver, build_horizon_measures(timeline.horizon_days), timeline.calendar
    )
    return with_labels(panel_df, silver, timeline.horizon_days).select(
        *SNAPSHOT_KEY, *LABEL_COLUMNS
    )


def label_snapshots_legacy(silver: Silver, timeline: Timeline) -> DataFrame:
    """Return every customer snapshot with the legacy (v1) label."""
    panel_df = build_snapshot_panel(
        silver, build_horizon_measures(timeline.horizon_days), timeline.calendar
    )
    return panel_df.selectExpr(
        *SNAPSHOT_KEY, *alias_expressions(legacy_label_columns(timeline.horizon_days))
    )


def find_revised_labels(silver: Silver, timeline: Timeline) -> DataFrame:
    """Find snapshots whose label changed because of late-arriving data loaded after the horizon ended."""
    horizon_days = timeline.horizon_days
    first_load_measures = build_horizon_measures(
        horizon_days, partial(first_day, of="loaded_at")
    )
    panel_df = build_snapshot_panel(silver, first_load_measures, timeline.calendar)
    panel_df = with_plan(
        with_plan(panel_df, silver), silver, "known_plan", loaded_within=horizon_days
    )

    def is_loaded_on_time(load_date: str) -> str:
        return f"(datediff({load_date}, snapshot_date) <= {horizon_days}) IS TRUE"

    reasons_df = panel_df.selectExpr(
        *SNAPSHOT_KEY,
        f"{case_when(_build_churn_rules(horizon_days, 'known_plan.plan_tier', is_loaded_on_time('coming_drop'), is_loaded_on_time(_ACTIVITY_DATE)))} AS first",
        f"{case_when(_build_final_rules(horizon_days))} AS final",
    )
    return reasons_df.filter("isnull(first) != isnull(final)").selectExpr(
        *SNAPSHOT_KEY,
        f"{flag('first IS NOT NULL')} AS first_label",
        f"{flag('final IS NOT NULL')} AS final_label",
        "first AS first_reason",
        "final AS final_reason",
    )


def find_inactive_snapshots(silver: Silver, timeline: Timeline) -> DataFrame:
    """Find snapshots with no activity in their horizon, along with the next activity date, if any."""
    measures = [
        first_day(f"coming_{a.kind}", a.source, FROM_SNAPSHOT, a.condition)
        for a in ACTIVITIES
    ]
    panel_df = build_snapshot_panel(silver, measures, timeline.calendar)
    next_activity_df = panel_df.selectExpr(
        *SNAPSHOT_KEY, f"{_ACTIVITY_DATE} AS next_activity_date"
    )
    return next_activity_df.filter(
        f"(datediff(next_activity_date, snapshot_date) < {timeline.horizon_days}) IS NOT TRUE"
    )


def summarize_churn_by_rule(
    labels_df: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute the row count, churn rate, and counts per rule and rule overlap. Rules 2 and 3 are mutually exclusive."""
    closed, downgraded_inactive, free_inactive = (f"{rule} = 1" for rule in RULES)
    return aggregate(
        labels_df,
        by,
        customers="count(*)",
        positives=f"count_if({LABEL} = 1)",
        churn_rate=ratio(f"count_if({LABEL} = 1)", "count(*)"),
        rule1=f"count_if({closed})",
        rule2=f"count_if({downgraded_inactive})",
        rule3=f"count_if({free_inactive})",
        rule1_and_rule2=f"count_if({closed} AND {downgraded_inactive})",
        rule1_and_rule3=f"count_if({closed} AND {free_inactive})",
    )
