"""The monthly base panel: 17 behaviour variables that describe the calendar month before each snapshot."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.dates import month_of
from holdfast.functions.numeric import ratio
from holdfast.functions.sql import with_columns, is_in, literal, alias_expressions
from holdfast.operators.activity import (
    COMPLETED,
    DOWNGRADE,
    FAILED,
    SPEND,
    SUCCESSFUL,
    UPGRADE,
)
from holdfast.operators.panel import (
    PREVIOUS_MONTH,
    Measure,
    day_count,
    event_count,
    join_snapshots,
    build_snapshot_panel,
)
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import (
    EVENT_SOURCES,
    MARKETING,
    ORDERS,
    PAYMENTS,
    SNAPSHOT_KEY,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
    Source,
)
from holdfast.sources.writers import PartitionedTable, collect_partition_values
from holdfast.timeline import Period, month_start


class MonthlyVariable(NamedTuple):
    """A monthly total, or a rate if the denominator ``per`` is set. A rate is null when its denominator is zero."""

    total: Measure
    per: Measure | None = None

    @property
    def expression(self) -> str:
        """SQL that computes the variable as a double from its measures' panel columns."""
        return (
            ratio(self.total.name, self.per.name)
            if self.per
            else f"double({self.total.name})"
        )


def _monthly_count(name: str, source: Source, where: str = "true") -> Measure:
    return event_count(f"month_{name}", source, PREVIOUS_MONTH, where)


_PAYMENT_COUNT = _monthly_count("payments", PAYMENTS)
_SUCCESSFUL_PAYMENT_COUNT = _monthly_count("successes", PAYMENTS, SUCCESSFUL)
_MESSAGE_COUNT = _monthly_count("messages", MARKETING)
_CLICK_COUNT = _monthly_count("clicks", MARKETING, "clicked")

MONTHLY_VARIABLES = {
    "active_days": MonthlyVariable(
        day_count("month_active_days", USAGE, PREVIOUS_MONTH)
    ),
    "usage": MonthlyVariable(_monthly_count("usage", USAGE)),
    "spend": MonthlyVariable(Measure("month_spend", ORDERS, PREVIOUS_MONTH, SPEND)),
    "orders": MonthlyVariable(_monthly_count("orders", ORDERS)),
    "completed_orders": MonthlyVariable(
        _monthly_count("completed_orders", ORDERS, COMPLETED)
    ),
    "payment_count": MonthlyVariable(_PAYMENT_COUNT),
    "payment_success": MonthlyVariable(_SUCCESSFUL_PAYMENT_COUNT),
    "payment_failure": MonthlyVariable(_monthly_count("failures", PAYMENTS, FAILED)),
    "payment_success_rate": MonthlyVariable(
        _SUCCESSFUL_PAYMENT_COUNT, per=_PAYMENT_COUNT
    ),
    "support_ticket": MonthlyVariable(_monthly_count("tickets", TICKETS)),
    "csat": MonthlyVariable(
        Measure("month_csat_points", TICKETS, PREVIOUS_MONTH, "csat_score"),
        per=_monthly_count("csat_answers", TICKETS, "csat_score IS NOT NULL"),
    ),
    "marketing_interaction": MonthlyVariable(_MESSAGE_COUNT),
    "marketing_click_rate": MonthlyVariable(_CLICK_COUNT, per=_MESSAGE_COUNT),
    "downgrade": MonthlyVariable(
        _monthly_count("downgrades", SUBSCRIPTIONS, DOWNGRADE)
    ),
    "upgrade": MonthlyVariable(_monthly_count("upgrades", SUBSCRIPTIONS, UPGRADE)),
    "subscription_change": MonthlyVariable(
        _monthly_count("plan_changes", SUBSCRIPTIONS, f"{DOWNGRADE} OR {UPGRADE}")
    ),
    "marketing_click": MonthlyVariable(_CLICK_COUNT),
}


def get_required_measures(variable_names: Iterable[str]) -> list[Measure]:
    """Return the measures needed to compute the given variables."""
    return [
        measure
        for name in variable_names
        for measure in MONTHLY_VARIABLES[name]
        if measure
    ]


def base_panel(silver: Silver, calendar: Period) -> DataFrame:
    """Build one row per customer and snapshot with all 17 variables."""
    panel = build_snapshot_panel(
        silver, get_required_measures(MONTHLY_VARIABLES), calendar
    )
    return panel.selectExpr(
        *SNAPSHOT_KEY,
        *alias_expressions(
            {name: v.expression for name, v in MONTHLY_VARIABLES.items()}
        ),
    )


def store_base_panel(
    silver: Silver, calendar: Period, loaded_before: datetime, path: str
) -> PartitionedTable:
    """Write the panel for events loaded before the cutoff, partitioned by snapshot month, unless it already exists."""
    loaded_silver = silver.map_events(
        lambda _, events: events.filter(f"loaded_at < {literal(loaded_before)}")
    )
    return PartitionedTable.seeded(
        with_columns(base_panel(loaded_silver, calendar), change="'kept'"),
        path,
        "snapshot_date",
    )


def _next_snapshot_sql(source: Source) -> str:
    return f"add_months({month_of(source.time)}, 1)"


def refresh_base_panel(
    table: PartitionedTable,
    silver: Silver,
    stored_period: Period,
    new_period: Period,
    loaded_since: datetime,
) -> None:
    """Upsert the snapshots in ``new_period`` and those in ``stored_period`` affected by late-arriving events.

    Only the affected months are recomputed, each from all its events, so duplicate events and active days are not
    double-counted and the refresh is idempotent. ``change`` marks rows as inserted or updated.
    """
    increment = silver.map_events(
        lambda _, events: events.filter(f"loaded_at >= {literal(loaded_since)}")
    )
    snapshot_date_dfs = [
        increment[source].selectExpr(f"{_next_snapshot_sql(source)} AS snapshot_date")
        for source in EVENT_SOURCES
    ]
    stale_months = collect_partition_values(
        reduce(DataFrame.union, snapshot_date_dfs).filter(stored_period.holds()),
        "snapshot_date",
    )
    months = [*stale_months, *map(month_start, new_period.months)]

    pruned_silver = silver.skipping_months(unless=is_in("add_months(month, 1)", months))
    pruned_silver = pruned_silver.map_events(
        lambda source, events: events.filter(is_in(_next_snapshot_sql(source), months))
    )
    rebuilt_df = base_panel(pruned_silver, Period(months[0], months[-1])).filter(
        is_in("snapshot_date", months)
    )
    values_struct = f"struct({', '.join(MONTHLY_VARIABLES)})"
    existing_df = table.read(months).selectExpr(
        *SNAPSHOT_KEY, f"{values_struct} AS before"
    )
    changed_df = join_snapshots(rebuilt_df, existing_df, "left").filter(
        f"NOT (before <=> {values_struct})"
    )
    table.upsert(
        with_columns(
            changed_df, change="if(before IS NULL, 'inserted', 'updated')"
        ).drop("before"),
        SNAPSHOT_KEY,
    )
