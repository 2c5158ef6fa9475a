"""Customer activity, defined as any usage event, completed order or successful payment."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.dates import month_of
from holdfast.functions.sql import aggregate, with_columns, literal
from holdfast.operators.cleaning import deduplicate_by_key
from holdfast.operators.partitioning import spread, estimate_task_count
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import ORDERS, PAYMENTS, USAGE, Source

# Recognized statuses, tiers and change types. Values must match exactly.
COMPLETED = "status = 'completed'"
SUCCESSFUL = "status = 'success'"
FAILED = "status = 'failed'"
UPGRADE = "change_type = 'Upgrade'"
DOWNGRADE = "change_type = 'Downgrade'"
FREE_TIER = "Free"
PAID_TIERS = ("Plus", "Pro")

SPEND = f"if({COMPLETED}, amount, NULL)"

# HyperLogLog sketches with 2 ** 14 registers have a standard error of about 0.8%.
SKETCH_PRECISION = 14


class Activity(NamedTuple):
    """An activity type, defined by the events in ``source`` that satisfy ``condition``."""

    kind: str
    source: Source
    condition: str
    counted_as: str


ACTIVITIES = (
    Activity("usage", USAGE, "true", "usage_events"),
    Activity("order", ORDERS, COMPLETED, "completed_orders"),
    Activity("payment", PAYMENTS, SUCCESSFUL, "successful_payments"),
)


def activity_events(silver: Silver, once: bool = False) -> DataFrame:
    """Return ``customer_id``, ``activity_date`` and ``kind`` for all activity events. Set ``once`` to deduplicate."""
    event_dfs = []
    for kind, source, condition, _ in ACTIVITIES:
        events_df = silver[source].filter(condition)
        if once:
            events_df = spread(
                events_df,
                estimate_task_count(events_df),
                source.key,
                "customer_id",
                source.time,
            )
            events_df = deduplicate_by_key(
                events_df, [source.key], ["customer_id", source.time]
            )
        event_dfs.append(
            events_df.selectExpr(
                "customer_id",
                f"{source.time} AS activity_date",
                f"{literal(kind)} AS kind",
            )
        )
    return reduce(DataFrame.union, event_dfs)


def activity_by_day(silver: Silver) -> DataFrame:
    """Count events by activity type for each customer and active day."""
    count_exprs = {
        activity.counted_as: f"count_if(kind = {literal(activity.kind)})"
        for activity in ACTIVITIES
    }
    keys = ["customer_id", "activity_date"]
    num_tasks = estimate_task_count(
        *(silver[activity.source] for activity in ACTIVITIES)
    )
    return aggregate(
        spread(activity_events(silver, once=True), num_tasks, *keys),
        keys,
        **count_exprs,
    )


def estimate_active_customers(
    silver: Silver, windows: tuple[int, ...] = (1, 3, 6)
) -> DataFrame:
    """Estimate distinct active customers over trailing n-month windows ending in each ``month``, as ``active_{n}m``.

    Builds one HyperLogLog sketch per month and merges the sketches for each window, which avoids shuffling
    customer IDs.
    """
    events_df = with_columns(activity_events(silver), month=month_of("activity_date"))
    sketches_df = aggregate(
        events_df, ["month"], sketch=f"hll_sketch_agg(customer_id, {SKETCH_PRECISION})"
    )
    exploded_df = sketches_df.selectExpr(
        "*", f"explode(sequence(0, {max(windows) - 1})) AS months_back"
    )
    estimate_exprs = {
        f"active_{months}m": f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE months_back < {months}))"
        for months in windows
    }
    monthly_df = aggregate(
        with_columns(exploded_df, month="add_months(month, months_back)"),
        ["month"],
        nearest="min(months_back)",
        **estimate_exprs,
    )
    return monthly_df.filter("nearest = 0").drop("nearest")
