"""Jobs that build monthly customer snapshots and enrich them with plan state and behavioural metrics."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal, alias_expressions
from holdfast.operators import grid, monthly
from holdfast.operators.asof import asof_join, with_plan
from holdfast.operators.cleaning import deduplicate_by_key
from holdfast.operators.splits import label_complete, split_name_sql
from holdfast.operators.trailing import PLAN_FEATURES
from holdfast.sources.readers import create_local_dataframe, read_silver, read_table
from holdfast.sources.schemas import CUSTOMERS, SNAPSHOT_KEY, SUBSCRIPTIONS, USAGE
from holdfast.sources.workspace import resolve_output_dir
from holdfast.timeline import DEFAULT_TIMELINE, Period, Timeline, shift_month


def snapshot_calendar(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Derive the snapshot dates with a month of prior history and a full label horizon, and count customers at each."""
    silver = read_silver(spark, data_dir)
    first_date, last_date = grid.get_event_date_range(silver)
    if first_date is None:
        return create_local_dataframe(
            spark,
            [],
            "snapshot_date date, first_date date, last_date date, customers bigint",
        )
    counts_df = grid.count_customers_per_snapshot(
        silver[CUSTOMERS],
        grid.derive_snapshot_calendar(first_date, last_date, timeline.horizon_days),
    )
    date_bounds = {"first_date": literal(first_date), "last_date": literal(last_date)}
    return counts_df.selectExpr(
        "snapshot_date", *alias_expressions(date_bounds), "customers"
    )


def customer_snapshot_grid(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Expand each customer's lifetime into monthly snapshots with tenure, split and label maturity columns."""
    derived_columns = {
        "months_since_signup": grid.MONTHS_SINCE_SIGNUP,
        "split": split_name_sql(timeline),
        "label_complete": label_complete(timeline),
    }
    grid_df = grid.build_customer_grid(
        read_table(spark, data_dir, CUSTOMERS), timeline.calendar
    )
    return grid_df.selectExpr(*SNAPSHOT_KEY, *alias_expressions(derived_columns))


def monthly_base_panel(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute the 17 behavioural metrics over the calendar month before each customer snapshot."""
    return monthly.base_panel(read_silver(spark, data_dir), timeline.calendar)


def base_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Refresh the stored base panel: add the latest snapshot and recompute those affected by late-arriving events.

    If the panel does not exist yet, it is first built as of the end of the previous snapshot date.
    """
    silver = read_silver(spark, data_dir)
    latest_snapshot = timeline.calendar.last
    stored_period = Period(timeline.calendar.first, shift_month(latest_snapshot, -1))
    last_run_time = datetime.combine(stored_period.last + timedelta(days=1), time.min)
    path = f"{resolve_output_dir(spark, 'base_panel_refresh', out_dir)}/base_panel"
    table = monthly.store_base_panel(silver, stored_period, last_run_time, path)
    monthly.refresh_base_panel(
        table,
        silver,
        stored_period,
        Period(latest_snapshot, latest_snapshot),
        last_run_time,
    )
    return table.read()


def plan_at_snapshot(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Find each customer's active plan as of each snapshot, excluding changes on the snapshot date itself."""
    silver = read_silver(spark, data_dir)
    snapshots_df = with_plan(
        grid.build_customer_grid(silver[CUSTOMERS], timeline.calendar), silver
    )
    return snapshots_df.selectExpr(
        *SNAPSHOT_KEY, "plan.subscription_id", *alias_expressions(PLAN_FEATURES)
    )


def usage_plan_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each usage event to the latest plan that started strictly before its date, and add ``days_on_plan``."""
    silver = read_silver(spark, data_dir)
    events_df = deduplicate_by_key(
        silver[USAGE], [USAGE.key], ["customer_id", USAGE.time]
    )
    plans_df = silver[SUBSCRIPTIONS].select(
        "customer_id", "start_date", "subscription_id", "plan_tier"
    )
    joined_df = asof_join(
        events_df,
        plans_df,
        "customer_id",
        USAGE.time,
        SUBSCRIPTIONS.time,
        [SUBSCRIPTIONS.key],
    )
    return joined_df.selectExpr(
        *events_df.columns,
        "subscription_id",
        "plan_tier",
        "datediff(event_date, start_date) AS days_on_plan",
    )
