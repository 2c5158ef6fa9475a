"""Snapshot calendar and customer-month grid construction."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from holdfast.functions.dates import completed_years, month_number_of, month_start_of
from holdfast.functions.sql import aggregate, with_columns
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import SOURCES
from holdfast.timeline import Period, month_number, shift_month

MONTHS_SINCE_SIGNUP = (
    f"{month_number_of('snapshot_date')} - {month_number_of('signup_date')}"
)
DEMOGRAPHICS = ("gender", "city", "region")
STATIC_FEATURES = {
    "age": completed_years("birth_date", "snapshot_date"),
    **{name: name for name in DEMOGRAPHICS},
    "customer_tenure": "greatest(datediff(snapshot_date, signup_date), 0)",
}


def get_event_date_range(silver: Silver) -> tuple[date | None, date | None]:
    """Return the earliest and latest event dates across all seven source tables."""
    bounds = [
        aggregate(
            silver[source],
            [],
            low=f"date(min({source.time}))",
            high=f"date(max({source.time}))",
        )
        for source in SOURCES
    ]
    return tuple(
        reduce(DataFrame.union, bounds).selectExpr("min(low)", "max(high)").first()
    )


def derive_snapshot_calendar(
    first_date: date, last_date: date, horizon_days: int
) -> Period:
    """Return the month starts preceded by a month of history and followed by a full horizon. May be empty."""
    first_snapshot = shift_month(first_date, 1 if first_date.day == 1 else 2)
    return Period(
        first_snapshot, shift_month(last_date - timedelta(days=horizon_days), 0)
    )


def get_customer_lifespans(customers_df: DataFrame, period: Period) -> DataFrame:
    """Return customers whose lifespan overlaps the period, with month numbers ``first_month`` and ``last_month`` clipped to it."""
    lifespans_df = with_columns(
        customers_df,
        first_month=f"greatest({month_number_of('signup_date')}, {month_number(period.first)})",
        last_month=f"least({month_number_of('closed_date')}, {month_number(period.last)})",
    )
    return lifespans_df.filter("first_month <= last_month")


def _explode_months(lifespans_df: DataFrame) -> DataFrame:
    months_df = lifespans_df.selectExpr(
        "*", "explode(sequence(first_month, last_month)) AS snapshot_date"
    )
    return with_columns(months_df, snapshot_date=month_start_of("snapshot_date")).drop(
        "first_month", "last_month"
    )


def build_customer_grid(customers_df: DataFrame, calendar: Period) -> DataFrame:
    """Return one row per customer and ``snapshot_date``, from the signup month through the closure month."""
    return _explode_months(get_customer_lifespans(customers_df, calendar))


def count_customers_per_snapshot(
    customers_df: DataFrame, calendar: Period
) -> DataFrame:
    """Count the customers in every month of the calendar, aggregating by cohort to avoid building the full grid."""
    cohorts_df = aggregate(
        get_customer_lifespans(customers_df, calendar),
        ["first_month", "last_month"],
        customers="count(*)",
    )
    months_df = customers_df.sparkSession.range(
        calendar.months.start, calendar.months.stop, numPartitions=1
    )
    zero_counts_df = months_df.selectExpr(
        "int(id) AS first_month", "int(id) AS last_month", "0L AS customers"
    )
    return aggregate(
        _explode_months(cohorts_df.union(zero_counts_df)),
        ["snapshot_date"],
        customers="sum(customers)",
    )
