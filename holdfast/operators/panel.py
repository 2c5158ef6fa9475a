"""Point-in-time aggregation of events to one row per customer and snapshot.

All features and labels are built from *measures*: an aggregate of one event table over a *span* of days
relative to the snapshot. :func:`build_snapshot_panel` computes any set of measures together:

1. Each table is scanned once and pre-aggregated to customer-days. To avoid skew, nothing is partitioned by customer
   alone until then, so even an account with a third of all events is distributed across all tasks. Afterwards
   each customer has at most one row per table and day.
2. The customer-days are shuffled once, by customer. Each is exploded to the few snapshots whose spans contain
   it, which replaces a range join. The aggregation to snapshots and all later window functions over
   :data:`CUSTOMER_WINDOW` reuse that partitioning.

For large tables, each shuffle's partition count scales with the input so that partition size stays constant.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_number_of, month_start_of
from holdfast.functions.numeric import flag
from holdfast.functions.sql import aggregate, with_columns, literal, alias_expressions
from holdfast.operators.grid import get_customer_lifespans
from holdfast.operators.partitioning import spread, estimate_task_count
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import CUSTOMERS, SNAPSHOT_KEY, Source
from holdfast.timeline import Period, shift_month

CUSTOMER_WINDOW = "PARTITION BY customer_id ORDER BY snapshot_date"

# Sentinel for days since an event that never occurred. It is not a cap: real values can be larger.
NO_EVENT_DAYS = 999


@dataclass(frozen=True)
class Span:
    """An aggregation window, as inclusive day offsets from the snapshot date; None leaves that end unbounded.

    With ``months_back``, each day is assigned to a single snapshot, that many months after its own month. This is
    used for calendar months and for unbounded spans, where a running aggregate propagates the value from there.
    """

    first: int | None
    last: int | None
    months_back: int | None = None

    @property
    def snapshots(self) -> tuple[str, str]:
        """SQL for the month numbers of the first and last snapshots that ``day`` is assigned to."""
        if self.months_back is not None:
            return (f"{month_number_of('day')} + {self.months_back}",) * 2
        return (
            f"{month_number_of(f'date_sub(day, {self.last + 1})')} + 1",
            month_number_of(f"date_sub(day, {self.first})"),
        )

    @property
    def sees_day(self) -> str:
        """SQL predicate for whether this span includes a day, which may be assigned to the snapshot for another span."""
        month_filter = (
            "true" if self.months_back is None else f"months_back = {self.months_back}"
        )
        if self.first is None:
            return (
                f"day_offset <= {self.last} AND ({month_filter} OR month = first_month)"
            )
        if self.last is None:
            return (
                f"day_offset >= {self.first} AND ({month_filter} OR month = last_month)"
            )
        return f"day_offset >= {self.first} AND day_offset <= {self.last} AND {month_filter}"


PREVIOUS_MONTH = Span(-31, -1, months_back=1)
SAME_MONTH = Span(0, 30, months_back=0)
TO_DATE = Span(None, -1, months_back=1)
FROM_SNAPSHOT = Span(0, None, months_back=0)


def trailing(days: int) -> Span:
    """Return the span covering the ``days`` days before the snapshot date."""
    return Span(-days, -1)


def horizon(days: int) -> Span:
    """Return the span covering ``days`` days starting on the snapshot date."""
    return Span(0, days - 1)


@dataclass(frozen=True)
class Measure:
    """An aggregate of the per-event SQL expression ``value``, computed first per day and then over a span.

    If the span has no events, sums are 0 and other aggregates are null. Set ``only_latest_event`` only if
    the result depends solely on the span's latest event with a non-null value.
    """

    name: str
    source: Source
    span: Span
    value: str
    per_day: str = "sum"
    over_span: str = "sum"
    only_latest_event: bool = False


def event_count(name: str, source: Source, span: Span, where: str = "true") -> Measure:
    """Define a measure that counts the distinct events matching a condition."""
    return Measure(name, source, span, flag(where))


def day_count(name: str, source: Source, span: Span) -> Measure:
    """Define a measure that counts the days with at least one event."""
    return Measure(name, source, span, "1", per_day="max")


def last_day(
    name: str,
    source: Source,
    span: Span = TO_DATE,
    where: str = "true",
    of: str | None = None,
) -> Measure:
    """Define a measure for the latest date among matching events, taken from ``of`` or by default the event time."""
    return Measure(
        name,
        source,
        span,
        f"if({where}, date({of or source.time}), NULL)",
        "max",
        "max",
        of is None,
    )


def first_day(
    name: str, source: Source, span: Span, where: str = "true", of: str | None = None
) -> Measure:
    """Define a measure for the earliest date among matching events, taken from ``of`` or by default the event time."""
    return Measure(
        name,
        source,
        span,
        f"if({where}, date({of or source.time}), NULL)",
        "min",
        "min",
    )


def days_since(date_expr: str) -> str:
    """Return SQL for the days from a :func:`last_day` measure to the snapshot, or :data:`NO_EVENT_DAYS` if it is null."""
    return f"coalesce(datediff(snapshot_date, {date_expr}), {NO_EVENT_DAYS})"


def lag_sql(expr: str, offset: int = 1) -> str:
    """Return SQL for the customer's value ``offset`` snapshots earlier, or null if there is no such snapshot."""
    return f"lag({expr}, {offset}) OVER ({CUSTOMER_WINDOW})"


def rolling_sql(agg_expr: str, window_size: int) -> str:
    """Return SQL for a rolling aggregate over the customer's last ``window_size`` snapshots, including the current one."""
    return f"{agg_expr} OVER ({CUSTOMER_WINDOW} ROWS {window_size - 1} PRECEDING)"


def build_snapshot_panel(
    silver: Silver, measures: Iterable[Measure], calendar: Period, lookback: int = 0
) -> DataFrame:
    """Build a dense panel with one row per customer and snapshot: ``signup_date``, ``closed_date`` and the measures.

    Events are deduplicated, and those before signup or from unknown customers are dropped. The panel starts
    ``lookback`` months before the calendar to warm up window functions; callers drop those rows as a final step.
    """
    measures = list(dict.fromkeys(measures))
    period = Period(shift_month(calendar.first, -lookback), calendar.last)
    fact_keys = list(dict.fromkeys(map(_get_fact_key, measures)))
    fact_cols = {
        measure: f"fact_{fact_keys.index(_get_fact_key(measure))}"
        for measure in measures
    }

    lifespans = get_customer_lifespans(
        silver[CUSTOMERS].select("customer_id", "signup_date", "closed_date"), period
    )
    # Each customer gets a placeholder row with a null day that explodes to all their snapshots, making the panel dense.
    df = lifespans.select("customer_id")
    for scan_measures in _group_measures_by_scan(measures, calendar):
        daily_df = _build_customer_days(
            silver, {measure: fact_cols[measure] for measure in scan_measures}, period
        )
        df = df.unionByName(daily_df, allowMissingColumns=True)
    num_partitions = estimate_task_count(
        *(
            silver[source]
            for source in dict.fromkeys([CUSTOMERS, *(m.source for m in measures)])
        )
    )
    df = (
        df.repartition(num_partitions, "customer_id")
        if num_partitions
        else df.repartition("customer_id")
    )
    return build_panel_from_days(
        df.join(lifespans, "customer_id").filter("day IS NULL OR day >= signup_date"),
        fact_cols,
    )


def build_panel_from_days(
    daily_df: DataFrame, fact_cols: Mapping[Measure, str]
) -> DataFrame:
    """Build the panel from customer-days that include the snapshot range, customer lifespan and fact columns."""
    panel = aggregate(
        _assign_to_snapshots(daily_df),
        [*SNAPSHOT_KEY, "signup_date", "closed_date"],
        **{
            measure.name: _span_aggregate_sql(measure, column)
            for measure, column in fact_cols.items()
        },
    )
    return _accumulate_unbounded_spans(panel, list(fact_cols))


def aggregate_daily_facts(
    events: DataFrame, fact_cols: Mapping[Measure, str]
) -> DataFrame:
    """Aggregate one table's events per customer and ``day``. ``fact_cols`` maps each measure to its output column."""
    keys = ["customer_id", "day"]
    return aggregate(
        spread(
            _select_distinct_event_values(events, fact_cols),
            estimate_task_count(events),
            *keys,
        ),
        keys,
        **_build_daily_aggregates(fact_cols),
    )


def with_snapshot_range(daily_df: DataFrame, spans: Sequence[Span]) -> DataFrame:
    """Add the month numbers of the first and last snapshots that any of the spans assigns ``day`` to."""
    starts, ends = zip(*(span.snapshots for span in spans), strict=True)
    return with_columns(
        daily_df,
        first_seen=f"least({', '.join(starts)}, NULL)",
        last_seen=f"greatest({', '.join(ends)}, NULL)",
    )


def get_scan_date_range(
    spans: Sequence[Span], period: Period
) -> tuple[date | None, date | None]:
    """Return the date range ``[start, end)`` that the spans cover for the period's snapshots; None means unbounded."""
    start_offsets = [span.first for span in spans]
    end_offsets = [span.last for span in spans]
    return (
        (
            None
            if None in start_offsets
            else period.first + timedelta(days=min(start_offsets))
        ),
        (
            None
            if None in end_offsets
            else period.last + timedelta(days=max(end_offsets) + 1)
        ),
    )


def join_snapshots(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two tables with one row per customer and snapshot, reusing their partitioning by customer.

    Spark would reshuffle both sides for a composite join key, so the dates are matched with a non-equi condition.
    """
    renamed_right = right.withColumnsRenamed(
        {name: f"_other_{name}" for name in SNAPSHOT_KEY}
    )
    join_condition = F.expr(
        "customer_id = _other_customer_id AND datediff(snapshot_date, _other_snapshot_date) = 0"
    )
    key_exprs = (
        {name: f"coalesce({name}, _other_{name})" for name in SNAPSHOT_KEY}
        if how == "full"
        else {}
    )
    return with_columns(
        left.join(renamed_right, join_condition, how), **key_exprs
    ).drop(*(f"_other_{name}" for name in SNAPSHOT_KEY))


def _get_fact_key(measure: Measure) -> tuple:
    """Return the key of a measure's daily fact column. Measures that differ only in their span share one column."""
    return measure.source, measure.value, measure.per_day


def _group_measures_by_scan(
    measures: Sequence[Measure], calendar: Period
) -> list[list[Measure]]:
    """Group the measures that can share a table scan, normally one group per table.

    For a single snapshot, latest-date measures get a separate scan. They need the full history, which the
    sums over recent months should not have to shuffle.
    """
    measures_by_scan = defaultdict(list)
    for measure in measures:
        measures_by_scan[
            measure.source, measure.only_latest_event and len(calendar.months) == 1
        ].append(measure)
    return list(measures_by_scan.values())


def _build_customer_days(
    silver: Silver, fact_cols: dict[Measure, str], period: Period
) -> DataFrame:
    """Build one table's facts per customer and ``day``, with the range of snapshot months each day is assigned to."""
    source = next(iter(fact_cols)).source
    spans = list(dict.fromkeys(measure.span for measure in fact_cols))
    events = _load_events_in_range(silver, source, spans, period)
    if all(measure.only_latest_event for measure in fact_cols):
        daily_df = _keep_latest_equivalent_days(
            _select_distinct_event_values(events, fact_cols),
            _build_daily_aggregates(fact_cols),
            spans,
            period,
        )
    else:
        daily_df = aggregate_daily_facts(events, fact_cols)
    return with_snapshot_range(daily_df, spans)


def _select_distinct_event_values(
    events: DataFrame, fact_cols: Mapping[Measure, str]
) -> DataFrame:
    source = next(iter(fact_cols)).source
    event_values = events.selectExpr(
        source.key,
        "customer_id",
        f"date({source.time}) AS day",
        *alias_expressions(
            {column: measure.value for measure, column in fact_cols.items()}
        ),
    )
    # Duplicates do not affect min or max, so only sums need the deduplication shuffle.
    if all(measure.per_day != "sum" for measure in fact_cols):
        return event_values
    return spread(
        event_values, estimate_task_count(events), source.key, "customer_id", "day"
    ).distinct()


def _build_daily_aggregates(fact_cols: Mapping[Measure, str]) -> dict[str, str]:
    return {
        column: f"{measure.per_day}({column})" for measure, column in fact_cols.items()
    }


def _keep_latest_equivalent_days(
    event_values: DataFrame,
    agg_exprs: dict[str, str],
    spans: Sequence[Span],
    period: Period,
) -> DataFrame:
    """Keep each customer's latest day among those with the same snapshot ranges and the same non-null fact columns."""
    month_before_period = period.months.start - 1
    snapshot_bounds = dict.fromkeys(
        f"greatest({bound}, {month_before_period})"
        for span in spans
        for bound in span.snapshots
    )
    null_flags = [f"isnull({column})" for column in agg_exprs]
    group_keys = {
        f"alike_{i}": key for i, key in enumerate([*snapshot_bounds, *null_flags])
    }
    return aggregate(
        with_columns(event_values, **group_keys),
        ["customer_id", *group_keys],
        day="max(day)",
        **agg_exprs,
    ).drop(*group_keys)


def _load_events_in_range(
    silver: Silver, source: Source, spans: Sequence[Span], period: Period
) -> DataFrame:
    """Load the events needed for the period's snapshots, using partition pruning and predicate pushdown."""
    start, end = get_scan_date_range(spans, period)
    time_type = source.columns[source.time]
    partition_filters = ["true"]
    time_filters = ["true"]
    if start:
        partition_filters.append(f"month >= {literal(start.replace(day=1))}")
        time_filters.append(f"{source.time} >= cast({literal(start)} AS {time_type})")
    if end:
        partition_filters.append(f"month < {literal(end)}")
        time_filters.append(f"{source.time} < cast({literal(end)} AS {time_type})")
    return silver.skipping_months(unless=" AND ".join(partition_filters))[
        source
    ].filter(" AND ".join(time_filters))


def _assign_to_snapshots(daily_df: DataFrame) -> DataFrame:
    """Explode days to snapshots. Those outside a customer's lifespan are clamped to it and count only in unbounded spans."""
    start_month = "least(greatest(first_seen, first_month), last_month)"
    end_month = "greatest(least(last_seen, last_month), first_month)"
    exploded_df = daily_df.selectExpr(
        "*", f"explode(sequence({start_month}, {end_month})) AS month"
    )
    return with_columns(
        with_columns(exploded_df, snapshot_date=month_start_of("month")),
        day_offset="datediff(day, snapshot_date)",
        months_back=f"month - {month_number_of('day')}",
    )


def _span_aggregate_sql(measure: Measure, column: str) -> str:
    agg_expr = f"{measure.over_span}({column}) FILTER (WHERE {column} IS NOT NULL AND {measure.span.sees_day})"
    return f"coalesce({agg_expr}, 0)" if measure.over_span == "sum" else agg_expr


def _accumulate_unbounded_spans(
    panel: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    sort_orders = {TO_DATE: "ASC", FROM_SNAPSHOT: "DESC"}
    running_aggs = {
        m.name: f"{m.over_span}({m.name}) OVER ({CUSTOMER_WINDOW} {sort_orders[m.span]} ROWS UNBOUNDED PRECEDING)"
        for m in measures
        if m.span in sort_orders
    }
    return with_columns(panel, **running_aggs) if running_aggs else panel
