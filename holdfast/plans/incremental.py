"""Incremental jobs that persist intermediate state so later runs avoid reprocessing the full history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import is_in
from holdfast.functions.vectors import vectorize
from holdfast.operators.customer_days import CustomerDaysTable
from holdfast.operators.datasets import ALL_TRAILING_FEATURES
from holdfast.operators.monitoring import NUM_BINS
from holdfast.operators.screening import get_feature_columns
from holdfast.operators.sketches import MonthlySketches
from holdfast.operators.splits import WalkForward, select_labelled_rows
from holdfast.operators.state import CustomerState
from holdfast.operators.temporal import REDUCED_FEATURES, TemporalFeatures
from holdfast.session import run_concurrently
from holdfast.sources.arrivals import INITIAL_BOOKMARK, Bookmark, newly_loaded
from holdfast.sources.readers import (
    Silver,
    create_local_dataframe,
    read_feature_table,
    read_silver,
)
from holdfast.sources.schemas import CUSTOMERS, Source
from holdfast.sources.workspace import materialize, resolve_output_dir
from holdfast.sources.writers import PartitionedTable, write_partitioned
from holdfast.timeline import DEFAULT_TIMELINE, Period, Timeline, month_start

CATCH_UP_MONTHS = 3

_DAY_MEASURES = (*TemporalFeatures().measures, *ALL_TRAILING_FEATURES.measures)


def _read_new_events(
    spark: SparkSession,
    silver: Silver,
    sources: Sequence[Source],
    bookmarks: Sequence,
    load_cutoff: datetime | None,
) -> tuple[dict[Source, DataFrame], Sequence[Bookmark]]:
    """Return each source's events loaded after its bookmark and up to ``load_cutoff``, plus the updated bookmarks."""
    read_tasks = [
        partial(newly_loaded, silver.load(source), Bookmark(*bookmark), load_cutoff)
        for source, bookmark in zip(sources, bookmarks, strict=True)
    ]
    events, bookmarks = zip(*run_concurrently(spark, *read_tasks), strict=True)
    return dict(zip(sources, events, strict=True)), bookmarks


def customer_state_rollforward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Incrementally update each customer's cumulative features from the stored state and new events.

    Runs once per snapshot in ``months`` (default: the calendar's last three). The final run has no load cutoff;
    earlier runs only see events loaded by the end of their snapshot date. Reusing ``out_dir`` skips completed runs
    and resumes from the latest bookmarks. Returns the stored features for ``months``.
    """
    months = sorted(
        months or map(month_start, timeline.calendar.months[-CATCH_UP_MONTHS:])
    )
    state = CustomerState(
        spark, resolve_output_dir(spark, "customer_state_rollforward", out_dir)
    )
    silver = read_silver(spark, data_dir)
    completed_runs = state.runs()
    bookmarks = (
        completed_runs[max(completed_runs)]["notes"]
        if completed_runs
        else [INITIAL_BOOKMARK] * len(state.sources)
    )
    for snapshot in (month for month in months if month not in completed_runs):
        load_cutoff = (
            None if snapshot == months[-1] else datetime.combine(snapshot, time.max)
        )
        events, bookmarks = _read_new_events(
            spark, silver, state.sources, bookmarks, load_cutoff
        )
        state.advance(snapshot, silver[CUSTOMERS], events, notes=bookmarks)
    return state.features().filter(is_in("snapshot_date", months))


def bucketed_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
    features: Sequence[str] = REDUCED_FEATURES,
    days_dir: str | None = None,
) -> DataFrame:
    """Write the customer-days table bucketed by customer, and build temporal ``features`` from it without a shuffle.

    The table supports all temporal and trailing features. Pass a previous run's ``out_dir`` as ``days_dir`` to
    reuse its table as is, without reading any events.
    """
    if days_dir:
        days_table = CustomerDaysTable.open(spark, days_dir)
    else:
        run_dir = resolve_output_dir(spark, "bucketed_features", out_dir)
        days_table = CustomerDaysTable.store(
            read_silver(spark, data_dir), _DAY_MEASURES, run_dir
        )
    feature_set = TemporalFeatures(features)
    return feature_set.select(
        days_table.panel(feature_set.measures, timeline.calendar, feature_set.lookback),
        timeline.calendar,
    )


def bucketed_features_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
    features: Sequence[str] = REDUCED_FEATURES,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Merge newly loaded events into the customer-days table month by month, and write each month's features.

    Runs once per snapshot in ``months`` (default: the calendar's last two). The final run has no load cutoff;
    earlier runs only see events loaded by the end of their snapshot date. Each run commits the table as its last
    step, so resuming after an interruption never double-counts events. Completed runs are skipped. ``out_dir`` can
    also be passed to :func:`bucketed_features` as ``days_dir``. Returns the stored features for ``months``.
    """
    months = sorted(set(months or map(month_start, timeline.calendar.months[-2:])))
    run_dir = resolve_output_dir(spark, "bucketed_features_refresh", out_dir)
    silver = read_silver(spark, data_dir)
    sources = list(dict.fromkeys(measure.source for measure in _DAY_MEASURES))
    feature_set = TemporalFeatures(features)
    days_table = CustomerDaysTable.current(spark, run_dir)
    metadata = (
        days_table.layout["notes"]
        if days_table
        else {
            "runs": [],
            "taken": [INITIAL_BOOKMARK] * len(sources),
            "features": list(features),
        }
    )
    if metadata["features"] != list(features):
        raise ValueError(f"the runs in {run_dir} stored other features")

    def compute_snapshot_features(
        table: CustomerDaysTable, snapshot: date
    ) -> DataFrame:
        period = Period(snapshot, snapshot)
        return feature_set.select(
            table.panel(feature_set.measures, period, feature_set.lookback), period
        )

    for snapshot in [month for month in months if str(month) not in metadata["runs"]]:
        if snapshot.day != 1 or str(snapshot) < max(metadata["runs"], default=""):
            raise ValueError(
                "a snapshot is the first day of a month, and comes after those of the finished runs"
            )
        load_cutoff = (
            None if snapshot == months[-1] else datetime.combine(snapshot, time.max)
        )
        events, bookmarks = _read_new_events(
            spark, silver, sources, metadata["taken"], load_cutoff
        )
        incremental_silver = Silver(
            (events | {CUSTOMERS: silver[CUSTOMERS]}).__getitem__
        )
        staged_table = CustomerDaysTable.draft(
            incremental_silver, _DAY_MEASURES, run_dir, onto=days_table
        )
        write_partitioned(
            compute_snapshot_features(staged_table, snapshot),
            f"{run_dir}/features",
            "snapshot_date",
            keep_others=True,
        )
        metadata = metadata | {
            "runs": [*metadata["runs"], str(snapshot)],
            "taken": bookmarks,
        }
        days_table = staged_table.commit(metadata)
    schema = compute_snapshot_features(days_table, months[-1]).schema
    return PartitionedTable(spark, f"{run_dir}/features", schema, "snapshot_date").read(
        months
    )


def rolling_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
    windows: WalkForward = WalkForward(),
) -> DataFrame:
    """Compute each feature's exact median (for imputation) and drift bin edges per rolling training window.

    The quantiles are bounded using monthly sketches stored in ``out_dir``, so later runs only sketch new months.
    Features with no finite values in a window are omitted for that window.
    """
    run_dir = resolve_output_dir(spark, "rolling_feature_quantiles", out_dir)
    features_df = read_feature_table(spark, data_dir)
    features = get_feature_columns(features_df.columns)
    vectorized_df = materialize(
        vectorize(select_labelled_rows(features_df, features), features)
    )
    train_periods = {
        window_id: windows.train_months(window_id, timeline)
        for window_id in windows.window_ids(timeline)
    }
    stats_by_window = MonthlySketches(spark, f"{run_dir}/sketches", features).landmarks(
        vectorized_df, train_periods, quantiles=NUM_BINS
    )
    return create_local_dataframe(
        spark,
        [
            (
                window_id,
                feature,
                stats.count,
                stats.missing,
                stats.median,
                *stats.quantiles(NUM_BINS),
            )
            for window_id, stats_by_feature in stats_by_window.items()
            for feature, stats in stats_by_feature.items()
            if stats.count
        ],
        "window_id int, feature string, n_values bigint, n_missing bigint, median double, "
        + ", ".join(f"decile_{decile} double" for decile in range(1, NUM_BINS)),
    )
