"""Time-based splits, walk-forward windows and stratified folds for training on snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from holdfast.functions.dates import month_number_of
from holdfast.functions.sql import with_columns, case_when, literal
from holdfast.operators.cleaning import deduplicate_by_key
from holdfast.operators.running import with_row_numbers
from holdfast.sources.schemas import LABEL, SNAPSHOT_KEY
from holdfast.timeline import Period, Timeline, month_number, shift_month

SEED = 42
NUM_FOLDS = 5
ROLES = ("train", "calibration", "test")


def split_name_sql(timeline: Timeline, otherwise: str | None = None) -> str:
    """Build a SQL expression for the name of the split that contains ``snapshot_date``."""
    return case_when(
        {name: period.holds() for name, period in timeline.splits.items()}, otherwise
    )


def filter_to_splits(df: DataFrame, timeline: Timeline, *split_names: str) -> DataFrame:
    """Filter to the named splits (all three by default) and add ``split``. The filter is pushed down to the scan."""
    return with_columns(
        df.filter(timeline.covers(*split_names)), split=split_name_sql(timeline)
    )


def label_complete(timeline: Timeline) -> str:
    """Build a SQL predicate for whether a snapshot's label horizon has fully elapsed by the maturity cutoff."""
    return f"snapshot_date <= date_sub({literal(timeline.maturity_cutoff)}, {timeline.horizon_days})"


def select_labelled_rows(
    features_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated rows labelled 0 or 1, with the snapshot key, the label as ``y``, and ``columns``."""
    labelled_df = deduplicate_by_key(
        features_df.filter(f"{LABEL} IN (0, 1)"), SNAPSHOT_KEY, [LABEL, *columns]
    )
    return labelled_df.withColumnRenamed(LABEL, "y")


@dataclass(frozen=True)
class WalkForward:
    """Walk-forward validation settings: train, calibration and test lengths and the step between windows, in months."""

    train: int = 12
    calibration: int = 3
    test: int = 3
    step: int = 3

    @property
    def length(self) -> int:
        """Total window length in months."""
        return self.train + self.calibration + self.test

    def window_ids(self, timeline: Timeline) -> range:
        """Return the one-based IDs of the windows that fit between the calendar start and the maturity cutoff month."""
        mature_months = month_number(timeline.maturity_cutoff) - month_number(
            timeline.calendar.first
        )
        return range(1, (mature_months - self.length) // self.step + 2)

    def train_months(self, window_id: int, timeline: Timeline) -> Period:
        """Return the range of snapshot dates that a window trains on."""
        train_start = shift_month(timeline.calendar.first, (window_id - 1) * self.step)
        return Period(
            train_start, shift_month(train_start, self.train) - timedelta(days=1)
        )

    def assign(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        """Return each row once per window that contains it, with the ``window_id`` and its ``role`` in that window."""
        num_windows = len(self.window_ids(timeline))
        start = timeline.calendar.first
        end = shift_month(
            start, (num_windows - 1) * self.step + self.length if num_windows else 0
        )
        filtered_df = df.filter(
            f"snapshot_date >= {literal(start)} AND snapshot_date < {literal(end)}"
        )
        month_offset = f"{month_number_of('snapshot_date')} - {month_number(start)} - {self.step} * (window_id - 1)"
        end_offsets = {
            None: 0,
            "train": self.train,
            "calibration": self.train + self.calibration,
            "test": self.length,
        }
        exploded_df = filtered_df.selectExpr(
            f"explode(sequence(1, {num_windows})) AS window_id", "*"
        )
        assigned_df = with_columns(
            exploded_df,
            role=case_when(
                {
                    role: f"{month_offset} < {offset}"
                    for role, offset in end_offsets.items()
                }
            ),
        )
        return assigned_df.filter("role IS NOT NULL")

    def rows_of(
        self,
        window_id: int,
        df: DataFrame,
        timeline: Timeline,
        roles: Sequence[str] = ROLES,
    ) -> DataFrame:
        """Like :meth:`assign`, for the given ``roles`` of one window. Date and later role filters are pushed down."""
        train_start = self.train_months(window_id, timeline).first
        end_offsets = (self.train, self.train + self.calibration)
        boundaries = [
            train_start,
            *(
                shift_month(train_start, offset)
                for offset in (*end_offsets, self.length)
            ),
        ]
        role_predicates = {
            role: Period(start, end - timedelta(days=1)).holds()
            for role, (start, end) in zip(ROLES, pairwise(boundaries), strict=True)
        }
        filtered_df = df.filter(" OR ".join(role_predicates[role] for role in roles))
        return with_columns(
            filtered_df, window_id=literal(window_id), role=case_when(role_predicates)
        )


def with_stratified_folds(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold``. Within each label ``y``, rows are ordered by key hash and assigned round-robin."""
    hashed_df = with_columns(df, _draw=f"xxhash64({seed}, {', '.join(SNAPSHOT_KEY)})")
    numbered_df = with_row_numbers(hashed_df, ["y"], ["_draw", *SNAPSHOT_KEY], "fold")
    return with_columns(numbered_df, fold=f"int(fold % {num_folds}) + 1").drop("_draw")


def with_customer_folds(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold``, keeping each customer's snapshots together. Fold sizes are only roughly equal."""
    return with_columns(
        df, fold=f"int(pmod(xxhash64({seed}, customer_id), {num_folds})) + 1"
    )
