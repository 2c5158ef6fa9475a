"""Whole-history features from a state that is carried from month to month, instead of from the whole history.

Sums and extremes over all earlier days can be merged, in any order. The state holds them per customer and ``due``
date, the first snapshot that sees their events. A run merges everything that is due into one row per customer, however
late it came. Events that are known early keep a row of their own until their snapshot comes.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import month_of
from holdfast.functions.sql import (
    aggregate,
    with_columns,
    is_in,
    literal,
    alias_expressions,
)
from holdfast.operators import trailing
from holdfast.operators.grid import build_customer_grid
from holdfast.operators.panel import TO_DATE, Measure, aggregate_daily_facts, days_since
from holdfast.operators.temporal import RECENCY_FEATURES
from holdfast.operators.trailing import FeatureGroup
from holdfast.sources import files
from holdfast.sources.schemas import SNAPSHOT_KEY, Source
from holdfast.sources.writers import write_partitioned
from holdfast.timeline import Period

_TO_DATE_GROUP = trailing.combine(
    [trailing.ORDER_WINDOWS, trailing.PAYMENT_RELIABILITY, trailing.SUPPORT_STATE]
)
_TO_DATE_FEATURES = (
    "avg_spend_to_date_per_month",
    "payments_success_rate",
    "has_unresolved_ticket",
    "avg_csat_score",
)

FULL_HISTORY_FEATURES = FeatureGroup(
    (
        *RECENCY_FEATURES.values(),
        *(measure for measure in _TO_DATE_GROUP.measures if measure.span == TO_DATE),
    ),
    {name: days_since(measure.name) for name, measure in RECENCY_FEATURES.items()}
    | {name: _TO_DATE_GROUP.columns[name] for name in _TO_DATE_FEATURES},
)


def advance_state(
    snapshot: date,
    customers: DataFrame,
    state: DataFrame | None,
    events: Mapping[Source, DataFrame],
    measures: Sequence[Measure],
) -> DataFrame:
    """Merge unprocessed ``events`` into the previous ``state``, if any, and return the state as of ``snapshot``.

    Duplicates of an event must arrive in the same batch, as rows with the same load time do. Events for unknown
    customers or before signup are ignored. Events are aggregated per customer and day before partitioning by customer.
    """
    daily_facts = [
        aggregate_daily_facts(
            events[source],
            {measure: measure.name for measure in measures if measure.source == source},
        )
        for source in dict.fromkeys(measure.source for measure in measures)
    ]
    daily_facts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), daily_facts
    )
    valid_df = daily_facts.join(
        customers.select("customer_id", "signup_date"), "customer_id"
    ).filter("day >= signup_date")
    partial_aggs_df = with_columns(
        valid_df, due=f"add_months({month_of('day')}, 1)"
    ).drop("day", "signup_date")
    if state is not None:
        partial_aggs_df = partial_aggs_df.unionByName(state)
    merge_exprs = {
        measure.name: f"{measure.over_span}({measure.name})" for measure in measures
    }
    return aggregate(
        with_columns(partial_aggs_df, due=f"greatest(due, {literal(snapshot)})"),
        ["customer_id", "due"],
        **merge_exprs,
    )


def compute_state_features(
    snapshot: date, customers: DataFrame, state: DataFrame, group: FeatureGroup
) -> DataFrame:
    """Compute the group's features for every customer in the snapshot, using the state as of that snapshot."""
    grid_df = build_customer_grid(
        customers.select("customer_id", "signup_date", "closed_date"),
        Period(snapshot, snapshot),
    )
    joined_df = grid_df.join(
        state.filter(f"due = {literal(snapshot)}"), "customer_id", "left"
    )
    zero_fill_exprs = {
        measure.name: f"coalesce({measure.name}, 0)"
        for measure in group.measures
        if measure.over_span == "sum"
    }
    return with_columns(joined_df, **zero_fill_exprs).selectExpr(
        *SNAPSHOT_KEY, *alias_expressions(group.columns)
    )


class CustomerState:
    """A file-based store for the state after each monthly run and the features partitioned by snapshot month.

    Each run writes its state to a new folder and commits by writing its run record last. An interrupted run therefore
    restarts from the last committed state, without double-counting events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group: FeatureGroup = FULL_HISTORY_FEATURES,
    ):
        if any(
            measure.span != TO_DATE or measure.per_day != measure.over_span
            for measure in group.measures
        ):
            raise ValueError(
                "only sums and extremes over the whole history can be carried forward"
            )
        self._spark = spark
        self._folder = folder
        self._group = group
        self._definition = [
            [m.name, m.source.name, m.value, m.over_span] for m in group.measures
        ]

    @property
    def sources(self) -> list[Source]:
        """The event tables required by each run."""
        return list(dict.fromkeys(measure.source for measure in self._group.measures))

    def runs(self) -> dict[date, dict[str, Any]]:
        """Return the record of each committed run, keyed by snapshot date, oldest first."""
        file_names = sorted(files.list_dir(self._spark, f"{self._folder}/runs"))
        records = {
            name: files.read_json(self._spark, f"{self._folder}/runs/{name}")
            for name in file_names
        }
        return {
            date.fromisoformat(name.removesuffix(".json")): record
            for name, record in records.items()
            if record
        }

    def advance(
        self,
        snapshot: date,
        customers: DataFrame,
        events: Mapping[Source, DataFrame],
        notes: Any = None,
    ) -> None:
        """Run one monthly update: merge the newly loaded ``events``, then write the state and the snapshot's features.

        ``notes``, such as source watermarks, are committed in the run record. Rerunning a committed snapshot is a
        no-op, and a new snapshot must be later than all committed ones.
        """
        runs = self.runs()
        if snapshot in runs:
            return
        if snapshot.day != 1 or snapshot < max(runs, default=snapshot):
            raise ValueError(
                "a snapshot is the first day of a month, and comes after those of the finished runs"
            )
        previous_state = self._state_of(runs[max(runs)]) if runs else None

        new_state = advance_state(
            snapshot, customers, previous_state, events, self._group.measures
        )
        state_path = f"states/{snapshot}-{uuid.uuid4().hex[:8]}"
        record = {
            "state": state_path,
            "state_ddl": new_state.schema.toDDL(),
            "measures": self._definition,
            "notes": notes,
        }
        new_state.write.parquet(f"{self._folder}/{state_path}")
        features_df = compute_state_features(
            snapshot, customers, self._state_of(record), self._group
        )
        write_partitioned(
            features_df, f"{self._folder}/features", "snapshot_date", keep_others=True
        )
        record["features_ddl"] = features_df.schema.toDDL()
        files.write_json(self._spark, f"{self._folder}/runs/{snapshot}.json", record)

    def features(self) -> DataFrame:
        """Read the stored features of all committed runs."""
        runs = self.runs()
        if not runs:
            raise FileNotFoundError(f"no finished run in {self._folder}")
        features_df = self._spark.read.schema(runs[max(runs)]["features_ddl"]).parquet(
            f"{self._folder}/features"
        )
        return features_df.select(*SNAPSHOT_KEY, *self._group.columns).filter(
            is_in("snapshot_date", runs)
        )

    def _state_of(self, record: Mapping[str, Any]) -> DataFrame:
        if record["measures"] != self._definition:
            raise ValueError(
                f"the state in {self._folder} was built for other measures"
            )
        return self._spark.read.schema(record["state_ddl"]).parquet(
            f"{self._folder}/{record['state']}"
        )
