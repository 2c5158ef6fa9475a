"""As-of (point-in-time) joins against change logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_number_of, month_of
from holdfast.functions.sql import aggregate, with_columns
from holdfast.operators.cleaning import latest_versions
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import CUSTOMERS, SUBSCRIPTIONS


def asof_join(
    events_df: DataFrame,
    log_df: DataFrame,
    join_key: str,
    event_date_col: str,
    log_date_col: str,
    tiebreak_cols: Sequence[str],
    strict: bool = True,
) -> DataFrame:
    """Left join each event to the latest earlier ``log_df`` row with the same ``join_key``.

    Ties on date are resolved by ``tiebreak_cols``. If ``strict`` is False, rows on the event date also match.
    Unmatched events get nulls; no event is dropped or duplicated.

    Full event rows are never sorted or grouped by ``join_key``. The log is converted to validity intervals and
    exploded by month, and events join on key and month. This distributes a skewed key across its months, lets
    adaptive query execution split it further, and compares each event with at most one month of intervals.
    """
    value_cols = [name for name in log_df.columns if name != join_key]
    valid_from = f"date_add({log_date_col}, {int(strict)})"
    intervals_df = with_columns(
        latest_versions(
            log_df.filter(f"{log_date_col} IS NOT NULL"),
            [join_key, log_date_col],
            tiebreak_cols,
        ),
        _from=valid_from,
        _until=f"lead({valid_from}) OVER (PARTITION BY {join_key} ORDER BY {log_date_col})",
    )
    bounds_df = aggregate(
        events_df,
        [join_key],
        _first=f"min({event_date_col})",
        _last=f"max({event_date_col})",
    )
    clipped_df = with_columns(
        intervals_df.join(bounds_df, join_key),
        _first="greatest(_from, _first)",
        _last="least(_until, _last)",
    )
    monthly_intervals_df = clipped_df.filter("_first <= _last").selectExpr(
        f"{join_key} AS _key",
        f"explode(sequence({month_number_of('_first')}, {month_number_of('_last')})) AS _month",
        "_from",
        "_until",
        *value_cols,
    )
    join_condition = f"{join_key} = _key AND {month_number_of(event_date_col)} = _month AND {_valid_on(event_date_col)}"
    return events_df.join(monthly_intervals_df, F.expr(join_condition), "left").select(
        *events_df.columns, *value_cols
    )


def _valid_on(date_col: str) -> str:
    return f"{date_col} >= _from AND (_until IS NULL OR {date_col} < _until)"


def with_plan(
    panel_df: DataFrame,
    silver: Silver,
    output_col: str = "plan",
    loaded_within: int | None = None,
) -> DataFrame:
    """Add the plan record in effect at each snapshot as the struct ``output_col``, or null if there is none.

    Selects the record with the latest ``start_date`` before the snapshot, breaking ties by highest ID and
    ignoring records that predate signup. If ``loaded_within`` is set, only records loaded into the warehouse
    at most that many days after the snapshot are considered.

    The log is first reduced to one state per customer and month. The customer is the only join key, so a
    panel that is already partitioned by customer is not shuffled again.
    """
    visible_after = "start_date"
    if loaded_within is not None:
        visible_after = (
            f"greatest(start_date, date_sub(date(loaded_at), {loaded_within + 1}))"
        )
    records_df = silver[SUBSCRIPTIONS].selectExpr(
        "customer_id",
        f"add_months({month_of(visible_after)}, 1) AS _from",
        "struct(start_date, subscription_id, plan_tier, auto_renew) AS record",
    )
    monthly_df = aggregate(records_df, ["customer_id", "_from"], record="max(record)")
    since_signup_df = monthly_df.join(silver[CUSTOMERS], "customer_id").filter(
        "record.start_date >= signup_date"
    )
    window_spec = "PARTITION BY customer_id ORDER BY _from"
    intervals_df = since_signup_df.selectExpr(
        "customer_id AS _key",
        "_from",
        f"lead(_from) OVER ({window_spec}) AS _until",
        f"max(record) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {output_col}",
    )
    joined_df = panel_df.join(
        intervals_df,
        F.expr(f"customer_id = _key AND {_valid_on('snapshot_date')}"),
        "left",
    )
    return joined_df.drop("_key", "_from", "_until")
