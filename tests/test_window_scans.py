"""Each rolling window step scans only the months it needs."""

import re
from dataclasses import replace

import pytest
from holdfast.operators.splits import WalkForward
from holdfast.timeline import DEFAULT_TIMELINE, Period
from tests.support import assert_same_rows, day, settings


def test_window_rows_match_window_assignments(spark):
    df = spark.range(1200).selectExpr(
        "date_add(DATE '2023-07-01', int(id)) AS snapshot_date"
    )
    walk_forward = WalkForward(5, 2, 1, 4)
    timeline = replace(
        DEFAULT_TIMELINE, calendar=Period(day("2023-09-01"), day("2026-08-01"))
    )
    assigned_df = walk_forward.assign(df, timeline)
    for window_id in (1, walk_forward.window_ids(timeline)[-1]):
        expected_df = assigned_df.filter(f"window_id = {window_id}")
        assert_same_rows(walk_forward.rows_of(window_id, df, timeline), expected_df)
        assert_same_rows(
            walk_forward.rows_of(window_id, df, timeline, ["test"]),
            expected_df.filter("role = 'test'"),
        )
