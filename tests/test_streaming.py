"""Stream results don't depend on arrival order, repeats across batches or restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.functions.sql import aggregate
from holdfast.plans import streams
from holdfast.plans.sql import render_sql
from holdfast.sources.schemas import ORDERS
from holdfast.sources.writers import PartitionedTable
from holdfast.streaming import runner, sinks
from holdfast.streaming.layers import LayeredTable
from tests.support import create_arrow_table, assert_same_rows, day, run_sql

# Streamed tables and the date by which the test keeps them to a few months.
STREAMED_TABLE_DATE_COLUMNS = {
    "churn_product_usage": "event_date",
    "churn_orders": "order_date",
    "churn_payments": "payment_date",
    "feature_snapshots": "snapshot_date",
    "model_scores": "snapshot_date",
    "landing_records": "received_at",
}


@pytest.fixture(scope="module")
def shuffled(awkward, tmp_path_factory) -> str:
    """Each streamed table as two files in random order that share a third of their rows."""
    folder = tmp_path_factory.mktemp("shuffled")
    for path in Path(awkward).glob("*.parquet"):
        if path.stem not in STREAMED_TABLE_DATE_COLUMNS:
            shutil.copyfile(path, folder / path.name)
            continue
        table = pq.read_table(path).filter(
            pc.field(STREAMED_TABLE_DATE_COLUMNS[path.stem]) >= day("2026-05-01")
        )
        order = np.random.default_rng(5).permutation(table.num_rows)
        third = table.num_rows // 3
        (folder / path.name).mkdir()
        pq.write_table(table.take(order[:-third]), folder / path.name / "first.parquet")
        pq.write_table(table.take(order[third:]), folder / path.name / "second.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("job", "sink"),
    [
        (streams.stream_usage_to_silver, sinks.SilverEvents),
        (streams.stream_customer_upserts, sinks.CustomerTable),
        (streams.stream_monthly_usage, sinks.MonthlyUsage),
        (streams.stream_last_activity, sinks.LastActivity),
        (streams.stream_current_risk, sinks.CurrentRisk),
        (streams.stream_score_monitor, sinks.ScoreMonitor),
    ],
)
def test_a_stop_before_the_commit_and_a_later_file(
    spark, shuffled, tmp_path, monkeypatch, job, sink
):
    apply, seen = sink.apply, []

    def stop_after_the_first_batch(self, batch, batch_id):
        apply(self, batch, batch_id)
        seen.append(batch_id)
        if len(seen) == 1:
            raise RuntimeError("stopped by the test")

    def stored() -> set[Path]:
        return set((tmp_path / "out").rglob("part-*.parquet"))

    data = str(tmp_path / "data")
    out = str(tmp_path / "out")
    shutil.copytree(shuffled, data, ignore=shutil.ignore_patterns("second.parquet"))
    monkeypatch.setattr(sink, "apply", stop_after_the_first_batch)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, data, out)
    assert_same_rows(job(spark, data, out), run_sql(data, render_sql(job.__name__)))

    before = stored()
    for later in Path(shuffled).glob("*/second.parquet"):
        shutil.copyfile(later, data / later.relative_to(shuffled))
    assert_same_rows(job(spark, data, out), run_sql(shuffled, render_sql(job.__name__)))
    assert seen == [0, 0, 1]
    assert before < stored()


def test_layers_are_compacted_and_count_a_replayed_or_half_written_batch_once(
    spark, tmp_path
):
    def batch(number: int):
        return spark.range(1).selectExpr(
            "0L AS key", f"shiftleft(1L, {number}) AS total"
        )

    def add_up(rows):
        return aggregate(rows, ["key"], total="sum(total)")

    table = LayeredTable(spark, str(tmp_path), batch(0).schema, add_up, deltas=2)
    for number in range(5):
        finished = set(tmp_path.glob("*/_SUCCESS"))
        table.add(batch(number), number)
        for mark in set(tmp_path.glob("*/_SUCCESS")) - finished:
            mark.unlink()
        assert sum(row.total for row in table.read().collect()) == 2**number - 1
        for _ in range(2):
            table.add(batch(number), number)
    assert table.read().first().total == 31
    assert [layer.split("-")[1] for layer in table.layers()] == ["delta", "full"]


def test_tallies_stay_right_after_a_stop_before_the_keys_are_stored(
    spark, shuffled, tmp_path, monkeypatch
):
    def store_a_few_and_stop(self, rows):
        append(self, rows.limit(5))
        raise RuntimeError("stopped by the test")

    append = PartitionedTable.append
    job = streams.stream_monthly_usage
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(PartitionedTable, "append", store_a_few_and_stop)
        job(spark, shuffled, str(tmp_path))
    assert_same_rows(
        job(spark, shuffled, str(tmp_path)), run_sql(shuffled, render_sql(job.__name__))
    )


def test_a_folder_is_read_in_several_batches_whose_skew_spark_may_split(
    spark, shuffled, monkeypatch
):
    adaptive = []

    def note(_, batch, __):
        adaptive.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    monkeypatch.setattr(sinks.SilverEvents, "apply", note)
    streams.stream_usage_to_silver(spark, shuffled)
    assert len(adaptive) > 1 and set(adaptive) == {"true"}


def test_a_running_stream_picks_up_files_that_arrive_later(spark, business, tmp_path):
    inbox = tmp_path / "inbox"
    sink = sinks.SilverEvents(spark, ORDERS, str(tmp_path / "orders"))
    inbox.mkdir()
    query = runner.start(
        runner.read_stream(spark, str(inbox), ORDERS),
        sink.apply,
        str(tmp_path),
        interval="1 second",
    )
    try:
        for delivery, when in enumerate(["2026-01-05", "2020-06-30"], 1):
            business.event(ORDERS, 1, when)
            pq.write_table(
                create_arrow_table(ORDERS, business.rows[ORDERS]), inbox / "_arriving"
            )
            (inbox / "_arriving").rename(inbox / f"{delivery}.parquet")
            query.processAllAvailable()
            assert sink.read().count() == delivery
    finally:
        query.stop()
