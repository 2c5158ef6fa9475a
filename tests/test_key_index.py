"""Tests that the key index prunes to the files that may contain a batch's keys, with no false negatives."""

from pathlib import Path

import pytest

from holdfast.sources.key_index import KeyIndex
from holdfast.sources.readers import create_local_dataframe
from holdfast.sources.writers import PartitionedTable
from tests.support import list_data_files

KEYS_PER_FILE = 5000


def _create_events_df(spark, *id_ranges: range, month: str = "2025-01-01"):
    sequences_sql = ", ".join(
        f"sequence({id_range[0]}, {id_range[-1]}, {id_range.step})"
        for id_range in id_ranges
    )
    df = spark.sql(f"SELECT explode(concat({sequences_sql})) AS number")
    return df.selectExpr(
        "concat('event-', number) AS id", "number", f"DATE '{month}' AS month"
    )


def _collect_sorted_numbers(df) -> list[int]:
    return sorted(row.number for row in df.collect())


@pytest.fixture
def stored(spark, tmp_path) -> tuple[PartitionedTable, list[str]]:
    """Create a table with four January files, whose keys interleave to prevent range pruning, and one February file."""
    table_dir = tmp_path / "a table"
    table = PartitionedTable.open(
        spark, str(table_dir), _create_events_df(spark, range(1)).schema, "month"
    )
    file_names = []
    for offset in range(4):
        table.append(_create_events_df(spark, range(offset, 4 * KEYS_PER_FILE, 4)))
        file_names += list_data_files(table_dir) - set(file_names)
    table.append(_create_events_df(spark, range(-100, 0), month="2025-02-01"))
    assert len(file_names) == 4
    return table, file_names


def test_small_batch_reads_only_files_containing_its_keys(
    spark, stored, as_on_a_cluster
):
    table, file_names = stored
    new_ids = range(10**6, 10**6 + 4000)
    assert (
        KeyIndex(table, ["id"]).files_that_may_hold(_create_events_df(spark, new_ids))
        == []
    )

    # Corrupt the other files so that reading any of them fails. A new KeyIndex loads the persisted index.
    for file_name in list_data_files(Path(table.path)) - {file_names[2]}:
        (Path(table.path) / file_name).write_bytes(
            b"deliberately corrupted for the test"
        )
    index = KeyIndex(table, ["id"])
    batch_df = _create_events_df(spark, range(2, 400, 4), new_ids, new_ids[:5])
    assert index.files_that_may_hold(batch_df) == [file_names[2]]
    assert _collect_sorted_numbers(index.unseen(batch_df)) == list(new_ids)


def test_no_false_negatives_with_filters_or_batches_too_large_to_filter(spark, stored):
    table, file_names = stored
    index = KeyIndex(table, ["id", "month"])
    assert index.files_that_may_hold(_create_events_df(spark, range(7, 11))) == sorted(
        file_names
    )
    february_df = _create_events_df(spark, range(-102, -90), month="2025-02-01")
    large_batch_df = _create_events_df(spark, range(4 * KEYS_PER_FILE + 3)).union(
        february_df
    )
    assert _collect_sorted_numbers(index.unseen(large_batch_df)) == [
        -102,
        -101,
        *range(4 * KEYS_PER_FILE, 4 * KEYS_PER_FILE + 3),
    ]
    assert index.unseen(large_batch_df.filter("false")).collect() == []


def test_index_recovers_from_file_rewrite_and_truncated_manifest(spark, stored):
    table, _ = stored
    index = KeyIndex(table, ["id"])
    batch_df = _create_events_df(spark, range(5, 6), range(10**6, 10**6 + 2))
    assert _collect_sorted_numbers(index.unseen(batch_df)) == [10**6, 10**6 + 1]
    table.upsert(_create_events_df(spark, range(10**6, 10**6 + 1)), ["id"])
    assert _collect_sorted_numbers(index.unseen(batch_df)) == [10**6 + 1]

    (manifest_path,) = Path(table.path).glob("_keys/*/segments.json")
    manifest_path.write_text("")
    assert _collect_sorted_numbers(KeyIndex(table, ["id"]).unseen(batch_df)) == [
        10**6 + 1
    ]


def test_merged_segments_cover_all_files(spark, tmp_path):
    table = PartitionedTable.open(
        spark, str(tmp_path), _create_events_df(spark, range(1)).schema, "month"
    )
    index = KeyIndex(table, ["id"], merged_segments=2)
    for start in range(0, 500, 100):
        table.append(index.unseen(_create_events_df(spark, range(start, start + 110))))
    assert _collect_sorted_numbers(table.read()) == list(range(510))
    assert sorted(
        segment_dir.name[0] for segment_dir in tmp_path.glob("_keys/id/?-*")
    ) == [*"0000112"]
    assert (
        len(
            KeyIndex(table, ["id"]).files_that_may_hold(
                _create_events_df(spark, range(50, 300, 200))
            )
        )
        == 2
    )
    assert len(list(tmp_path.glob("_keys/id/0-*"))) == 5


def test_increasing_ids_use_range_pruning_without_reading_filters(spark, tmp_path):
    table = PartitionedTable.open(
        spark, str(tmp_path), _create_events_df(spark, range(1)).schema, "month"
    )
    file_names = []
    for start in range(0, 300, 100):
        table.append(_create_events_df(spark, range(start, start + 100)))
        file_names += list_data_files(tmp_path) - set(file_names)
    assert KeyIndex(table, ["number"]).files_that_may_hold(
        _create_events_df(spark, range(99, 101))
    ) == sorted(file_names[:2])

    for path in [
        *tmp_path.glob("_keys/number/*/*.parquet"),
        *(tmp_path / file_name for file_name in file_names[:2]),
    ]:
        path.write_bytes(b"deliberately corrupted for the test")
    index = KeyIndex(table, ["number"])
    assert index.files_that_may_hold(_create_events_df(spark, range(300, 310))) == []
    assert _collect_sorted_numbers(
        index.unseen(_create_events_df(spark, range(299, 2000)))
    ) == list(range(300, 2000))


def test_key_ranges_handle_empty_unicode_and_null_keys(spark, tmp_path):
    def create_keys_df(*ids):
        return create_local_dataframe(
            spark, [(key, 1) for key in ids], "id string, month int"
        )

    table = PartitionedTable.open(
        spark, str(tmp_path), create_keys_df().schema, "month"
    )
    keys = ["", "Z", "\uffff", "\U0001f600"]
    table.append(create_keys_df(*keys))
    table.append(create_keys_df(None))
    index = KeyIndex(table, ["id"])
    for key in keys:
        assert index.unseen(create_keys_df(key)).collect() == []
    assert index.files_that_may_hold(create_keys_df(None)) == []
