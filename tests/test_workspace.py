"""Test the shared directory, SQL literals and the CLI."""

import math
from datetime import datetime
from types import SimpleNamespace

import pytest

from holdfast.__main__ import main
from holdfast.functions.sql import with_columns, literal
from holdfast.plans.catalog import jobs
from holdfast.session import run_concurrently
from holdfast.sources import workspace
from tests.support import day


class FakeSession:
    """Minimal SparkSession stub for resolving the shared directory."""

    def __init__(self, master: str, configured_dir: str | None):
        self.checkpoint_dir = None
        self.conf = SimpleNamespace(
            get=lambda key, default: (
                configured_dir if key == workspace.CHECKPOINT_DIR_KEY else default
            )
        )
        self.sparkContext = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: self.checkpoint_dir,
            setCheckpointDir=lambda path: setattr(self, "checkpoint_dir", path),
        )


def test_configured_shared_dir_is_used_for_checkpoints():
    session = FakeSession("yarn", "hdfs:///shared/")
    assert workspace.get_shared_dir(session) == "hdfs:///shared"
    assert session.checkpoint_dir == "hdfs:///shared/"


def test_each_run_gets_unique_output_dir(spark):
    first_dir, second_dir = (
        workspace.resolve_output_dir(spark, "job") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(
        workspace.get_shared_dir(spark)
    )
    assert workspace.resolve_output_dir(spark, "job", first_dir) == first_dir


def test_rejects_output_dir_with_unrelated_files(spark, tmp_path):
    job_dir = workspace.resolve_output_dir(spark, "job", str(tmp_path / "own"))
    for job_name, output_dir in (("other_job", job_dir), ("job", str(tmp_path))):
        with pytest.raises(FileExistsError):
            workspace.resolve_output_dir(spark, job_name, output_dir)


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    session = FakeSession("local[2]", None)
    assert (
        workspace.get_shared_dir(session)
        == workspace.get_shared_dir(session)
        == session.checkpoint_dir
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
            workspace.get_shared_dir(FakeSession(master, None))


def test_sql_handles_literals_and_special_characters_in_column_names(spark):
    numbers = [None, True, -7, 2**62, 0.1 + 0.2, -5e-324, math.inf]
    values = [
        *numbers,
        "it's \\ a line\n",
        day("2024-02-29"),
        datetime(2026, 3, 29, 2, 30),
    ]
    row = with_columns(
        spark.range(1).drop("id"),
        **{f"a `{i}`.b": literal(value) for i, value in enumerate(values)},
    ).first()
    assert list(row) == values


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_every_job_has_docstring_and_appears_in_help(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__doc__ and name in help_text for name, job in jobs().items())
