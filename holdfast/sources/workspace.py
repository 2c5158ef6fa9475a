"""Helpers for the working directory shared by all executors, configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import io
import logging
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = threading.RLock()
_applications_with_package: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared directory. If none is configured, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    with _lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
            shared_dir = sc.getCheckpointDir()
        elif not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return the job's output directory: ``out_dir`` if set, otherwise a new one under the shared directory.

    Reruns overwrite existing output. To prevent data loss from a mistyped path, an existing ``out_dir`` must be
    empty or contain earlier output from the same job.
    """
    job_dir = str(out_dir) if out_dir else _make_unique_path(spark, job_name)
    marker = f"{job_dir}/_holdfast_{job_name}"
    if not files.exists(spark, marker):
        if not files.is_missing_or_empty(spark, job_dir):
            raise FileExistsError(
                f"{job_dir} holds files that are no output of {job_name}"
            )
        files.make_dirs(spark, marker)
    log.info("%s writes to %s", job_name, job_dir)
    return job_dir


def _make_unique_path(spark: SparkSession, subdir: str) -> str:
    return f"{get_shared_dir(spark)}/holdfast/{subdir}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet, which is smaller on disk and allows column pruning and cheap counts."""
    path = _make_unique_path(rows.sparkSession, "stash")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, so it doesn't need to be installed on the executors."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _applications_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{_make_unique_path(spark, 'code')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _applications_with_package.add(sc.applicationId)
