"""A cache of fitted models, keyed by a digest of their training data and settings.

A job with many fits commits each one as soon as it finishes. A restarted job, or another job that needs the same fit,
trains only the models that are missing or whose data or settings have changed.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files
from holdfast.sources.workspace import get_shared_dir

log = logging.getLogger(__name__)

# Bump to invalidate the cache whenever the estimators produce different results for the same inputs.
FIT_VERSION = 1


def content_digest(df: DataFrame) -> tuple:
    """Return the count and two hash sums of null-free rows. The digest ignores row order but not duplicates."""
    hash_sums = (f"sum(CAST(xxhash64({salt}, *) AS decimal(20, 0)))" for salt in (1, 2))
    return tuple(df.selectExpr("count(*)", *hash_sums).first())


@dataclass(frozen=True)
class FitStore:
    """A directory with one small JSON file per fit. A partially written file counts as a cache miss."""

    folder: str

    @classmethod
    def of_job(cls, spark: SparkSession, out_dir: str | None) -> FitStore:
        """Return the store under the job's ``out_dir``, falling back to the store shared by all jobs."""
        return cls(
            f"{out_dir}/fits" if out_dir else f"{get_shared_dir(spark)}/holdfast/fits"
        )

    def once(self, df: DataFrame, settings: tuple, fit: Callable[[], Any]) -> Any:
        """Return the cached JSON result for ``df`` and ``settings``. On a miss, call ``fit`` and cache its result."""
        spark = df.sparkSession
        cache_key = repr((FIT_VERSION, spark.version, content_digest(df), settings))
        path = f"{self.folder}/{hashlib.sha256(cache_key.encode()).hexdigest()}.json"
        fitted = files.read_json(spark, path)
        if fitted is None:
            fitted = fit()
            files.write_json(spark, path, fitted)
        else:
            log.info("using the finished fit %s", path)
        return fitted
