"""Incremental reads of event tables, using a bookmark to select rows loaded since the last run."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, is_in, literal

_MONTH_PARTITION_PATTERN = re.compile(r"/month=([^/]+)/[^/]+$")


class Bookmark(NamedTuple):
    """Incremental read position. ``through`` is the inclusive ``loaded_at`` high-water mark, as an ISO timestamp.

    ``finished`` maps each month partition with no later rows to a hash of its file names.
    """

    through: str | None
    finished: dict[str, str]


INITIAL_BOOKMARK = Bookmark(None, {})


def _hash_partition_listings(events: DataFrame) -> dict[str, str]:
    paths_by_month = defaultdict(list)
    for path in sorted(events.inputFiles()):
        if match := _MONTH_PARTITION_PATTERN.search(path):
            paths_by_month[match[1]].append(match[0])
    return {
        month: hashlib.sha256("".join(paths).encode()).hexdigest()
        for month, paths in paths_by_month.items()
    }


def newly_loaded(
    events: DataFrame, since: Bookmark, through: datetime | None = None
) -> tuple[DataFrame, Bookmark]:
    """Return the events loaded after ``since`` and up to ``through`` (unbounded by default), and the next bookmark.

    If the table is partitioned by ``month``, only partitions with changed files or unprocessed rows are scanned: the
    latest months and those with late-arriving events. New load times must be later than any bookmark already returned.
    """
    listing_hashes = (
        _hash_partition_listings(events) if "month" in events.columns else {}
    )
    pruned_months = {
        month
        for month, digest in listing_hashes.items()
        if since.finished.get(month) == digest
    }
    start = datetime.fromisoformat(since.through) if since.through else None
    if pruned_months:
        events = events.filter(f"NOT {is_in('string(month)', sorted(pruned_months))}")
    if start:
        events = events.filter(f"loaded_at > {literal(start)}")

    max_loaded_at = {}
    if listing_hashes or not through:
        load_times_df = events.selectExpr(
            "string(month) AS month" if listing_hashes else "'' AS month", "loaded_at"
        )
        max_loaded_at = dict(
            aggregate(load_times_df, ["month"], latest="max(loaded_at)").collect()
        )
    end = max(
        filter(None, [start, *([through] if through else max_loaded_at.values())]),
        default=None,
    )
    finished = {
        month: digest
        for month, digest in listing_hashes.items()
        if month not in max_loaded_at or max_loaded_at[month] <= end
    }
    return events.filter(f"loaded_at <= {literal(end)}").drop("month"), Bookmark(
        end and end.isoformat(), finished
    )
