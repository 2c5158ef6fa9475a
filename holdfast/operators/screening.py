"""Name-based screening of feature table columns to determine which are safe to train on."""

from __future__ import annotations

from collections.abc import Iterable

# Row identifiers, the label and label metadata.
META_COLUMNS = (
    "customer_id",
    "snapshot_date",
    "churn_next_30d",
    "rule1_closed",
    "rule2_downgrade_to_free_inactive",
    "rule3_free_at_snapshot_inactive",
    "churn_reason",
    "tier_at_snapshot",
    "closed_date",
    "label_complete",
)
# Keywords that suggest a column was derived from the label.
LEAKAGE_KEYWORDS = ("rule", "future", "closed", "churn")


def column_role(name: str) -> str:
    """Classify a column as ``meta``, ``future`` (post-snapshot), ``suspect`` (may leak the label) or ``feature``."""
    if name in META_COLUMNS:
        return "meta"
    if name.startswith("future_") or name.endswith("_future"):
        return "future"
    if any(keyword in name.lower() for keyword in LEAKAGE_KEYWORDS):
        return "suspect"
    return "feature"


def get_feature_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns that are safe to train on, in table order."""
    return [name for name in columns if column_role(name) == "feature"]


def get_candidate_columns(columns: Iterable[str]) -> list[str]:
    """Return the feature, future and suspect columns, for use in leakage checks."""
    return [name for name in columns if column_role(name) != "meta"]
