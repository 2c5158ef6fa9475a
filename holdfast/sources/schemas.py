"""Declared schemas of the input tables."""

from __future__ import annotations

from dataclasses import dataclass, field

SNAPSHOT_KEY = ("customer_id", "snapshot_date")
LABEL = "churn_next_30d"


@dataclass(frozen=True)
class Table:
    """A table name and an ordered mapping of column names to SQL types."""

    name: str
    columns: dict[str, str] = field(compare=False)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


@dataclass(frozen=True)
class Source(Table):
    """One of the seven business tables. ``key`` is the deduplication key; ``time`` is the event-time column."""

    time: str

    @property
    def key(self) -> str:
        """The name of the ID column, which is always first in the schema."""
        return next(iter(self.columns))


def _define_event_source(
    name: str, time: str, key: str, key_type: str, **columns: str
) -> Source:
    return Source(
        name,
        {
            key: key_type,
            "customer_id": "bigint",
            **columns,
            "loaded_at": "timestamp_ntz",
        },
        time,
    )


CUSTOMERS = Source(
    "churn_customers",
    {
        "customer_id": "bigint",
        "gender": "string",
        "birth_date": "date",
        "region": "string",
        "city": "string",
        "signup_date": "date",
        "closed_date": "date",
    },
    time="signup_date",
)
SUBSCRIPTIONS = _define_event_source(
    "churn_subscriptions",
    time="start_date",
    key="subscription_id",
    key_type="bigint",
    plan_tier="string",
    change_type="string",
    start_date="date",
    auto_renew="boolean",
)
USAGE = _define_event_source(
    "churn_product_usage",
    time="event_date",
    key="usage_id",
    key_type="string",
    event_date="date",
    event_type="string",
    session_duration_sec="bigint",
)
ORDERS = _define_event_source(
    "churn_orders",
    time="order_date",
    key="order_id",
    key_type="bigint",
    order_date="date",
    amount="decimal(18,2)",
    status="string",
)
PAYMENTS = _define_event_source(
    "churn_payments",
    time="payment_date",
    key="payment_id",
    key_type="bigint",
    payment_date="date",
    amount="decimal(18,2)",
    status="string",
)
TICKETS = _define_event_source(
    "churn_support_tickets",
    time="created_at",
    key="ticket_id",
    key_type="bigint",
    created_at="timestamp_ntz",
    csat_score="int",
    resolved_at="timestamp_ntz",
    description="string",
)
MARKETING = _define_event_source(
    "churn_marketing_interactions",
    time="sent_at",
    key="interaction_id",
    key_type="string",
    sent_at="timestamp_ntz",
    opened="boolean",
    clicked="boolean",
    converted="boolean",
)

EVENT_SOURCES = (SUBSCRIPTIONS, USAGE, ORDERS, PAYMENTS, TICKETS, MARKETING)
SOURCES = (CUSTOMERS, *EVENT_SOURCES)

LANDING = Table(
    "landing_records",
    {
        "landing_id": "bigint",
        "source_table": "string",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
)
SCORE_LOG = Table(
    "model_scores",
    {
        "customer_id": "bigint",
        "snapshot_date": "date",
        "model": "string",
        "p": "double",
        "y": "int",
    },
)
BUNDLE_PARAMETERS = Table(
    "bundle_parameters",
    {
        "bundle": "string",
        "component": "string",
        "term": "string",
        "param_value": "double",
    },
)
BUNDLE_TREES = Table(
    "bundle_trees",
    {
        "bundle": "string",
        "model": "string",
        "tree_no": "int",
        "node_no": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "cut": "double",
        "gain": "double",
        "leaf_value": "double",
    },
)

# The feature table has no declared schema: column roles are inferred from column names.
FEATURE_TABLE = "feature_snapshots"
