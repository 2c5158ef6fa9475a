"""Test data that extends the smallest sample dataset with synthetic edge-case rows."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.sources.schemas import MARKETING, ORDERS, PAYMENTS, TICKETS, USAGE
from tests.support import BusinessDataBuilder, day, get_sample_folder

# Boundaries of months, 30/60/90-day windows, the snapshot calendar and the data range, plus a leap day.
EDGE_CASE_DATES = (
    *(
        "2019-03-01",
        "2020-06-30",
        "2023-01-31",
        "2023-05-01",
        "2023-07-31",
        "2023-08-01",
        "2024-02-29",
        "2024-03-01",
    ),
    *(
        "2024-03-02",
        "2025-01-01",
        "2025-01-30",
        "2025-01-31",
        "2025-03-02",
        "2026-07-01",
        "2026-08-31",
        "2026-11-05",
    ),
)


def _add_events(business: BusinessDataBuilder) -> None:
    cities = (
        "HaNoi",
        "Ha Noi",
        "unknown",
        "all",
        None,
        "",
        "\U0001f30d",
        "Ａ",
        'a,"b"\n',
    )
    for customer_id, event_date in enumerate(EDGE_CASE_DATES, 1):
        birth_date = ("2000-02-29", "1990-03-01", "2025-01-01", None)[customer_id % 4]
        business.customer(
            customer_id,
            "2019-02-15",
            birth_date=birth_date,
            city=cities[customer_id % len(cities)],
        )
        business.plan(customer_id, "2019-02-14", "Pro")
        business.plan(
            customer_id,
            "2019-02-15",
            ("Free", "Plus", None)[customer_id % 3],
            auto_renew=customer_id % 2 == 0,
        )
        business.plan(
            customer_id,
            event_date,
            "Free",
            "Downgrade",
            loaded_at="2026-09-01" if customer_id % 2 else event_date,
        )
        business.event(
            USAGE,
            customer_id,
            event_date,
            copies=2,
            event_type="login",
            session_duration_sec=2**40,
        )
        business.event(
            USAGE,
            customer_id,
            "2023-11-15",
            loaded_at="2023-12-01 23:59:59" if customer_id % 2 else "2023-12-02",
        )
        business.event(
            ORDERS,
            customer_id,
            event_date,
            status="completed",
            amount=("-0.01", "999999.99", None)[customer_id % 3],
        )
        business.event(
            PAYMENTS,
            customer_id,
            event_date,
            status=("success", "failed", None)[customer_id % 3],
        )
        business.event(
            TICKETS,
            customer_id,
            f"{event_date} 23:59:59.999999",
            resolved_at="2025-03-01",
            csat_score=3,
        )
        business.event(MARKETING, customer_id, event_date, clicked=True)

    business.customer(101, "2025-05-20", closed_date="2025-05-03")
    business.customer(102, "2025-05-20", closed_date="2025-04-30", city="Closed first")
    business.customer(103, "2026-09-01", city="Not yet open")
    business.customer(104, "2022-01-01", closed_date="2023-07-31")
    business.customer(
        105, "2025-10-31", closed_date="2026-03-02", gender="Unseen in train"
    )
    for customer_id in (101, 102, 103, 104, 105, 999):
        for event_date in ("2025-05-19", "2025-05-20", "2026-04-01"):
            business.event(USAGE, customer_id, event_date, event_type=event_date)


def _add_deliveries(business: BusinessDataBuilder) -> None:
    # All payloads are synthetic, and most are intentionally malformed.
    order = {
        "order_id": "1",
        "customer_id": "1",
        "order_date": "2026-03-09",
        "amount": "1.5",
        "status": "completed",
    }
    order_dates = (
        "29/02/2024",
        "29/02/2025",
        "2026-03-09T24:00:00",
        "2026-03-09 23:59:60",
        "2026-03-09\n",
        "\t2026-03-09",
    )
    for order_id, order_date in enumerate(
        (*order_dates, "2026-03-29 02:30:00", "2026-03-09 14:05", "1582-10-10"), 500
    ):
        business.deliver(
            "churn_orders",
            json.dumps(order | {"order_id": str(order_id), "order_date": order_date}),
        )
    for order_id, amount in enumerate(
        ("1.", ".5", "+1", "1e3", " 1", "1.234", "-0", "9" * 16, "9" * 17), 600
    ):
        business.deliver(
            "churn_orders",
            json.dumps(order | {"order_id": str(order_id), "amount": amount}),
        )
    for key in ("7", "007", " 7", "7\n", "٧", "9" * 18, "9" * 19, "-7"):
        business.deliver(
            "churn_orders", json.dumps(order | {"order_id": key, "status": key})
        )
        customer = {"customer_id": key, "signup_date": "01/02/2026", "city": "HaNoi"}
        business.deliver("churn_customers", json.dumps(customer))
    valid_json = json.dumps(order)
    for payload in (
        f" {valid_json}\n",
        f"{valid_json} x",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        f"{valid_json}]",
    ):
        business.deliver("churn_orders", payload)
    for payload in (valid_json.replace('"', "'"), "null", "{}"):
        business.deliver("churn_orders", payload)


def _add_scores(business: BusinessDataBuilder) -> None:
    for step in range(101):
        for snapshot_date in ("2025-01-01", "2025-10-01", "2026-04-01"):
            business.score(
                "hundredths", snapshot_date, step / 100, int(step % 7 < step / 15)
            )
        business.score("hundredths", "2025-11-01", 0.01 * (step - 1) + 0.01, step % 2)
    for snapshot_date in ("2025-01-01", "2025-10-01", "2026-04-01"):
        business.score("all_negative", snapshot_date, 0.3, 0)
        business.score("all_positive", snapshot_date, 1.0, 1)
        business.score("never_valid", snapshot_date, float("inf"), 2)
    business.score("late_starter", "2026-05-01", 0.5, 1)


def _build_feature_table(sample_dir: str) -> pa.Table:
    table = pq.read_table(f"{sample_dir}/feature_snapshots.parquet")
    edge_case_rows = [
        {"snapshot_date": day("2025-08-15"), "churn_next_30d": 1},
        {"snapshot_date": day("2025-01-01"), "churn_next_30d": 2, "age": float("-inf")},
        {
            "snapshot_date": day("2025-02-01"),
            "churn_next_30d": 0,
            "age": float("nan"),
            "usage_trend_30d": -0.0,
        },
        {"snapshot_date": day("2026-09-01")},
    ]
    edge_case_table = pa.Table.from_pylist(
        [row | {"customer_id": 1} for row in edge_case_rows * 2], table.schema
    )
    return pa.concat_tables([table, edge_case_table])


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all twelve tables to ``output_dir`` and return its path."""
    sample_dir = get_sample_folder("sf0.001")
    business = BusinessDataBuilder()
    for add_rows in (_add_events, _add_deliveries, _add_scores):
        add_rows(business)
    business.write(output_dir, on_top_of=sample_dir)
    pq.write_table(
        _build_feature_table(sample_dir), output_dir / "feature_snapshots.parquet"
    )
    for name in ("bundle_parameters.parquet", "bundle_trees.parquet"):
        shutil.copyfile(f"{sample_dir}/{name}", output_dir / name)
    return str(output_dir)
