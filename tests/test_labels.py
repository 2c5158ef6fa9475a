"""Tests for the boundary conditions of the churn rules."""

from dataclasses import replace

import pytest

from holdfast.operators.labels import RULES
from holdfast.plans import labelling
from holdfast.sources.schemas import MARKETING, ORDERS, PAYMENTS, TICKETS, USAGE
from holdfast.timeline import DEFAULT_TIMELINE
from tests.support import BusinessDataBuilder, day, run_sql

(
    CLOSES_ON_FIRST,
    CLOSES_ON_30TH,
    CLOSES_ON_31ST,
    CLOSES_ON_2_MARCH,
    DROPS_ON_FIRST,
    STEPS_DOWN,
) = range(1, 7)
FREE_AND_ONLY_NOISY, FREE_AND_ACTIVE, FREE_AND_CLOSING, PAID_AND_IDLE, WITHOUT_PLAN = (
    range(7, 12)
)


@pytest.fixture(scope="module")
def cases(tmp_path_factory) -> str:
    business = BusinessDataBuilder()
    closed_dates = {
        CLOSES_ON_FIRST: "2025-01-01",
        CLOSES_ON_30TH: "2025-01-30",
        CLOSES_ON_31ST: "2025-01-31",
        CLOSES_ON_2_MARCH: "2025-03-02",
        FREE_AND_CLOSING: "2025-01-15",
    }
    for customer_id in range(1, 12):
        business.customer(customer_id, closed_date=closed_dates.get(customer_id))
        if customer_id != WITHOUT_PLAN:
            is_free = customer_id in (
                FREE_AND_ONLY_NOISY,
                FREE_AND_ACTIVE,
                FREE_AND_CLOSING,
            )
            business.plan(customer_id, "2024-01-10", "Free" if is_free else "Pro")
    business.plan(DROPS_ON_FIRST, "2025-01-01", "Free", "Downgrade")
    business.plan(STEPS_DOWN, "2025-01-10", "Plus", "Downgrade")
    business.event(PAYMENTS, FREE_AND_ONLY_NOISY, "2025-01-05", status="failed")
    business.event(ORDERS, FREE_AND_ONLY_NOISY, "2025-01-05", status="Completed")
    business.event(TICKETS, FREE_AND_ONLY_NOISY, "2025-01-05")
    business.event(MARKETING, FREE_AND_ONLY_NOISY, "2025-01-05", clicked=True)
    business.event(USAGE, FREE_AND_ONLY_NOISY, "2025-01-31")
    business.event(USAGE, FREE_AND_ACTIVE, "2025-01-01", loaded_at="2025-02-01")
    return business.write(tmp_path_factory.mktemp("cases"))


@pytest.fixture(scope="module")
def labels(spark, cases) -> dict:
    return {
        (row.customer_id, str(row.snapshot_date)): row
        for row in labelling.churn_labels(spark, cases).collect()
    }


@pytest.mark.parametrize(
    ("customer", "snapshot", "rules"),
    [
        (CLOSES_ON_FIRST, "2025-01-01", [1, 0, 0]),
        (CLOSES_ON_30TH, "2025-01-01", [1, 0, 0]),
        (CLOSES_ON_31ST, "2025-01-01", [0, 0, 0]),
        (CLOSES_ON_2_MARCH, "2025-02-01", [1, 0, 0]),
        (CLOSES_ON_2_MARCH, "2025-03-01", [1, 0, 0]),
        (DROPS_ON_FIRST, "2025-01-01", [0, 1, 0]),
        (DROPS_ON_FIRST, "2025-02-01", [0, 0, 1]),
        (STEPS_DOWN, "2025-01-01", [0, 0, 0]),
        (FREE_AND_ONLY_NOISY, "2025-01-01", [0, 0, 1]),
        (FREE_AND_ACTIVE, "2025-01-01", [0, 0, 0]),
        (FREE_AND_CLOSING, "2025-01-01", [1, 0, 1]),
        (PAID_AND_IDLE, "2025-01-01", [0, 0, 0]),
        (WITHOUT_PLAN, "2025-01-01", [0, 0, 0]),
    ],
)
def test_churn_rules(labels, customer, snapshot, rules):
    row = labels[customer, snapshot]
    assert [row[rule] for rule in RULES] == rules
    assert row.churn_next_30d == max(rules)
    assert row.churn_reason == (RULES[rules.index(1)] if 1 in rules else None)


def test_no_snapshot_after_closure_month(labels):
    assert (CLOSES_ON_31ST, "2025-02-01") not in labels


def test_legacy_label_counts_any_inactive_downgrade_but_not_dormancy(spark, cases):
    churned_df = labelling.legacy_churn_labels(spark, cases).where(
        "snapshot_date = '2025-01-01' AND churn_v1 = 1"
    )
    churned_ids = {row.customer_id for row in churned_df.collect()}
    assert churned_ids == {
        CLOSES_ON_FIRST,
        CLOSES_ON_30TH,
        DROPS_ON_FIRST,
        STEPS_DOWN,
        FREE_AND_CLOSING,
    }


def test_longer_horizon_includes_later_events(spark, cases):
    timeline = replace(DEFAULT_TIMELINE, horizon_days=61)
    labels_df = labelling.churn_labels(spark, cases, timeline).where(
        "snapshot_date = '2025-01-01'"
    )
    churn = {row.customer_id: row.churn_next_30d for row in labels_df.collect()}
    assert (
        churn[CLOSES_ON_31ST],
        churn[CLOSES_ON_2_MARCH],
        churn[FREE_AND_ONLY_NOISY],
    ) == (1, 1, 0)


def test_event_loaded_after_horizon_revises_label(spark, cases):
    (row,) = labelling.late_label_revisions(spark, cases).collect()
    assert tuple(row) == (FREE_AND_ACTIVE, day("2025-01-01"), 1, 0, RULES[2], None)


def test_active_customer_estimates_are_within_tolerance(spark, small):
    activity_pdf = run_sql(
        small,
        """SELECT customer_id, event_date AS dated FROM churn_product_usage
           UNION SELECT customer_id, order_date FROM churn_orders WHERE status = 'completed'
           UNION SELECT customer_id, payment_date FROM churn_payments WHERE status = 'success'""",
    ).to_pandas()
    months = activity_pdf.dated.map(
        lambda event_date: event_date.year * 12 + event_date.month
    )
    estimates = labelling.approximate_active_customers(spark, small).collect()
    assert len(estimates) == months.nunique()
    for row in estimates:
        end_month = row.month.year * 12 + row.month.month
        for window in (1, 3, 6):
            exact_count = activity_pdf.customer_id[
                months.between(end_month - window + 1, end_month)
            ].nunique()
            assert row[f"active_{window}m"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )
