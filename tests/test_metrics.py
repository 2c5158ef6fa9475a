"""Tests for metrics and diagnostics against hand-computed and brute-force results."""

import numpy as np
import pytest

from holdfast.operators import diagnostics, metrics, monitoring
from holdfast.sources.readers import create_local_dataframe
from tests import brute_force

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def _scores(spark, **models):
    rows = [
        (name, int(y), float(p))
        for name, labels_and_scores in models.items()
        for y, p in zip(*labels_and_scores, strict=True)
    ]
    return create_local_dataframe(spark, rows, "model string, y int, p double")


def test_metrics_and_best_threshold_with_tied_scores(spark):
    scores_df = _scores(
        spark, small=([0, 0, 1, 0, 1, 1], [0.1, 0.4, 0.4, 0.6, 0.7, 0.9])
    )
    row = metrics.evaluate(scores_df, []).first()
    assert (row.roc_auc, row.pr_auc, row.brier) == pytest.approx(
        (5 / 6, 13 / 15, 0.165)
    )
    assert (row.tn, row.fp, row.fn, row.tp) == (2, 1, 1, 2)
    assert tuple(metrics.find_best_thresholds(scores_df, ["model"]).first())[
        1:
    ] == pytest.approx((0.61, 0.8))


def test_classification_metrics_from_confusion_counts(spark):
    counts_df = create_local_dataframe(
        spark, [(2737, 231, 3255), (0, 0, 0)], "fp bigint, fn bigint, tp bigint"
    )
    typical_row, zero_counts_row = counts_df.selectExpr(
        *metrics.CLASSIFICATION_METRICS.values()
    ).collect()
    assert tuple(typical_row) == pytest.approx((0.543224, 0.933735, 0.686854), abs=1e-6)
    assert tuple(zero_counts_row) == (0, 0, 0)


def test_ranking_estimates_are_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(3)
    base_scores = rng.random(3000)
    y = rng.random(3000) < base_scores**3
    cases = {
        "spread": (y, base_scores),
        "tied": (y, np.round(base_scores * 3) / 3),
        "near_zero": (y, base_scores * 1e-200),
        "near_one": (y, 1 - (1 - base_scores) * 1e-12),
        "narrow": (y, 0.3 + base_scores * 1e-9),
    }
    rows = metrics.estimate_ranking_metrics(
        _scores(spark, **cases, one_class=([1], [0.5])), ["model"]
    ).collect()
    assert sorted(row.model for row in rows) == sorted(cases)
    for row in rows:
        assert (row.n_rows, row.positives) == (3000, y.sum())
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(*cases[row.model]), abs=0.002
        )
        assert row.pr_auc == pytest.approx(
            brute_force.average_precision(*cases[row.model]), abs=0.005
        )


def test_diagnostic_thresholds_are_exclusive(spark):
    cases = {
        (0.995, 0.995): ("severe", "stop", "leakage"),
        (0.99, 0.99): ("review", "inspect_features", "stable"),
        (0.85, 0.95): ("normal", "proceed", "overfit"),
        (0.995, 0.80): ("weak", "add_features", "overfit"),
    }
    rows = [
        (str(aucs), split, auc)
        for aucs in cases
        for split, auc in zip(("train", "test"), aucs, strict=True)
    ]
    diagnostics_df = diagnostics.diagnose_leakage_and_overfitting(
        create_local_dataframe(
            spark, rows, "model string, split string, roc_auc double"
        ),
        ["model"],
    )
    assert {
        (r.train_auc, r.test_auc): (r.leakage_status, r.action, r.gap_verdict)
        for r in diagnostics_df.collect()
    } == cases


def test_coefficients_are_ranked_and_flagged_by_magnitude(spark):
    coefficients = [("d", 2.0), ("c", -3.0), ("b", 3.0), ("a", -3.5)]
    coefficients_df = create_local_dataframe(
        spark, coefficients, "feature string, coefficient double"
    )
    ranked = [
        (row.coef_rank, row.feature, row.flag)
        for row in diagnostics.rank_coefficients(coefficients_df).collect()
    ]
    assert sorted(ranked) == [
        (1, "a", "possible_leak"),
        (2, "b", "large"),
        (3, "c", "large"),
        (4, "d", "none"),
    ]


def test_risk_band_thresholds_must_be_ordered(spark):
    with pytest.raises(ValueError, match="cut point"):
        monitoring.with_risk_band(_scores(spark), medium=0.6, high=0.5)
