"""Production model monitoring: feature and score drift, score health and risk bands."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numeric import is_finite, ratio
from holdfast.functions.sql import (
    aggregate,
    with_columns,
    case_when,
    literal,
    literal_array,
)
from holdfast.functions.vectors import cells, vectorize
from holdfast.operators.metrics import VALID_SCORE
from holdfast.operators.quantiles import landmarks
from holdfast.operators.sketches import MonthlySketches
from holdfast.sources.schemas import SNAPSHOT_KEY
from holdfast.timeline import Period

NUM_BINS = 10
# Lower bound on a bin's fraction of rows, which keeps the population stability index (PSI) finite for empty bins.
MIN_BIN_FRACTION = 1e-6
# The production model's decision threshold, and the minimum probability for the high-risk band.
PRODUCTION_THRESHOLD = 0.24
HIGH_RISK_THRESHOLD = 0.5

_SCORE_BIN = f"least(floor({NUM_BINS}D * p), {NUM_BINS - 1})"


def _histogram_sql(bin_col: str, num_bins: int) -> str:
    return f"array({', '.join(f'count_if({bin_col} = {i})' for i in range(num_bins))})"


def _select_baseline_and_later(df: DataFrame, baseline: Period) -> DataFrame:
    """Return the baseline rows, pooled under a null ``snapshot_date``, and all later rows."""
    filtered_df = df.filter(f"snapshot_date >= {literal(baseline.first)}")
    return with_columns(
        filtered_df,
        snapshot_date=f"if(snapshot_date > {literal(baseline.last)}, snapshot_date, NULL)",
    )


def _with_psi(
    summaries: DataFrame, by: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Add ``psi``, the population stability index of each month's ``histogram`` against its group's baseline."""
    baseline_exprs = {
        f"baseline_{name}": f"max(if(snapshot_date IS NULL, {name}, NULL)) OVER (PARTITION BY {', '.join(by)})"
        for name in ("n_rows", "histogram", *carry)
    }
    actual = f"greatest(seen / n_rows, {literal(MIN_BIN_FRACTION)})"
    expected = f"greatest(usual / baseline_n_rows, {literal(MIN_BIN_FRACTION)})"
    term = f"({actual} - {expected}) * ln({actual} / {expected})"
    terms = f"zip_with(histogram, baseline_histogram, (seen, usual) -> {term})"
    monthly_df = with_columns(summaries, **baseline_exprs).filter(
        "snapshot_date IS NOT NULL AND baseline_n_rows IS NOT NULL"
    )
    return with_columns(
        monthly_df, psi=f"aggregate({terms}, 0D, (total, term) -> total + term)"
    )


def compute_feature_psi(
    df: DataFrame,
    features: Sequence[str],
    baseline: Period,
    sketches: MonthlySketches | None = None,
) -> DataFrame:
    """Compute PSI per feature and post-baseline month, binned by exact baseline deciles plus a bin for missing values.

    Precomputed ``sketches`` save one of the two passes needed to compute the deciles.
    """
    vectors = vectorize(df, features)
    if sketches:
        (baseline_stats,) = sketches.landmarks(
            vectors, {1: baseline}, NUM_BINS
        ).values()
    else:
        baseline_stats = landmarks(
            vectors.filter(baseline.holds()), features, quantiles=NUM_BINS
        )
    edges_per_feature = NUM_BINS - 1
    edges = literal_array(
        edge
        for name in features
        for edge in baseline_stats[name].quantiles(NUM_BINS)
        or [math.inf] * edges_per_feature
    )
    bin_index = " + ".join(
        f"int(value > edges[position * {edges_per_feature} + {i}])"
        for i in range(edges_per_feature)
    )
    values = with_columns(
        cells(_select_baseline_and_later(vectors, baseline), keep=["snapshot_date"]),
        edges=edges,
    )
    summaries = aggregate(
        with_columns(values, bin=f"if({is_finite('value')}, {bin_index}, {NUM_BINS})"),
        ["position", "snapshot_date"],
        n_rows="count(*)",
        histogram=_histogram_sql("bin", NUM_BINS + 1),
    )
    drift = _with_psi(summaries, ["position"])
    return drift.selectExpr(
        f"{literal_array(features)}[position] AS feature",
        "snapshot_date",
        "n_rows",
        "psi",
    )


def compute_score_psi(
    scores: DataFrame, by: Sequence[str], baseline: Period, every_month: bool = False
) -> DataFrame:
    """Compute PSI over ten equal-width bins and the mean score, per group and post-baseline month (or every month)."""
    scores = scores.filter(VALID_SCORE)
    if every_month:
        explode_baseline_sql = f"explode(if({baseline.holds()}, array(snapshot_date, NULL), array(snapshot_date)))"
        scores = with_columns(scores, snapshot_date=explode_baseline_sql)
    summaries = aggregate(
        with_columns(
            scores if every_month else _select_baseline_and_later(scores, baseline),
            bin=_SCORE_BIN,
        ),
        [*by, "snapshot_date"],
        n_rows="count(*)",
        mean_p="avg(p)",
        histogram=_histogram_sql("bin", NUM_BINS),
    )
    drift = _with_psi(summaries, by, carry=["mean_p"])
    return drift.select(
        *by, "snapshot_date", "n_rows", "mean_p", "baseline_mean_p", "psi"
    )


def aggregate_score_stats(
    scores: DataFrame, by: Sequence[str], threshold: float = PRODUCTION_THRESHOLD
) -> DataFrame:
    """Aggregate the counts and sums used by :func:`compute_score_health`. They are additive across batches."""
    cleaned_scores = with_columns(
        scores,
        p=f"if({VALID_SCORE}, p, NULL)",
        bin=f"if({VALID_SCORE}, {_SCORE_BIN}, NULL)",
    )
    predicted_positive = f"(p >= {literal(float(threshold))})"
    return aggregate(
        cleaned_scores,
        by,
        valid="count(p)",
        invalid="count(*) - count(p)",
        sum_p="sum(p)",
        **{f"bin_{i}": f"count_if(bin = {i})" for i in range(NUM_BINS)},
        tp=f"count_if(y = 1 AND {predicted_positive})",
        fp=f"count_if(y = 0 AND {predicted_positive})",
        tn=f"count_if(y = 0 AND NOT {predicted_positive})",
        fn=f"count_if(y = 1 AND NOT {predicted_positive})",
        squared_error="sum((p - y) * (p - y)) FILTER (WHERE y IN (0, 1))",
    )


def compute_score_health(score_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return valid and invalid score counts, the score histogram, and model performance on the rows labelled so far."""
    return score_stats.selectExpr(
        *(*by, "valid", "invalid"),
        f"{ratio('sum_p', 'valid')} AS mean_p",
        f"array({', '.join(f'bin_{i}' for i in range(NUM_BINS))}) AS histogram",
        *("tp", "fp", "tn", "fn"),
        f"{ratio('squared_error', 'tp + fp + tn + fn')} AS brier",
    )


def with_risk_band(
    scores: DataFrame,
    medium: float = PRODUCTION_THRESHOLD,
    high: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Add ``segment``: high, medium or low based on the two thresholds, or unscored if there is no valid probability."""
    if medium > high:
        raise ValueError("the medium-risk cut point must not exceed the high-risk one")
    band_conditions = {
        "unscored": f"{VALID_SCORE} IS NOT TRUE",
        "high": f"p >= {literal(float(high))}",
        "medium": f"p >= {literal(float(medium))}",
    }
    return with_columns(scores, segment=case_when(band_conditions, "low"))


def summarize_bands(banded_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each risk band's size, share of its group, and predicted and observed churn rates."""
    band_stats = aggregate(
        banded_scores,
        [*by, "segment"],
        customers="count(*)",
        mean_p=f"avg(p) FILTER (WHERE {VALID_SCORE})",
        labelled="count_if(y IN (0, 1))",
        churn_rate=ratio("count_if(y = 1)", "count_if(y IN (0, 1))"),
    )
    share = ratio("customers", f"sum(customers) OVER (PARTITION BY {', '.join(by)})")
    return band_stats.selectExpr(
        *by,
        "segment",
        "customers",
        f"{share} AS share",
        "mean_p",
        "labelled",
        "churn_rate",
    )


def summarize_predictions(
    banded_scores: DataFrame, labels: DataFrame, by: Sequence[str], baseline: Period
) -> DataFrame:
    """Summarize stored, risk-banded predictions per group and month: volume, band counts, drift and observed churn.

    ``labels`` has one row, with label ``y``, for each customer snapshot whose outcome is known.
    """
    group_cols = [*by, "snapshot_date"]
    summaries = aggregate(
        banded_scores.join(labels, list(SNAPSHOT_KEY), "left"),
        group_cols,
        n_rows="count(*)",
        flagged="count_if(prediction = 1)",
        mean_p="avg(p)",
        **{
            f"{band}_risk": f"count_if(segment = '{band}')"
            for band in ("high", "medium", "low")
        },
        labelled="count(y)",
        churn_rate="avg(y)",
        brier="avg((p - y) * (p - y))",
    )
    drift = compute_score_psi(banded_scores, by, baseline, every_month=True).select(
        *group_cols, "baseline_mean_p", "psi"
    )
    outcome_cols = ["labelled", "churn_rate", "brier"]
    report = summaries.join(drift, group_cols, "left")
    return report.select(*report.drop(*outcome_cols).columns, *outcome_cols)
