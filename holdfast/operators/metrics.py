"""Classification metrics for scores in long format: a probability ``p`` and a label ``y`` per row.

Every function takes the grouping columns ``by``, so one job covers all models, splits, folds or months.
A row is predicted to churn where ``p >= threshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numeric import ratio, ratio_or_zero
from holdfast.functions.sql import aggregate, with_columns, literal
from holdfast.operators.running import running_totals
from holdfast.sources.workspace import materialize

VALID_SCORE = "(p >= 0D AND p <= 1D)"
DEFAULT_THRESHOLD = 0.5
# Candidate thresholds run from 0.01 to 0.99 in steps of 0.01.
THRESHOLD_STEPS = 99

# Aggregates over a score table. Tied pairs get half weight; average precision uses a step sum, not the trapezoidal rule.
ROC_AUC = ratio("sum(neg * (tp - pos / 2D))", "double(sum(pos)) * sum(neg)")
AVERAGE_PRECISION = ratio("sum(pos * (double(tp) / (tp + fp)))", "sum(pos)")

# Expressions over confusion matrix counts.
CLASSIFICATION_METRICS = {
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}

# Binning grid for the approximate metrics: bins per unit of log-odds, and the maximum absolute log-odds.
_GRID_DENSITY = 128
_GRID_END = 40

_CLASS_COUNTS = {"pos": "count_if(y = 1)", "neg": "count_if(y = 0)"}


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the deduplicated rows of a score log that have a binary label and a valid probability."""
    return score_log.filter(f"y IN (0, 1) AND {VALID_SCORE}").distinct()


def build_score_table(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group and distinct score, the input to all exact ranking metrics and curves.

    ``pos`` and ``neg`` are the class counts at that score, ``tp`` and ``fp`` the cumulative counts at or above it,
    and ``pos_total`` and ``neg_total`` the group totals.
    """
    counts = aggregate(scores, [*by, "p"], **_CLASS_COUNTS)
    cumulative_counts = running_totals(counts, by, ["-p"], ["pos", "neg"])
    return cumulative_counts.withColumnsRenamed(
        {"pos_through": "tp", "neg_through": "fp"}
    )


def _aggregate_metrics(
    score_table: DataFrame, by: Sequence[str], threshold_sql: str
) -> DataFrame:
    summary = aggregate(
        score_table,
        by,
        n_rows="sum(pos + neg)",
        positives="sum(pos)",
        min_p="min(p)",
        max_p="max(p)",
        mean_p=ratio("sum(p * (pos + neg))", "sum(pos + neg)"),
        roc_auc=ROC_AUC,
        pr_auc=AVERAGE_PRECISION,
        brier=ratio("sum(pos * (1D - p) * (1D - p) + neg * p * p)", "sum(pos + neg)"),
        tp=f"sum(if(p >= {threshold_sql}, pos, 0))",
        fp=f"sum(if(p >= {threshold_sql}, neg, 0))",
        tn=f"sum(if(p < {threshold_sql}, neg, 0))",
        fn=f"sum(if(p < {threshold_sql}, pos, 0))",
    )
    return with_columns(summary, **CLASSIFICATION_METRICS)


def evaluate(
    scores: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute row count, score range, exact ROC-AUC and average precision, Brier score, and confusion counts and rates.

    ``roc_auc`` is null unless both classes are present, and ``pr_auc`` is null if there are no positives.
    """
    return evaluate_table(build_score_table(scores, by), by, threshold)


def evaluate_table(
    score_table: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the :func:`evaluate` metrics from an existing :func:`build_score_table` result."""
    return _aggregate_metrics(score_table, by, literal(float(threshold)))


def evaluate_decisions(decisions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the :func:`evaluate` metrics, reading each group's decision threshold from the ``threshold`` column."""
    group_cols = [*by, "threshold"]
    return _aggregate_metrics(
        build_score_table(decisions, group_cols), group_cols, "threshold"
    )


def evaluate_tuned(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the :func:`evaluate` metrics per group and ``split``, at the group's best validation ``threshold``."""
    best_thresholds = find_best_thresholds(scores.filter("split = 'validation'"), by)
    score_table = build_score_table(scores, [*by, "split"]).join(
        best_thresholds, list(by)
    )
    return _aggregate_metrics(
        score_table, [*by, "split", "threshold", "val_f1"], "threshold"
    )


def _build_curve_points(score_table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one curve point per score. The highest score's row also emits the origin, with a null threshold."""
    point = "struct(tp, fp, p AS threshold)"
    origin = "struct(0L AS tp, 0L AS fp, double(NULL) AS threshold)"
    points = (
        f"inline(if(tp = pos AND fp = neg, array({origin}, {point}), array({point})))"
    )
    return score_table.selectExpr(*by, points, "pos_total", "neg_total")


def roc_curve(score_table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all ROC points from (0, 0) to (1, 1) for each :func:`build_score_table` group with both classes."""
    points = _build_curve_points(
        score_table.filter("pos_total > 0 AND neg_total > 0"), by
    )
    return with_columns(
        points, fpr=ratio("fp", "neg_total"), tpr=ratio("tp", "pos_total")
    ).drop("pos_total", "neg_total")


def precision_recall_curve(score_table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all precision-recall points and the base rate for each :func:`build_score_table` group with positives."""
    points = with_columns(
        _build_curve_points(score_table.filter("pos_total > 0"), by),
        precision=f"coalesce({ratio('tp', 'tp + fp')}, 1D)",
        recall=ratio("tp", "pos_total"),
        base_rate=ratio("pos_total", "pos_total + neg_total"),
    )
    return points.drop("pos_total", "neg_total")


def _candidate_threshold_sql(step: str) -> str:
    """Return SQL for a candidate threshold. As with linspace, some differ from their two-decimal value in the last bit."""
    return f"(0.01D * ({step} - 1) + 0.01D)"


def sweep_thresholds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and F1 at all 99 candidate thresholds; ``is_best`` marks the lowest with the best F1.

    A single pass buckets the rows by how many thresholds they meet. Later steps work on about 100 rows per group.
    """
    approx_step = "int(p * 100D)"
    thresholds_met = f"{approx_step} + int(p >= {_candidate_threshold_sql(f'{approx_step} + 1')}) - int(p < {_candidate_threshold_sql(approx_step)})"
    counts = aggregate(
        with_columns(scores, reached=thresholds_met), [*by, "reached"], **_CLASS_COUNTS
    )
    steps = counts.repartition(*by).selectExpr(
        "*", f"explode(sequence(1, {THRESHOLD_STEPS})) AS step"
    )
    sweep = aggregate(
        steps,
        [*by, "step"],
        threshold=_candidate_threshold_sql("step"),
        tp="sum(if(reached >= step, pos, 0))",
        fp="sum(if(reached >= step, neg, 0))",
        tn="sum(if(reached < step, neg, 0))",
        fn="sum(if(reached < step, pos, 0))",
    )
    f1_window = f"PARTITION BY {', '.join(by)} ORDER BY f1 DESC, step"
    return with_columns(
        with_columns(sweep, f1=CLASSIFICATION_METRICS["f1"]),
        is_best=f"row_number() OVER ({f1_window}) = 1",
    )


def find_best_thresholds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's best ``threshold`` and its F1 on the input rows as ``val_f1``."""
    return (
        sweep_thresholds(scores, by)
        .filter("is_best")
        .selectExpr(*by, "threshold", "f1 AS val_f1")
    )


def rank_models(metrics: DataFrame) -> DataFrame:
    """Add ``model_rank`` to a table with one row per model, ordered by average precision, then ROC-AUC, then name.

    Metrics are compared at 12 decimal places so that floating-point summation order cannot break a tie.
    """
    order_by = (
        "round(pr_auc, 12) DESC NULLS LAST, round(roc_auc, 12) DESC NULLS LAST, model"
    )
    return with_columns(metrics, model_rank=f"row_number() OVER (ORDER BY {order_by})")


def estimate_ranking_metrics(
    scores: DataFrame,
    by: Sequence[str],
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.005,
) -> DataFrame:
    """Estimate ROC-AUC and average precision within a guaranteed absolute error, for groups with both classes.

    Scores are binned on a fixed log-odds grid to avoid sorting them. Only the order within a bin is unknown,
    so the best-case and worst-case orderings bound each metric, and the midpoint is reported. In the rare case
    that tightly clustered scores make a group's bounds too wide, that group falls back to exact evaluation.
    """
    log_odds = f"CASE WHEN p <= 0 THEN -{_GRID_END} WHEN p >= 1 THEN {_GRID_END} ELSE ln(p / (1D - p)) END"
    binned_scores = with_columns(
        scores, cell=f"floor(greatest({log_odds}, -{_GRID_END}) * {_GRID_DENSITY})"
    )
    bin_counts = aggregate(
        binned_scores, [*by, "cell"], **_CLASS_COUNTS, tied="min(p) = max(p)"
    )
    bin_window = f"PARTITION BY {', '.join(by)} ORDER BY cell DESC"
    cumulative_counts = with_columns(
        bin_counts,
        tp=f"sum(pos) OVER ({bin_window})",
        fp=f"sum(neg) OVER ({bin_window})",
    )

    max_precision_sum = f"sum(pos * {ratio('tp', 'tp + fp - if(tied, 0, neg)')})"
    min_tp = "if(tied, tp, tp - pos + 1)"
    min_precision_sum = f"sum(pos * {ratio(min_tp, f'{min_tp} + fp')})"
    metric_exprs = {
        "n_rows": "sum(pos + neg)",
        "positives": "sum(pos)",
        "roc_auc": ROC_AUC,
        "pr_auc": ratio(f"{max_precision_sum} + {min_precision_sum}", "2 * sum(pos)"),
    }
    within_tolerance = (
        f"sum(if(tied, 0D, double(pos) * neg)) <= {literal(2 * roc_tolerance)} * sum(pos) * sum(neg) "
        f"AND {max_precision_sum} - {min_precision_sum} <= {literal(2 * pr_tolerance)} * sum(pos)"
    )
    estimates = materialize(
        aggregate(
            cumulative_counts, by, **metric_exprs, certain=within_tolerance
        ).filter("roc_auc IS NOT NULL")
    )
    fallback_groups = estimates.filter("NOT certain")
    if fallback_groups.isEmpty():
        return estimates.drop("certain")
    exact_metrics = evaluate(
        scores.join(fallback_groups, list(by), "left_semi"), by
    ).select(*by, *metric_exprs)
    return estimates.filter("certain").drop("certain").union(exact_metrics)


def compute_fold_metrics(scores: DataFrame) -> DataFrame:
    """Compute ranking metrics per ``model`` and ``fold``, plus metrics pooled over all folds under a null ``fold``."""
    exploded_scores = scores.selectExpr(
        "model", "y", "p", "explode(array(fold, NULL)) AS fold"
    )
    return evaluate(exploded_scores, ["model", "fold"]).select(
        "model", "fold", "n_rows", "positives", "pr_auc", "roc_auc"
    )
