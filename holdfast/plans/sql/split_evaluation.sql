-- ROC-AUC by the rank-sum formula, with mid-ranks for ties.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, split ORDER BY p)
                  + (count(*) OVER (PARTITION BY model, split, p) - 1) / 2 AS mid_rank,
           avg(y) OVER (PARTITION BY model, split ORDER BY p DESC) AS precision_here
    FROM $usable_scores WHERE split IS NOT NULL
)
SELECT model, split, count(*) AS n_rows, sum(y)::BIGINT AS positives,
       min(p) AS min_p, max(p) AS max_p, avg(p) AS mean_p,
       (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
       avg(precision_here) FILTER (y = 1) AS pr_auc, avg((p - y) ^ 2) AS brier,
       count(*) FILTER (y = 1 AND p >= 0.5) AS tp, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
       count(*) FILTER (y = 0 AND p < 0.5) AS tn, count(*) FILTER (y = 1 AND p < 0.5) AS fn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM ranked GROUP BY model, split
