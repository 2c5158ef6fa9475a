WITH counted AS (
    SELECT model, threshold, val_f1,
           count(*) FILTER (y = 1 AND p >= threshold) AS tp, count(*) FILTER (y = 0 AND p >= threshold) AS fp,
           count(*) FILTER (y = 0 AND p < threshold) AS tn, count(*) FILTER (y = 1 AND p < threshold) AS fn
    FROM $usable_scores JOIN (SELECT model, threshold, f1 AS val_f1 FROM $threshold_sweep WHERE is_best) USING (model)
    WHERE split = 'test' GROUP BY ALL
)
SELECT model,
       (row_number() OVER (ORDER BY pr_auc DESC NULLS LAST, roc_auc DESC NULLS LAST, model))::INTEGER AS model_rank,
       pr_auc, roc_auc, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall, brier, threshold, val_f1, tp, fp, tn, fn
FROM counted JOIN (SELECT model, pr_auc, roc_auc, brier FROM $split_evaluation WHERE split = 'test') USING (model)
