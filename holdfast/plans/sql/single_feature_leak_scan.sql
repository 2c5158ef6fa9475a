-- ROC-AUC by the rank-sum formula, with mid-ranks for ties.
WITH ranked AS (
    SELECT feature, y,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mid_rank
    FROM $candidate_cells WHERE split = 'train' AND y IN (0, 1) AND x IS NOT NULL
), scanned AS (
    SELECT feature, count(y) AS n_rows,
           (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
    FROM (SELECT DISTINCT feature FROM $candidate_cells) LEFT JOIN ranked USING (feature) GROUP BY feature
)
SELECT *, greatest(roc_auc, 1 - roc_auc) AS strength,
       CASE WHEN strength > 0.99 THEN 'severe' WHEN strength > 0.95 THEN 'review' WHEN strength > 0.80 THEN 'normal'
            WHEN strength IS NOT NULL THEN 'weak' END AS status
FROM scanned
