WITH paired AS (
    SELECT model, snapshot_date, avg(CASE WHEN a.p > b.p THEN 1 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS roc_auc
    FROM $usable_scores a JOIN $usable_scores b USING (model, snapshot_date) WHERE a.y = 1 AND b.y = 0 GROUP BY ALL
)
SELECT model, snapshot_date, roc_auc, count(*) AS n_rows, avg(y) AS churn_rate
FROM paired JOIN $usable_scores USING (model, snapshot_date) GROUP BY ALL
