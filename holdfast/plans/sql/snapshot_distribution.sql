SELECT snapshot_date, split, count(*) AS n_rows, count(*) FILTER (churn_next_30d IN (0, 1)) AS labelled,
       count(*) FILTER (churn_next_30d = 1) AS positives, positives / nullif(labelled, 0) AS churn_rate
FROM $feature_rows GROUP BY snapshot_date, split
