SELECT (SELECT count(*) FROM feature_snapshots) AS raw_rows, count(*) AS n_rows,
       (SELECT count(*) FROM (DESCRIBE feature_snapshots))::INTEGER AS n_columns,
       count(DISTINCT customer_id) AS customers, count(DISTINCT snapshot_date) AS snapshots,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(*) FILTER (churn_next_30d = 0) AS negatives, count(*) FILTER (churn_next_30d = 1) AS positives,
       n_rows - negatives - positives AS unlabelled,
       negatives / nullif(n_rows, 0) AS negative_share, positives / nullif(n_rows, 0) AS positive_share
FROM $feature_rows
