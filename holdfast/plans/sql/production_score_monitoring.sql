WITH predictions AS MATERIALIZED (
    SELECT *, least(floor(10 * p), 9) AS bin FROM (
        SELECT 'calibrated' AS bundle, customer_id, snapshot_date, p, prediction FROM $monthly_scoring
        UNION ALL
        SELECT 'stacked', customer_id, snapshot_date, p, prediction FROM $ensemble_scoring
    ) LEFT JOIN (
        SELECT DISTINCT customer_id, snapshot_date, churn_next_30d AS y FROM feature_snapshots WHERE y IN (0, 1)
    ) USING (customer_id, snapshot_date)
), expected AS (
    SELECT bundle, b, avg(p) AS usual, greatest(avg((bin = b)::INTEGER), 1e-6) AS e
    FROM predictions, range(10) AS bins(b)
    WHERE snapshot_date BETWEEN DATE '2024-09-01' AND DATE '2025-08-01' GROUP BY bundle, b
), actual AS (
    SELECT bundle, snapshot_date, b, greatest(avg((bin = b)::INTEGER), 1e-6) AS a
    FROM predictions, range(10) AS bins(b) GROUP BY bundle, snapshot_date, b
), drift AS (
    SELECT bundle, snapshot_date, max(usual) AS baseline_mean_p, sum((a - e) * ln(a / e)) AS psi
    FROM actual NATURAL JOIN expected GROUP BY ALL
)
SELECT bundle, snapshot_date, count(*) AS n_rows, count(*) FILTER (prediction = 1) AS flagged, avg(p) AS mean_p,
       count(*) FILTER (p >= 0.5) AS high_risk, count(*) FILTER (p >= 0.24 AND p < 0.5) AS medium_risk,
       count(*) FILTER (p < 0.24) AS low_risk, baseline_mean_p, psi,
       count(y) AS labelled, avg(y) AS churn_rate, avg((p - y) * (p - y)) AS brier
FROM predictions LEFT JOIN drift USING (bundle, snapshot_date) GROUP BY ALL
