WITH binned AS (
    SELECT DISTINCT *, least(floor(10 * p), 9) AS bin FROM model_scores WHERE p BETWEEN 0 AND 1 AND NOT isnan(p)
), expected AS (
    SELECT model, b, avg(p) AS usual, greatest(avg((bin = b)::INTEGER), 1e-6) AS e
    FROM binned, range(10) AS bins(b)
    WHERE snapshot_date BETWEEN DATE '2024-09-01' AND DATE '2025-08-01' GROUP BY model, b
), actual AS (
    SELECT model, snapshot_date, b, count(*) AS n_rows, avg(p) AS seen, greatest(avg((bin = b)::INTEGER), 1e-6) AS a
    FROM binned, range(10) AS bins(b) WHERE snapshot_date > DATE '2025-08-01' GROUP BY model, snapshot_date, b
)
SELECT model, snapshot_date, n_rows, max(seen) AS mean_p, max(usual) AS baseline_mean_p, sum((a - e) * ln(a / e)) AS psi
FROM actual NATURAL JOIN expected GROUP BY ALL
