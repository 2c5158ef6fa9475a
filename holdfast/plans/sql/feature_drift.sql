WITH cells AS (SELECT * FROM $feature_cells WHERE snapshot_date >= DATE '2024-09-01'),
ranked AS (
    SELECT feature, x, count(*) OVER (PARTITION BY feature ORDER BY x) AS through,
           count(*) OVER (PARTITION BY feature) AS n
    FROM cells WHERE split = 'train' AND x IS NOT NULL
), edges AS (
    SELECT feature, tenth, min(x) AS edge FROM ranked, range(1, 10) AS tenths(tenth)
    WHERE through * 10 >= tenth * n GROUP BY ALL
), binned AS (
    SELECT feature, customer_id, snapshot_date, split, if(x IS NULL, 10, count(*) FILTER (edge < x)) AS bin
    FROM cells LEFT JOIN edges USING (feature) GROUP BY feature, customer_id, snapshot_date, split, x
), expected AS (
    SELECT feature, b, greatest(avg((bin = b)::INTEGER), 1e-6) AS e
    FROM binned, range(11) AS bins(b) WHERE split = 'train' GROUP BY feature, b
), actual AS (
    SELECT feature, snapshot_date, b, count(*) AS n_rows, greatest(avg((bin = b)::INTEGER), 1e-6) AS a
    FROM binned, range(11) AS bins(b) WHERE snapshot_date > DATE '2025-08-01' GROUP BY feature, snapshot_date, b
)
SELECT feature, snapshot_date, n_rows, sum((a - e) * ln(a / e)) AS psi FROM actual NATURAL JOIN expected GROUP BY ALL
