WITH ranked AS (
    SELECT window_id, feature, x, 10 * count(x) OVER (PARTITION BY window_id, feature ORDER BY x) AS tenths,
           count(x) OVER (PARTITION BY window_id, feature) AS n
    FROM $feature_cells JOIN $rolling_window_assignment USING (customer_id, snapshot_date)
    WHERE role = 'train'
)
SELECT window_id, feature, count(x) AS n_values, count(*) - count(x) AS n_missing, median(x) AS median,
       min(x) FILTER (tenths >= 1 * n) AS decile_1, min(x) FILTER (tenths >= 2 * n) AS decile_2,
       min(x) FILTER (tenths >= 3 * n) AS decile_3, min(x) FILTER (tenths >= 4 * n) AS decile_4,
       min(x) FILTER (tenths >= 5 * n) AS decile_5, min(x) FILTER (tenths >= 6 * n) AS decile_6,
       min(x) FILTER (tenths >= 7 * n) AS decile_7, min(x) FILTER (tenths >= 8 * n) AS decile_8,
       min(x) FILTER (tenths >= 9 * n) AS decile_9
FROM ranked GROUP BY window_id, feature HAVING count(x) > 0
