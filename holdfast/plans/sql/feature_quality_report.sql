WITH violations AS (
    (SELECT 'repeated_key' AS check_name, customer_id, 1 AS found FROM feature_snapshots
     QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date) > 1)
    UNION ALL SELECT 'null_key', customer_id, 1 FROM $feature_rows WHERE customer_id IS NULL OR snapshot_date IS NULL
    UNION ALL SELECT 'not_month_start', customer_id, 1 FROM $feature_rows WHERE day(snapshot_date) != 1
    UNION ALL (SELECT 'month_gap', customer_id, 1 FROM $feature_rows
               QUALIFY date_diff('month', lag(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date),
                                 snapshot_date) > 1)
    UNION ALL SELECT 'missing_label', customer_id, 1 FROM $feature_rows
              WHERE churn_next_30d IS NULL AND snapshot_date < DATE '2026-07-01'
    UNION ALL SELECT 'non_binary_label', customer_id, 1 FROM $feature_rows WHERE churn_next_30d NOT IN (0, 1)
    UNION ALL SELECT 'infinite_value', customer_id, 1 FROM $feature_cells WHERE isinf(cell)
              GROUP BY customer_id, snapshot_date
)
SELECT check_name, count(found) AS violations, count(DISTINCT customer_id) AS customers, count(found) = 0 AS passed
FROM unnest(['repeated_key', 'null_key', 'not_month_start', 'month_gap', 'missing_label', 'non_binary_label',
             'infinite_value']) AS checks(check_name)
LEFT JOIN violations USING (check_name) GROUP BY check_name
