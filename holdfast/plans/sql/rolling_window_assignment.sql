SELECT window_id::INTEGER AS window_id, customer_id, snapshot_date,
       CASE WHEN snapshot_date < opens + INTERVAL 12 MONTH THEN 'train'
            WHEN snapshot_date < opens + INTERVAL 15 MONTH THEN 'calibration' ELSE 'test' END AS role,
       churn_next_30d AS y
FROM $feature_rows
JOIN (SELECT range AS window_id, DATE '2023-08-01' + INTERVAL (3 * (range - 1)) MONTH AS opens FROM range(1, 7))
  ON snapshot_date >= opens AND snapshot_date < opens + INTERVAL 18 MONTH
WHERE churn_next_30d IN (0, 1)
