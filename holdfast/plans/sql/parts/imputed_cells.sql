SELECT customer_id, snapshot_date, split, feature,
       coalesce(x, median(x) FILTER (split = 'train') OVER (PARTITION BY feature), 0) AS x
FROM $feature_cells WHERE y IN (0, 1) AND split IS NOT NULL
