SELECT bundle, customer_id, snapshot_date, feature, coalesce(x, param_value) AS x
FROM $feature_cells JOIN bundle_parameters ON component = 'median' AND term = feature
WHERE bundle IN ('calibrated', 'stacked')
