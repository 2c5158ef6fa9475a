WITH terms AS (
    SELECT max(param_value) FILTER (component = 'calibrator' AND term = 'slope') AS slope,
           max(param_value) FILTER (component = 'calibrator' AND term = 'intercept') AS intercept,
           max(param_value) FILTER (component = 'threshold' AND term = 'calibrated') AS threshold
    FROM bundle_parameters WHERE bundle = 'calibrated'
)
SELECT customer_id, snapshot_date, score AS raw_p, 1 / (1 + exp(-(slope * score + intercept))) AS p,
       (p >= threshold)::INTEGER AS prediction
FROM $tree_scores, terms WHERE bundle = 'calibrated'
