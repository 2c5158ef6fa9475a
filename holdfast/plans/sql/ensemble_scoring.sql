WITH terms AS (SELECT component, term, param_value AS v FROM bundle_parameters WHERE bundle = 'stacked'),
bases AS (
    SELECT model, customer_id, snapshot_date, score FROM $tree_scores WHERE bundle = 'stacked'
    UNION ALL
    SELECT 'logistic', customer_id, snapshot_date,
           1 / (1 + exp(-sum(w.v * (x - m.v) / s.v)
                        - (SELECT v FROM terms WHERE component = 'logistic' AND term = 'intercept')))
    FROM $filled_cells
    JOIN terms w ON w.component = 'logistic' AND w.term = feature
    JOIN terms m ON m.component = 'mean' AND m.term = feature
    JOIN terms s ON s.component = 'scale' AND s.term = feature
    WHERE bundle = 'stacked' GROUP BY customer_id, snapshot_date
)
SELECT customer_id, snapshot_date, max(score) FILTER (model = 'logistic') AS p_logistic,
       max(score) FILTER (model = 'boost_primary') AS p_primary,
       max(score) FILTER (model = 'boost_secondary') AS p_secondary,
       1 / (1 + exp(-sum(v * score) - any_value(intercept))) AS p, (p >= any_value(threshold))::INTEGER AS prediction
FROM bases JOIN terms ON component = 'meta' AND term = model,
     (SELECT v AS intercept FROM terms WHERE component = 'meta' AND term = 'intercept'),
     (SELECT v AS threshold FROM terms WHERE component = 'threshold' AND term = 'stacked')
GROUP BY customer_id, snapshot_date
