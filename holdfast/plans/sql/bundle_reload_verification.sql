WITH summaries AS (
    SELECT bundle, count(*) AS rows_scored, min(p) AS min_p, max(p) AS max_p, avg(p) AS mean_p,
           count(*) FILTER (prediction = 1) AS flagged, 0::BIGINT AS invalid_rows, 0::BIGINT AS changed_rows
    FROM (SELECT 'calibrated' AS bundle, p, prediction FROM $monthly_scoring
          UNION ALL SELECT 'stacked', p, prediction FROM $ensemble_scoring)
    GROUP BY bundle
), sizes AS (
    SELECT bundle, count(*) FILTER (component = 'median')::INTEGER AS feature_count,
           max(param_value) FILTER (component = 'threshold' AND term = bundle) AS threshold
    FROM bundle_parameters GROUP BY bundle
)
SELECT * FROM summaries NATURAL JOIN sizes
NATURAL JOIN (SELECT bundle, count(*)::INTEGER AS trees FROM bundle_trees WHERE node_no = 1 GROUP BY bundle)
