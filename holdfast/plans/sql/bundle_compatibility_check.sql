WITH offered AS (
    SELECT * FROM (SELECT DISTINCT bundle FROM bundle_parameters),
                  (SELECT feature, count(*) - count(x) AS gaps FROM $feature_cells GROUP BY feature)
), compared AS (
    SELECT bundle, feature, gaps,
           CASE WHEN component IS NULL THEN 'unused' WHEN gaps IS NOT NULL THEN 'ok'
                WHEN feature IN (SELECT column_name FROM (DESCRIBE feature_snapshots)) THEN 'forbidden'
                ELSE 'missing' END AS status
    FROM (SELECT bundle, component, term AS feature FROM bundle_parameters WHERE component = 'median')
    FULL JOIN offered USING (bundle, feature)
)
SELECT bundle, feature, status, if(status = 'ok', gaps, NULL) AS values_to_fill,
       bool_and(status NOT IN ('forbidden', 'missing')) OVER (PARTITION BY bundle) AS compatible
FROM compared
