WITH roles AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS column_no,
           CASE WHEN column_name IN ('customer_id', 'snapshot_date', 'churn_next_30d', 'rule1_closed',
                                     'rule2_downgrade_to_free_inactive', 'rule3_free_at_snapshot_inactive',
                                     'churn_reason', 'tier_at_snapshot', 'closed_date', 'label_complete') THEN 'meta'
                WHEN starts_with(column_name, 'future_') OR ends_with(column_name, '_future') THEN 'future'
                WHEN regexp_matches(lower(column_name), 'rule|future|closed|churn') THEN 'suspect'
                ELSE 'feature' END AS role
    FROM (DESCRIBE feature_snapshots)
), filled AS (
    SELECT * FROM (SELECT count(nullif(ltrim(COLUMNS(*)::VARCHAR, '-'), 'nan')) FROM $feature_rows)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, column_no, role,
       if(role = 'feature', row_number() OVER (PARTITION BY role ORDER BY column_no), NULL)::INTEGER AS feature_no,
       filled_rows
FROM roles JOIN filled USING (column_name)
