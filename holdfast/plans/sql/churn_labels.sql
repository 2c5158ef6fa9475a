WITH rules AS (
    SELECT *, closes::INTEGER AS r1, if(tier IN ('Plus', 'Pro') AND drops AND NOT active, 1, 0) AS r2,
           if(tier = 'Free' AND NOT drops AND NOT active, 1, 0) AS r3
    FROM $label_facts
)
SELECT customer_id, snapshot_date, greatest(r1, r2, r3) AS churn_next_30d, r1 AS rule1_closed,
       r2 AS rule2_downgrade_to_free_inactive, r3 AS rule3_free_at_snapshot_inactive,
       CASE 1 WHEN r1 THEN 'rule1_closed' WHEN r2 THEN 'rule2_downgrade_to_free_inactive'
              WHEN r3 THEN 'rule3_free_at_snapshot_inactive' END AS churn_reason,
       tier AS tier_at_snapshot
FROM rules
