SELECT snapshot_date, count(*) AS customers, sum(churn_next_30d)::BIGINT AS positives,
       avg(churn_next_30d) AS churn_rate,
       sum(rule1_closed)::BIGINT AS rule1, sum(rule2_downgrade_to_free_inactive)::BIGINT AS rule2,
       sum(rule3_free_at_snapshot_inactive)::BIGINT AS rule3,
       sum(rule1_closed * rule2_downgrade_to_free_inactive)::BIGINT AS rule1_and_rule2,
       sum(rule1_closed * rule3_free_at_snapshot_inactive)::BIGINT AS rule1_and_rule3
FROM $churn_labels GROUP BY snapshot_date
