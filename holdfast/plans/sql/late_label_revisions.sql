WITH early AS (
    SELECT customer_id, snapshot_date,
           CASE WHEN closes THEN 'rule1_closed'
                WHEN known_active THEN NULL
                WHEN known_tier IN ('Plus', 'Pro') AND known_drops THEN 'rule2_downgrade_to_free_inactive'
                WHEN known_tier = 'Free' AND NOT known_drops THEN 'rule3_free_at_snapshot_inactive' END AS first_reason
    FROM $label_facts
)
SELECT customer_id, snapshot_date, (first_reason IS NOT NULL)::INTEGER AS first_label, churn_next_30d AS final_label,
       first_reason, churn_reason AS final_reason
FROM early JOIN $churn_labels USING (customer_id, snapshot_date) WHERE first_label != final_label
