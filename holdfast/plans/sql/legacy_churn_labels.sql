SELECT customer_id, snapshot_date, closes::INTEGER AS closed,
       (downgrades AND NOT active)::INTEGER AS downgraded_inactive,
       (closes OR downgrades AND NOT active)::INTEGER AS churn_v1
FROM $label_facts
