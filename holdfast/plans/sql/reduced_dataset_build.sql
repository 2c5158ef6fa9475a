SELECT * FROM (SELECT customer_id, snapshot_date, churn_next_30d FROM $churn_labels)
NATURAL JOIN $engagement_features NATURAL JOIN $spend_order_features NATURAL JOIN $payment_features
NATURAL JOIN $support_features NATURAL JOIN $plan_change_features NATURAL JOIN $marketing_features
NATURAL JOIN $recency_features NATURAL JOIN $static_features
