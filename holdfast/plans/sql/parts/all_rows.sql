SELECT * FROM $all_events
UNION ALL SELECT 'churn_customers', customer_id::VARCHAR, customer_id, signup_date, NULL FROM churn_customers
