SELECT DISTINCT e.*, start_date AS dated
FROM churn_subscriptions e JOIN churn_customers USING (customer_id) WHERE start_date >= signup_date
