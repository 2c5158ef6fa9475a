SELECT DISTINCT e.*, created_at::DATE AS dated
FROM churn_support_tickets e JOIN churn_customers USING (customer_id) WHERE created_at >= signup_date
