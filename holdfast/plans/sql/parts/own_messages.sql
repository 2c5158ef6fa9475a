SELECT DISTINCT e.*, sent_at::DATE AS dated
FROM churn_marketing_interactions e JOIN churn_customers USING (customer_id) WHERE sent_at >= signup_date
