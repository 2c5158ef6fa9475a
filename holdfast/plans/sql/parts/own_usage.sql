SELECT DISTINCT e.*, event_date AS dated
FROM churn_product_usage e JOIN churn_customers USING (customer_id) WHERE event_date >= signup_date
