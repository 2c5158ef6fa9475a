SELECT DISTINCT e.*, payment_date AS dated
FROM churn_payments e JOIN churn_customers USING (customer_id) WHERE payment_date >= signup_date
