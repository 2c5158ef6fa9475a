SELECT DISTINCT e.*, order_date AS dated
FROM churn_orders e JOIN churn_customers USING (customer_id) WHERE order_date >= signup_date
