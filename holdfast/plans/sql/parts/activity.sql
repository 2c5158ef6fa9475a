SELECT customer_id, event_date AS dated, loaded_at, 'usage' AS kind FROM (SELECT DISTINCT * FROM churn_product_usage)
UNION ALL
SELECT customer_id, order_date, loaded_at, 'order' FROM (SELECT DISTINCT * FROM churn_orders) WHERE status = 'completed'
UNION ALL
SELECT customer_id, payment_date, loaded_at, 'payment'
FROM (SELECT DISTINCT * FROM churn_payments) WHERE status = 'success'
