SELECT 'churn_subscriptions' AS table_name, subscription_id::VARCHAR AS id, customer_id, start_date AS dated, loaded_at
FROM churn_subscriptions
UNION ALL SELECT 'churn_product_usage', usage_id, customer_id, event_date, loaded_at FROM churn_product_usage
UNION ALL SELECT 'churn_orders', order_id::VARCHAR, customer_id, order_date, loaded_at FROM churn_orders
UNION ALL SELECT 'churn_payments', payment_id::VARCHAR, customer_id, payment_date, loaded_at FROM churn_payments
UNION ALL SELECT 'churn_support_tickets', ticket_id::VARCHAR, customer_id, created_at::DATE, loaded_at
FROM churn_support_tickets
UNION ALL SELECT 'churn_marketing_interactions', interaction_id, customer_id, sent_at::DATE, loaded_at
FROM churn_marketing_interactions
