SELECT customer_id, date_trunc('month', dated)::DATE AS month, 'usage' AS metric, 1::DECIMAL(18, 2) AS amount
FROM $own_usage
UNION ALL SELECT customer_id, date_trunc('month', dated)::DATE, 'orders', 1 FROM $own_orders
UNION ALL SELECT customer_id, date_trunc('month', dated)::DATE, 'spend', amount
FROM $own_orders WHERE status = 'completed'
