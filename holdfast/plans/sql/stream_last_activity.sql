SELECT customer_id, max(dated) FILTER (kind = 'usage') AS last_usage_date,
       max(dated) FILTER (kind = 'order') AS last_order_date, max(dated) FILTER (kind = 'payment') AS last_payment_date,
       max(dated) AS last_activity_date, (max(max(dated)) OVER () - max(dated))::INTEGER AS idle_days,
       idle_days >= 30 AS inactive_30d
FROM $activity GROUP BY customer_id
