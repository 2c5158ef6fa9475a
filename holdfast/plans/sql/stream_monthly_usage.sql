SELECT customer_id, date_trunc('month', event_date)::DATE AS month, count(DISTINCT usage_id) AS usage,
       count(DISTINCT event_date)::INTEGER AS active_days, max(event_date) AS last_event_date
FROM churn_product_usage GROUP BY ALL
