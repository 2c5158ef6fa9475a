WITH events AS (
    SELECT customer_id, dated, kind FROM $own_activity
    UNION SELECT customer_id, dated, 'login' FROM $own_usage WHERE event_type = 'login'
), history AS (
    SELECT g.customer_id, snapshot_date,
           coalesce(min(snapshot_date - dated), 999)::INTEGER AS days_since_last_activity,
           coalesce(min(snapshot_date - dated) FILTER (kind = 'login'), 999)::INTEGER AS days_since_last_login,
           coalesce(min(snapshot_date - dated) FILTER (kind = 'usage'), 999)::INTEGER AS days_since_last_usage_event
    FROM $life g LEFT JOIN events e ON g.customer_id = e.customer_id AND dated < snapshot_date
    GROUP BY g.customer_id, snapshot_date
)
SELECT *, lag(days_since_last_activity) OVER w AS days_since_last_activity_lag1m
FROM history WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date) QUALIFY snapshot_date >= DATE '2023-08-01'
