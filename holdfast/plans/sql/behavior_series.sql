WITH members AS (
    SELECT customer_id, 'city' AS level,
           CASE WHEN city = 'HaNoi' THEN 'Ha Noi' ELSE coalesce(city, 'unknown') END AS city
    FROM churn_customers
    UNION ALL SELECT customer_id, 'total', 'all' FROM churn_customers
), slots AS (
    SELECT members.*, metric, opens::DATE AS month
    FROM members, unnest(['usage', 'orders', 'spend']) AS metrics(metric),
         generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2026-08-01', INTERVAL 1 MONTH) AS months(opens)
)
SELECT level, city, metric, month, coalesce(sum(amount), 0)::DOUBLE AS total
FROM slots LEFT JOIN $metric_events USING (customer_id, metric, month) GROUP BY level, city, metric, month
