WITH slots AS (
    SELECT customer_id, metric, opens::DATE AS month
    FROM churn_customers, unnest(['usage', 'orders', 'spend']) AS metrics(metric),
         generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2026-08-01', INTERVAL 1 MONTH) AS months(opens)
    WHERE opens >= date_trunc('month', signup_date) AND coalesce(opens <= closed_date, true)
)
SELECT customer_id, metric, month, coalesce(sum(amount), 0)::DOUBLE AS x
FROM slots LEFT JOIN $metric_events USING (customer_id, metric, month) GROUP BY customer_id, metric, month
