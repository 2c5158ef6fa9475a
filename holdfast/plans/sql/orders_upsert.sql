WITH delivered AS (
    SELECT record_key::BIGINT AS order_id, customer_id, event_time::DATE AS order_date,
           CASE WHEN regexp_full_match(body ->> 'amount', '-?\d{1,16}(\.\d{1,2})?')
                THEN (body ->> 'amount')::DECIMAL(18, 2) END AS amount,
           body ->> 'status' AS status
    FROM $deliveries
    WHERE source_table = 'churn_orders' AND regexp_full_match(record_key, '\d{1,18}')
      AND customer_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key::BIGINT ORDER BY received_at DESC, landing_id DESC) = 1
)
SELECT *, if(order_id IN (SELECT order_id FROM churn_orders), 'replaced', 'inserted') AS change FROM delivered
UNION ALL
SELECT DISTINCT order_id, customer_id, order_date, amount, status, 'kept'
FROM churn_orders ANTI JOIN delivered USING (order_id)
