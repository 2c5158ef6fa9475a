-- Landing records with their payload as a JSON object, if it is one, and its three kinds of time field parsed.
WITH sources(source_table, key_field, time_field) AS (VALUES
    ('churn_customers', 'customer_id', 'signup_date'), ('churn_subscriptions', 'subscription_id', 'start_date'),
    ('churn_product_usage', 'usage_id', 'event_date'), ('churn_orders', 'order_id', 'order_date'),
    ('churn_payments', 'payment_id', 'payment_date'), ('churn_support_tickets', 'ticket_id', 'created_at'),
    ('churn_marketing_interactions', 'interaction_id', 'sent_at')
), objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM landing_records LEFT JOIN sources USING (source_table)
), timed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(trim(written), '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
                  AND NOT contains(written, '0000')
             THEN try_strptime(trim(written), ['%Y-%m-%d', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) END
        FOR written IN [body ->> time_field, body ->> 'birth_date', body ->> 'closed_date']
    ] AS times
    FROM objects
)
SELECT landing_id, source_table, received_at, body, key_field, body ->> key_field AS record_key,
       CASE WHEN regexp_full_match(body ->> 'customer_id', '\d{1,18}')
            THEN (body ->> 'customer_id')::BIGINT END AS customer_id,
       times[1] AS event_time, times[2]::DATE AS birth_date, times[3]::DATE AS closed_date
FROM timed
