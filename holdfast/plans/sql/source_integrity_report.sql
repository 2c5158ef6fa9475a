WITH events AS (SELECT *, count(*) AS copies FROM $all_events GROUP BY ALL)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS raw_rows, coalesce(sum(copies - 1), 0)::BIGINT AS repeats,
       count(id) FILTER (signup_date IS NULL) AS unknown_customer,
       count(id) FILTER (dated < signup_date) AS before_signup,
       count(id) FILTER (dated > closed_date) AS after_closure,
       count(id) FILTER (loaded_at::DATE - dated > 1) AS late,
       max(loaded_at::DATE - dated)::INTEGER AS max_delay_days
FROM unnest(['churn_subscriptions', 'churn_product_usage', 'churn_orders', 'churn_payments',
             'churn_support_tickets', 'churn_marketing_interactions']) AS names(table_name)
LEFT JOIN events USING (table_name) LEFT JOIN churn_customers USING (customer_id)
GROUP BY table_name
