WITH delivered AS (
    SELECT customer_id, body ->> 'gender' AS gender, birth_date, body ->> 'region' AS region, body ->> 'city' AS city,
           event_time::DATE AS signup_date, closed_date, landing_id
    FROM $deliveries
    WHERE source_table = 'churn_customers' AND customer_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, landing_id DESC) = 1
)
SELECT * REPLACE (if(city = 'HaNoi', 'Ha Noi', city) AS city)
FROM (FROM delivered UNION ALL BY NAME FROM churn_customers ANTI JOIN delivered USING (customer_id))
