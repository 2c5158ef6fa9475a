WITH bounds AS (SELECT min(dated) AS first_date, max(dated) AS last_date FROM $all_rows)
SELECT month::DATE AS snapshot_date, first_date, last_date,
       (SELECT count(*) FROM churn_customers
        WHERE date_trunc('month', signup_date) <= month AND coalesce(closed_date >= month, true)) AS customers
FROM bounds,
     unnest(generate_series(date_trunc('month', first_date)::TIMESTAMP, last_date::TIMESTAMP, INTERVAL 1 MONTH))
         AS months(month)
WHERE month >= first_date + INTERVAL 1 MONTH AND month <= last_date - 30
