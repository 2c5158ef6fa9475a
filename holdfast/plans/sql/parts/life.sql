-- Every snapshot of every customer, also those before the calendar starts.
SELECT customer_id, month::DATE AS snapshot_date, signup_date, closed_date, gender, birth_date, region,
       if(city = 'HaNoi', 'Ha Noi', city) AS city
FROM churn_customers,
     unnest(generate_series(date_trunc('month', signup_date)::TIMESTAMP,
                            least(date_trunc('month', closed_date), DATE '2026-08-01')::TIMESTAMP,
                            INTERVAL 1 MONTH)) AS months(month)
