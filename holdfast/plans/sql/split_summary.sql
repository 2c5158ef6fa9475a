SELECT split, start_date, end_date, count(customer_id) AS n_rows, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (churn_next_30d = 1) AS positives, coalesce(avg(churn_next_30d), 0) AS churn_rate,
       (n_rows - positives) / nullif(positives, 0) AS positive_weight
FROM $split_bounds LEFT JOIN (FROM $feature_rows WHERE churn_next_30d IN (0, 1)) USING (split)
GROUP BY split, start_date, end_date
