SELECT customer_id, snapshot_date,
       date_diff('month', date_trunc('month', signup_date), snapshot_date)::INTEGER AS months_since_signup,
       split, snapshot_date + 30 <= DATE '2026-07-01' AS label_complete
FROM $grid LEFT JOIN $split_bounds ON snapshot_date BETWEEN start_date AND end_date
