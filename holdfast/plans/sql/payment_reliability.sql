SELECT g.customer_id, snapshot_date,
       count(dated) FILTER (status = 'success') / nullif(count(dated), 0) AS payments_success_rate,
       (count(dated) = 0)::INTEGER AS payments_success_rate_missing
FROM $grid g LEFT JOIN $own_payments e ON g.customer_id = e.customer_id AND dated < snapshot_date
GROUP BY g.customer_id, snapshot_date
