SELECT g.customer_id, snapshot_date, count(dated) FILTER (dated >= snapshot_date - 30) AS orders_last_30d,
       count(dated) FILTER (dated >= snapshot_date - 90) AS orders_last_90d,
       count(dated) FILTER (dated >= snapshot_date - 30)
           + count(dated) FILTER ((snapshot_date - INTERVAL 1 MONTH)::DATE - dated BETWEEN 1 AND 30)
           + count(dated) FILTER ((snapshot_date - INTERVAL 2 MONTH)::DATE - dated BETWEEN 1 AND 30)
           AS orders_roll3m_sum,
       coalesce(sum(amount) FILTER (status = 'completed'), 0)::DOUBLE
           / greatest(date_diff('month', date_trunc('month', signup_date), snapshot_date), 1)
           AS avg_spend_to_date_per_month
FROM $grid g LEFT JOIN $own_orders e ON g.customer_id = e.customer_id AND dated < snapshot_date
GROUP BY g.customer_id, snapshot_date, signup_date
