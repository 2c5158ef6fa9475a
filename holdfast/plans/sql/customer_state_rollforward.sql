WITH events AS (
    SELECT customer_id, dated, loaded_at, 'usage' AS kind FROM $own_usage
    UNION ALL BY NAME SELECT customer_id, dated, loaded_at, 'order' AS kind, amount, status FROM $own_orders
    UNION ALL BY NAME SELECT customer_id, dated, loaded_at, 'payment' AS kind, status FROM $own_payments
    UNION ALL BY NAME SELECT customer_id, dated, loaded_at, 'ticket' AS kind, csat_score, resolved_at FROM $own_tickets
    UNION ALL BY NAME SELECT customer_id, dated, loaded_at, 'downgrade' AS kind FROM $own_plans
    WHERE change_type = 'Downgrade'
)
SELECT g.customer_id, snapshot_date,
       coalesce(min(snapshot_date - dated) FILTER (kind = 'usage'), 999)::INTEGER AS days_since_last_usage,
       coalesce(min(snapshot_date - dated) FILTER (kind = 'order'), 999)::INTEGER AS days_since_last_order,
       coalesce(min(snapshot_date - dated) FILTER (kind = 'payment'), 999)::INTEGER AS days_since_last_payment,
       coalesce(min(snapshot_date - dated) FILTER (kind = 'ticket'), 999)::INTEGER AS days_since_last_support_ticket,
       coalesce(min(snapshot_date - dated) FILTER (kind = 'downgrade'), 999)::INTEGER AS days_since_last_downgrade,
       coalesce(sum(amount) FILTER (kind = 'order' AND status = 'completed'), 0)::DOUBLE
           / greatest(date_diff('month', c.signup_date, snapshot_date), 1) AS avg_spend_to_date_per_month,
       count(*) FILTER (kind = 'payment' AND status = 'success') / nullif(count(*) FILTER (kind = 'payment'), 0)
           AS payments_success_rate,
       (count(*) FILTER (kind = 'ticket' AND (resolved_at IS NULL OR resolved_at >= snapshot_date)) > 0)::INTEGER
           AS has_unresolved_ticket,
       avg(csat_score) AS avg_csat_score
FROM $grid g
JOIN churn_customers c ON c.customer_id = g.customer_id
LEFT JOIN events e ON e.customer_id = g.customer_id AND dated < snapshot_date
    AND (loaded_at::DATE <= snapshot_date OR snapshot_date = DATE '2026-08-01')
WHERE snapshot_date >= DATE '2026-06-01'
GROUP BY g.customer_id, snapshot_date, c.signup_date
