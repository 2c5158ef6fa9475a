WITH events AS (
    SELECT customer_id, dated, 'usage' AS kind FROM $own_usage
    UNION SELECT customer_id, dated, 'order' FROM $own_orders
    UNION SELECT customer_id, dated, 'payment' FROM $own_payments
    UNION SELECT customer_id, dated, 'ticket' FROM $own_tickets
    UNION SELECT customer_id, dated, 'downgrade' FROM $own_plans WHERE change_type = 'Downgrade'
)
SELECT g.customer_id, snapshot_date,
       coalesce(min(snapshot_date - dated) FILTER (kind = 'usage'), 999)::INTEGER AS days_since_last_usage,
       coalesce(min(snapshot_date - dated) FILTER (kind = 'order'), 999)::INTEGER AS days_since_last_order,
       coalesce(min(snapshot_date - dated) FILTER (kind = 'payment'), 999)::INTEGER AS days_since_last_payment,
       coalesce(min(snapshot_date - dated) FILTER (kind = 'ticket'), 999)::INTEGER AS days_since_last_support_ticket,
       coalesce(min(snapshot_date - dated) FILTER (kind = 'downgrade'), 999)::INTEGER AS days_since_last_downgrade
FROM $grid g LEFT JOIN events e ON g.customer_id = e.customer_id AND dated < snapshot_date
GROUP BY g.customer_id, snapshot_date
