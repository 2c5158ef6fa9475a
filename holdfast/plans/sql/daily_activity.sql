SELECT customer_id, dated AS activity_date, count(*) FILTER (kind = 'usage') AS usage_events,
       count(*) FILTER (kind = 'order') AS completed_orders, count(*) FILTER (kind = 'payment') AS successful_payments
FROM $activity GROUP BY ALL
