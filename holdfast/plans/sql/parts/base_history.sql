-- The 17 monthly variables over each customer's whole life.
WITH u AS (
    SELECT customer_id, last_day(dated) + 1 AS snapshot_date, count(*) AS events, count(DISTINCT dated) AS dates
    FROM $own_usage GROUP BY ALL
), o AS (
    SELECT customer_id, last_day(dated) + 1 AS snapshot_date, count(*) AS placed,
           count(*) FILTER (status = 'completed') AS completed, sum(amount) FILTER (status = 'completed') AS spent
    FROM $own_orders GROUP BY ALL
), p AS (
    SELECT customer_id, last_day(dated) + 1 AS snapshot_date, count(*) AS attempts,
           count(*) FILTER (status = 'success') AS successes, count(*) FILTER (status = 'failed') AS failures
    FROM $own_payments GROUP BY ALL
), t AS (
    SELECT customer_id, last_day(dated) + 1 AS snapshot_date, count(*) AS tickets, avg(csat_score) AS csat
    FROM $own_tickets GROUP BY ALL
), m AS (
    SELECT customer_id, last_day(dated) + 1 AS snapshot_date, count(*) AS messages, count(*) FILTER (clicked) AS clicks
    FROM $own_messages GROUP BY ALL
), s AS (
    SELECT customer_id, last_day(dated) + 1 AS snapshot_date,
           count(*) FILTER (change_type = 'Downgrade') AS downs, count(*) FILTER (change_type = 'Upgrade') AS ups
    FROM $own_plans GROUP BY ALL
)
SELECT customer_id, snapshot_date, coalesce(dates, 0)::DOUBLE AS active_days, coalesce(events, 0)::DOUBLE AS usage,
       coalesce(spent, 0)::DOUBLE AS spend, coalesce(placed, 0)::DOUBLE AS orders,
       coalesce(completed, 0)::DOUBLE AS completed_orders, coalesce(attempts, 0)::DOUBLE AS payment_count,
       coalesce(successes, 0)::DOUBLE AS payment_success, coalesce(failures, 0)::DOUBLE AS payment_failure,
       successes / attempts AS payment_success_rate, coalesce(tickets, 0)::DOUBLE AS support_ticket, csat,
       coalesce(messages, 0)::DOUBLE AS marketing_interaction, clicks / messages AS marketing_click_rate,
       coalesce(downs, 0)::DOUBLE AS downgrade, coalesce(ups, 0)::DOUBLE AS upgrade,
       coalesce(downs + ups, 0)::DOUBLE AS subscription_change, coalesce(clicks, 0)::DOUBLE AS marketing_click
FROM $life
LEFT JOIN u USING (customer_id, snapshot_date) LEFT JOIN o USING (customer_id, snapshot_date)
LEFT JOIN p USING (customer_id, snapshot_date) LEFT JOIN t USING (customer_id, snapshot_date)
LEFT JOIN m USING (customer_id, snapshot_date) LEFT JOIN s USING (customer_id, snapshot_date)
