-- What the churn rules ask about, from all events and from those known 30 days after the snapshot.
WITH acts AS (
    SELECT g.customer_id, snapshot_date, count(dated) > 0 AS active,
           count(dated) FILTER (loaded_at::DATE <= snapshot_date + 30) > 0 AS known_active
    FROM $grid g
    LEFT JOIN $own_activity a ON g.customer_id = a.customer_id AND dated BETWEEN snapshot_date AND snapshot_date + 29
    GROUP BY ALL
), records AS (
    SELECT *, dated < snapshot_date AS past, dated BETWEEN snapshot_date AND snapshot_date + 29 AS coming,
           loaded_at::DATE <= snapshot_date + 30 AS known, change_type = 'Downgrade' AS down
    FROM $grid LEFT JOIN $own_plans USING (customer_id)
), plans AS (
    SELECT customer_id, snapshot_date,
           coalesce(closed_date BETWEEN snapshot_date AND snapshot_date + 29, false) AS closes,
           (list(plan_tier ORDER BY dated, subscription_id) FILTER (past))[-1] AS tier,
           (list(plan_tier ORDER BY dated, subscription_id) FILTER (past AND known))[-1] AS known_tier,
           count(*) FILTER (coming AND down) > 0 AS downgrades,
           count(*) FILTER (coming AND down AND plan_tier = 'Free') > 0 AS drops,
           count(*) FILTER (coming AND down AND plan_tier = 'Free' AND known) > 0 AS known_drops
    FROM records GROUP BY customer_id, snapshot_date, closed_date
)
SELECT * FROM acts JOIN plans USING (customer_id, snapshot_date)
