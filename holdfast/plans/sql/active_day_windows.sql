WITH history AS (
    SELECT g.customer_id, snapshot_date, count(DISTINCT dated) FILTER (dated >= snapshot_date - 30)::INTEGER AS d30,
           count(DISTINCT dated) FILTER (dated >= snapshot_date - 60)::INTEGER AS d60,
           count(DISTINCT dated)::INTEGER AS d90
    FROM $life g
    LEFT JOIN $own_usage e ON g.customer_id = e.customer_id AND dated BETWEEN snapshot_date - 90 AND snapshot_date - 1
    GROUP BY g.customer_id, snapshot_date
)
SELECT customer_id, snapshot_date, d30 AS total_active_days_30d, d60 AS total_active_days_60d,
       d90 AS total_active_days_90d, (d30 - lag(d30, 2) OVER w) / 2 AS activity_slope_3m,
       if(d30 < lag(d30, 2) OVER w, 1, 0) AS is_declining_engagement,
       if(d30 > 0 AND lag(d30) OVER w = 0 AND sum(d30) OVER w > d30, 1, 0) AS reactivation_flag
FROM history WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date) QUALIFY snapshot_date >= DATE '2023-08-01'
