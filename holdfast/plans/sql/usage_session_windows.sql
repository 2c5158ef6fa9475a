WITH seen AS (
    SELECT g.customer_id, snapshot_date, dated, event_type, session_duration_sec, dated >= snapshot_date - 30 AS recent
    FROM $life g
    LEFT JOIN $own_usage e ON g.customer_id = e.customer_id AND dated BETWEEN snapshot_date - 60 AND snapshot_date - 1
), history AS (
    SELECT customer_id, snapshot_date, count(dated) FILTER (recent) AS n30, count(dated) AS n60,
           avg(session_duration_sec) FILTER (recent) AS mean30, sum(session_duration_sec) FILTER (recent) AS time30,
           count(DISTINCT event_type) FILTER (recent) AS types30
    FROM seen GROUP BY ALL
)
SELECT customer_id, snapshot_date, n30 AS num_usage_events_30d, lag(n30) OVER w AS num_usage_events_30d_lag1m,
       n60 AS num_usage_events_60d, (sum(n30) OVER w)::BIGINT AS num_usage_events_roll3m_sum,
       mean30 AS avg_session_duration_30d, avg(mean30) OVER w AS avg_session_duration_roll3m_mean,
       coalesce(time30, 0)::BIGINT AS total_session_time_30d, mean30 - lag(mean30) OVER w AS session_duration_trend,
       n30 - lag(n30) OVER w AS usage_trend_30d, types30::INTEGER AS event_type_diversity_30d
FROM history WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date ROWS 2 PRECEDING)
QUALIFY snapshot_date >= DATE '2023-08-01'
