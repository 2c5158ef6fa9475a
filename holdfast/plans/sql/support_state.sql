SELECT g.customer_id, snapshot_date, count(dated) FILTER (dated >= snapshot_date - 90) AS num_tickets_90d,
       (count(dated) FILTER (resolved_at IS NULL OR resolved_at >= snapshot_date) > 0)::INTEGER
           AS has_unresolved_ticket,
       avg(csat_score) AS avg_csat_score, (count(csat_score) = 0)::INTEGER AS avg_csat_score_missing
FROM $grid g LEFT JOIN $own_tickets e ON g.customer_id = e.customer_id AND dated < snapshot_date
GROUP BY g.customer_id, snapshot_date
