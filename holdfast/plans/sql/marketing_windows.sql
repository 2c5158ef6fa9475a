SELECT g.customer_id, snapshot_date, count(dated) FILTER (opened) / nullif(count(dated), 0) AS open_rate_30d,
       (count(dated) FILTER (clicked) > 0)::INTEGER AS has_marketing_click_30d
FROM $grid g
LEFT JOIN $own_messages e ON g.customer_id = e.customer_id AND dated BETWEEN snapshot_date - 30 AND snapshot_date - 1
GROUP BY g.customer_id, snapshot_date
