SELECT g.customer_id, snapshot_date, min(dated) AS next_activity_date
FROM $grid g LEFT JOIN $own_activity a ON g.customer_id = a.customer_id AND dated >= snapshot_date
GROUP BY ALL HAVING count(*) FILTER (dated <= snapshot_date + 29) = 0
