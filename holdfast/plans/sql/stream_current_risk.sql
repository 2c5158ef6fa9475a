SELECT customer_id, max(snapshot_date) AS snapshot_date, arg_max(p, snapshot_date) AS p,
       arg_max(prediction, snapshot_date) AS prediction, count(*) AS snapshots_scored,
       sum(prediction)::BIGINT AS times_flagged
FROM $monthly_scoring GROUP BY customer_id
