SELECT model, snapshot_date,
       CASE WHEN p IS NULL THEN 'unscored' WHEN p >= 0.5 THEN 'high' WHEN p >= 0.24 THEN 'medium'
            ELSE 'low' END AS segment,
       count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY model, snapshot_date) AS share,
       avg(p) AS mean_p, count(y) AS labelled, avg(y) AS churn_rate
FROM $checked_scores GROUP BY model, snapshot_date, segment
