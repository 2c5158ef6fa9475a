WITH months AS (
    SELECT model, snapshot_date, count(p) AS valid, count(*) - count(p) AS invalid, avg(p) AS mean_p,
           list(if(p = 1, 9, floor(10 * p))) AS bins,
           count(*) FILTER (y = 1 AND p >= 0.24) AS tp, count(*) FILTER (y = 0 AND p >= 0.24) AS fp,
           count(*) FILTER (y = 0 AND p < 0.24) AS tn, count(*) FILTER (y = 1 AND p < 0.24) AS fn,
           avg((p - y) ^ 2) AS brier
    FROM $checked_scores GROUP BY ALL
)
SELECT * EXCLUDE (bins), [len([bin FOR bin IN bins IF bin = b]) FOR b IN range(10)] AS histogram FROM months
