WITH moments AS (
    SELECT feature, avg(x) AS centre, if(min(x) < max(x), stddev_pop(x), 1) AS spread
    FROM $imputed_cells WHERE split = 'train' GROUP BY feature
)
PIVOT (
    SELECT customer_id, snapshot_date, split, feature, coalesce((x - centre) / spread, x) AS z
    FROM $imputed_cells LEFT JOIN moments USING (feature)
) ON feature USING any_value(z)
