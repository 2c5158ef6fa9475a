WITH counted AS (
    SELECT b.bundle, b.model, term AS feature, count(t.feature) AS splits, coalesce(sum(gain), 0) AS total_gain
    FROM (SELECT DISTINCT bundle, model FROM bundle_trees) b
    JOIN bundle_parameters p ON p.bundle = b.bundle AND component = 'median'
    LEFT JOIN bundle_trees t ON t.bundle = b.bundle AND t.model = b.model AND t.feature = term AND NOT is_leaf
    GROUP BY b.bundle, b.model, term
)
SELECT *, (row_number() OVER (PARTITION BY bundle, model ORDER BY splits DESC, feature))::INTEGER AS split_rank,
       (row_number() OVER (PARTITION BY bundle, model ORDER BY total_gain DESC, feature))::INTEGER AS gain_rank
FROM counted
