-- Every flagged row walks down every tree once as it is (changed = 0) and once per feature set to its median.
WITH places AS (
    SELECT term AS feature, param_value AS typical_value, row_number() OVER (ORDER BY term) AS place
    FROM bundle_parameters WHERE bundle = 'calibrated' AND component = 'median'
), inputs AS MATERIALIZED (
    SELECT customer_id, snapshot_date, p, list(x ORDER BY feature) AS xs
    FROM $filled_cells JOIN $monthly_scoring USING (customer_id, snapshot_date)
    WHERE bundle = 'calibrated' AND prediction = 1 GROUP BY ALL
), trees AS MATERIALIZED (
    SELECT floor(log2(max(node_no)))::INTEGER AS depth, list(node_no ORDER BY node_no) AS numbers,
           list(place ORDER BY node_no) AS asks, list(typical_value ORDER BY node_no) AS medians,
           list(cut ORDER BY node_no) AS cuts, list(leaf_value ORDER BY node_no) AS leaf_values
    FROM bundle_trees LEFT JOIN places USING (feature) WHERE bundle = 'calibrated' GROUP BY tree_no
), sums AS (
    SELECT customer_id, snapshot_date, changed, sum(leaf_values[list_reduce(
        range(depth),
        lambda i, _: coalesce(list_position(
            numbers, 2 * numbers[i] + if(if(asks[i] = changed, medians[i], xs[asks[i]]) <= cuts[i], 0, 1)), i),
        1
    )]) AS log_odds
    FROM inputs, trees, (SELECT place AS changed FROM places UNION ALL SELECT 0) GROUP BY ALL
), effects AS (
    SELECT customer_id, snapshot_date, other.changed AS place, round(own.log_odds - other.log_odds, 9) AS effect
    FROM sums own JOIN sums other USING (customer_id, snapshot_date) WHERE own.changed = 0
)
SELECT customer_id, snapshot_date,
       row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY effect DESC, feature)::INTEGER AS driver_rank,
       feature, xs[place] AS feature_value, typical_value, effect, p
FROM effects NATURAL JOIN places NATURAL JOIN inputs WHERE effect > 0 QUALIFY driver_rank <= 3
