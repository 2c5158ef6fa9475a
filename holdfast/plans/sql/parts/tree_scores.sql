-- Every row walks down every tree of the registry. A tree is a set of lists, indexed alike, that starts at its root.
WITH inputs AS (
    SELECT bundle, customer_id, snapshot_date, list(x ORDER BY feature) AS xs FROM $filled_cells GROUP BY ALL
), places AS (
    SELECT bundle, term AS feature, row_number() OVER (PARTITION BY bundle ORDER BY term) AS place
    FROM bundle_parameters WHERE component = 'median'
), trees AS MATERIALIZED (
    SELECT bundle, model, floor(log2(max(node_no)))::INTEGER AS depth, list(node_no ORDER BY node_no) AS numbers,
           list(place ORDER BY node_no) AS asks, list(cut ORDER BY node_no) AS cuts,
           list(leaf_value ORDER BY node_no) AS leaf_values
    FROM bundle_trees LEFT JOIN places USING (bundle, feature) GROUP BY bundle, model, tree_no
), reached AS (
    SELECT bundle, model, customer_id, snapshot_date, leaf_values[list_reduce(
        range(depth),
        lambda i, _: coalesce(list_position(numbers, 2 * numbers[i] + if(xs[asks[i]] <= cuts[i], 0, 1)), i),
        1
    )] AS leaf_value
    FROM inputs JOIN trees USING (bundle)
)
SELECT bundle, model, customer_id, snapshot_date, 1 / (1 + exp(-sum(leaf_value))) AS score FROM reached GROUP BY ALL
