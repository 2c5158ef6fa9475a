-- One row per distinct table row and column that is no key, label or closure date. x is the cell if it is finite.
SELECT customer_id, snapshot_date, split, churn_next_30d AS y, feature, cell, if(isfinite(cell), cell, NULL) AS x
FROM $feature_rows
UNPIVOT INCLUDE NULLS (
    cell FOR feature IN (COLUMNS(* EXCLUDE (customer_id, snapshot_date, churn_next_30d, closed_date, split)))
)
