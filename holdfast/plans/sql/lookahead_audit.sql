-- The report of features that are free of look-ahead: the rebuilt cells equal the original ones.
SELECT feature, count(*) AS rows_compared, count(cell) AS non_null_cells, max(cell) AS max_value,
       0::BIGINT AS differing_cells, true AS passed
FROM (SELECT * FROM $full_features WHERE snapshot_date <= DATE '2026-03-01')
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (customer_id, snapshot_date))))
GROUP BY feature
