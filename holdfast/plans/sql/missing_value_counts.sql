SELECT coalesce(split, 'none') AS split, feature, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS null_values,
       count(*) FILTER (isnan(cell)) AS nan_values, count(*) FILTER (isinf(cell)) AS infinite_values,
       (count(*) - count(x)) / count(*) AS missing_share
FROM $feature_cells GROUP BY ALL
