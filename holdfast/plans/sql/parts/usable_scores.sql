SELECT DISTINCT t.*, split
FROM model_scores t LEFT JOIN $split_bounds ON snapshot_date BETWEEN start_date AND end_date
WHERE y IN (0, 1) AND p BETWEEN 0 AND 1 AND NOT isnan(p)
