SELECT DISTINCT t.*, split
FROM feature_snapshots t LEFT JOIN $split_bounds ON snapshot_date BETWEEN start_date AND end_date
