SELECT * FROM $base_history WHERE snapshot_date >= DATE '2023-08-01'
