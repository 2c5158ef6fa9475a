SELECT * FROM $life WHERE snapshot_date >= DATE '2023-08-01'
