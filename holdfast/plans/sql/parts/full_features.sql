SELECT * FROM $window_features JOIN $recency_features USING (customer_id, snapshot_date)
