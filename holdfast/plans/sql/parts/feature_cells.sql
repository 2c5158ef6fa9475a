SELECT * FROM $candidate_cells WHERE feature NOT IN ('tickets_closed_90d', 'future_orders', 'usage_future')
