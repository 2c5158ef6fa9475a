SELECT customer_id, snapshot_date, support_ticket_lag_1, support_ticket_rolling_sum_3m, support_ticket_rolling_std_6m,
       csat_rolling_mean_3m, csat_rolling_min_6m
FROM $window_features
