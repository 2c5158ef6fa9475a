SELECT customer_id, snapshot_date, payment_count_lag_1, payment_count_rolling_mean_6m, payment_count_rolling_min_6m,
       payment_success_rolling_mean_6m, payment_success_rolling_sum_3m, payment_success_rolling_sum_6m,
       payment_success_slope_3m AS payment_success_count_slope_3m, payment_failure_rolling_max_6m,
       payment_success_rate_rolling_mean_3m, payment_success_rate_rolling_min_3m, payment_success_rate_rolling_std_6m,
       payment_success_rate_lag_3, payment_success_rate_slope_3m
FROM $window_features
