SELECT customer_id, snapshot_date, usage_lag_1, usage_lag_2, usage_lag_3, usage_rolling_mean_3m, usage_rolling_mean_6m,
       usage_rolling_std_3m, usage_pct_change_1m, active_days_lag_1, active_days_lag_2, active_days_lag_3,
       active_days_rolling_mean_3m, active_days_rolling_mean_6m, active_days_rolling_min_3m, active_days_slope_3m
FROM $window_features
