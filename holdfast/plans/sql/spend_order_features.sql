SELECT customer_id, snapshot_date, spend_lag_1, spend_lag_2, spend_lag_3, spend_rolling_mean_3m, spend_rolling_mean_6m,
       spend_rolling_std_3m, spend_rolling_min_3m, spend_change_1m, spend_pct_change_1m, spend_slope_3m,
       orders_lag_1, orders_lag_2, orders_lag_3, orders_rolling_mean_3m, orders_rolling_mean_6m, orders_pct_change_1m,
       completed_orders_lag_1, completed_orders_lag_2, completed_orders_lag_3, completed_orders_rolling_mean_3m,
       completed_orders_rolling_std_6m
FROM $window_features
