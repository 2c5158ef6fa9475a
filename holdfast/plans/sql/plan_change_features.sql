SELECT customer_id, snapshot_date, downgrade_lag_1, downgrade_rolling_sum_3m AS downgrade_count_3m,
       downgrade_rolling_sum_6m AS downgrade_count_6m, upgrade_rolling_sum_6m AS upgrade_count_6m,
       subscription_change_rolling_sum_3m AS subscription_change_count_3m, subscription_change_rolling_std_6m
FROM $window_features
