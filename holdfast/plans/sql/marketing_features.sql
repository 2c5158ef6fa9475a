SELECT customer_id, snapshot_date, marketing_interaction_lag_1, marketing_interaction_rolling_mean_6m,
       marketing_interaction_rolling_std_3m, marketing_interaction_slope_3m, marketing_click_rate_rolling_mean_3m,
       marketing_click_rate_rolling_mean_6m, marketing_click_rate_rolling_min_6m
FROM $window_features
