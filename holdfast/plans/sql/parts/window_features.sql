-- All 22 transforms of all 17 variables. The variables get the prefix v_ so that one pattern selects them.
WITH history AS (
    SELECT customer_id, snapshot_date, COLUMNS(* EXCLUDE (customer_id, snapshot_date)) AS "v_\0" FROM $base_history
)
SELECT customer_id, snapshot_date, COLUMNS('^v_(.*)') AS "\1",
       lag(COLUMNS('^v_(.*)'), 1) OVER w AS "\1_lag_1",
       lag(COLUMNS('^v_(.*)'), 2) OVER w AS "\1_lag_2",
       lag(COLUMNS('^v_(.*)'), 3) OVER w AS "\1_lag_3",
       sum(COLUMNS('^v_(.*)')) OVER w1 AS "\1_rolling_sum_1m",
       sum(COLUMNS('^v_(.*)')) OVER w3 AS "\1_rolling_sum_3m",
       sum(COLUMNS('^v_(.*)')) OVER w6 AS "\1_rolling_sum_6m",
       avg(COLUMNS('^v_(.*)')) OVER w1 AS "\1_rolling_mean_1m",
       avg(COLUMNS('^v_(.*)')) OVER w3 AS "\1_rolling_mean_3m",
       avg(COLUMNS('^v_(.*)')) OVER w6 AS "\1_rolling_mean_6m",
       min(COLUMNS('^v_(.*)')) OVER w1 AS "\1_rolling_min_1m",
       min(COLUMNS('^v_(.*)')) OVER w3 AS "\1_rolling_min_3m",
       min(COLUMNS('^v_(.*)')) OVER w6 AS "\1_rolling_min_6m",
       max(COLUMNS('^v_(.*)')) OVER w1 AS "\1_rolling_max_1m",
       max(COLUMNS('^v_(.*)')) OVER w3 AS "\1_rolling_max_3m",
       max(COLUMNS('^v_(.*)')) OVER w6 AS "\1_rolling_max_6m",
       stddev_pop(COLUMNS('^v_(.*)')) OVER w1 AS "\1_rolling_std_1m",
       coalesce(stddev_samp(COLUMNS('^v_(.*)')) OVER w3, stddev_pop(COLUMNS('^v_(.*)')) OVER w3) AS "\1_rolling_std_3m",
       coalesce(stddev_samp(COLUMNS('^v_(.*)')) OVER w6, stddev_pop(COLUMNS('^v_(.*)')) OVER w6) AS "\1_rolling_std_6m",
       COLUMNS('^v_(.*)') - lag(COLUMNS('^v_(.*)')) OVER w AS "\1_change_1m",
       (COLUMNS('^v_(.*)') - lag(COLUMNS('^v_(.*)')) OVER w)
           / greatest(abs(lag(COLUMNS('^v_(.*)')) OVER w), 1e-6) AS "\1_pct_change_1m",
       (COLUMNS('^v_(.*)') - lag(COLUMNS('^v_(.*)'), 2) OVER w) / 2 AS "\1_slope_3m"
FROM history
WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date),
       w1 AS (PARTITION BY customer_id ORDER BY snapshot_date ROWS 0 PRECEDING),
       w3 AS (PARTITION BY customer_id ORDER BY snapshot_date ROWS 2 PRECEDING),
       w6 AS (PARTITION BY customer_id ORDER BY snapshot_date ROWS 5 PRECEDING)
QUALIFY snapshot_date >= DATE '2023-08-01'
