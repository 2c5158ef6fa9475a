WITH pairs AS (SELECT *, lag(x) OVER (PARTITION BY customer_id, metric ORDER BY month) AS earlier FROM $customer_months)
SELECT customer_id, metric, count(*)::INTEGER AS n_months,
       if(min(earlier) = max(earlier), 0, regr_slope(x, earlier)) AS slope,
       if(min(earlier) = max(earlier), regr_avgy(x, earlier), regr_intercept(x, earlier)) AS intercept,
       (max(month) + INTERVAL 1 MONTH)::DATE AS forecast_month, intercept + slope * arg_max(x, month) AS forecast
FROM pairs GROUP BY customer_id, metric HAVING count(*) >= 4
