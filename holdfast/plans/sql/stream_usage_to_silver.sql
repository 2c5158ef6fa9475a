SELECT DISTINCT *, date_trunc('month', event_date)::DATE AS month FROM churn_product_usage
