SELECT usage_id, u.customer_id, event_date, subscription_id, plan_tier,
       (event_date - start_date)::INTEGER AS days_on_plan
FROM churn_product_usage u LEFT JOIN churn_subscriptions p ON u.customer_id = p.customer_id AND start_date < event_date
QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY start_date DESC, subscription_id DESC) = 1
