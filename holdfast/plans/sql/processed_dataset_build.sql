-- A text's code is its position among the sorted distinct values of its source column.
WITH known AS (
    SELECT list_sort(list(DISTINCT gender)) AS genders, list_sort(list(DISTINCT region)) AS regions,
           list_sort(list(DISTINCT if(city = 'HaNoi', 'Ha Noi', city))) AS cities,
           (SELECT list_sort(list(DISTINCT plan_tier)) FROM churn_subscriptions) AS tiers
    FROM churn_customers
), account AS (
    SELECT customer_id, snapshot_date, age, customer_tenure AS tenure_days, is_paid_tier, auto_renew,
           list_position(genders, coalesce(gender, chr(0))) - 1 AS gender,
           list_position(cities, coalesce(city, chr(0))) - 1 AS city,
           list_position(regions, coalesce(region, chr(0))) - 1 AS region,
           list_position(tiers, coalesce(subscription_tier, chr(0))) - 1 AS subscription_tier
    FROM $static_features NATURAL JOIN $plan_at_snapshot, known
)
SELECT * FROM (SELECT customer_id, snapshot_date, churn_next_30d FROM $churn_labels)
NATURAL JOIN $activity_recency NATURAL JOIN $active_day_windows NATURAL JOIN $usage_session_windows
NATURAL JOIN $order_windows NATURAL JOIN $payment_reliability NATURAL JOIN account
NATURAL JOIN $support_state NATURAL JOIN $marketing_windows
