SELECT g.customer_id, snapshot_date, subscription_id, plan_tier AS subscription_tier,
       if(plan_tier IN ('Plus', 'Pro'), 1, 0) AS is_paid_tier, auto_renew::INTEGER AS auto_renew
FROM $grid g LEFT JOIN $own_plans p ON g.customer_id = p.customer_id AND start_date < snapshot_date
QUALIFY row_number() OVER (PARTITION BY g.customer_id, snapshot_date ORDER BY start_date DESC, subscription_id DESC) = 1
