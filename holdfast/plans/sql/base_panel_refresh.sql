WITH first_run AS (
    WITH churn_product_usage AS (FROM main.churn_product_usage WHERE loaded_at < '2026-07-02'),
         churn_orders AS (FROM main.churn_orders WHERE loaded_at < '2026-07-02'),
         churn_payments AS (FROM main.churn_payments WHERE loaded_at < '2026-07-02'),
         churn_support_tickets AS (FROM main.churn_support_tickets WHERE loaded_at < '2026-07-02'),
         churn_marketing_interactions AS (FROM main.churn_marketing_interactions WHERE loaded_at < '2026-07-02'),
         churn_subscriptions AS (FROM main.churn_subscriptions WHERE loaded_at < '2026-07-02')
    SELECT customer_id, snapshot_date, panel AS stored
    FROM $monthly_base_panel panel WHERE snapshot_date <= '2026-07-01'
)
SELECT panel.*, CASE WHEN stored IS NULL THEN 'inserted' WHEN stored IS DISTINCT FROM panel THEN 'updated'
                     ELSE 'kept' END AS change
FROM $monthly_base_panel panel LEFT JOIN first_run USING (customer_id, snapshot_date)
