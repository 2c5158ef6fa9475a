SELECT e.* FROM $activity e JOIN churn_customers USING (customer_id) WHERE dated >= signup_date
