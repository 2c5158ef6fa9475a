SELECT * EXCLUDE (churn_next_30d, age, gender, city, region, customer_tenure) FROM $reduced_dataset_build
