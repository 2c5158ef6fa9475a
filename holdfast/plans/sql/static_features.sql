SELECT customer_id, snapshot_date,
       if(birth_date <= snapshot_date, date_sub('year', birth_date, snapshot_date), NULL)::INTEGER AS age,
       gender, city, region, greatest(snapshot_date - signup_date, 0)::INTEGER AS customer_tenure
FROM $grid
