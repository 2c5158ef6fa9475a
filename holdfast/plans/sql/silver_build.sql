SELECT table_name, date_trunc('month', dated)::DATE AS month, count(*) AS raw_rows, count(DISTINCT id) AS stored_rows,
       count(*) - count(DISTINCT id) AS repeats_removed, count(DISTINCT customer_id) AS customers
FROM $all_rows GROUP BY ALL
