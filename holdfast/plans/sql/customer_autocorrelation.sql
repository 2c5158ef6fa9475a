WITH centred AS (
    SELECT customer_id, metric, month, x - avg(x) OVER w AS d, (count(*) OVER w)::INTEGER AS n_months,
           var_pop(x) OVER w * count(*) OVER w AS squares
    FROM $customer_months WINDOW w AS (PARTITION BY customer_id, metric) QUALIFY min(x) OVER w < max(x) OVER w
)
SELECT customer_id, metric, date_diff('month', a.month, b.month)::INTEGER AS lag, a.n_months,
       sum(a.d * b.d) / max(a.squares) AS acf
FROM centred a JOIN centred b USING (customer_id, metric)
WHERE date_diff('month', a.month, b.month) BETWEEN 1 AND 12 GROUP BY ALL
