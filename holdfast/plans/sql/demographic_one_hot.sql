WITH cells AS (
    SELECT customer_id, snapshot_date, unnest([1, 2, 3]) AS column_no, unnest([gender, city, region]) AS category
    FROM $grid WHERE snapshot_date BETWEEN DATE '2024-09-01' AND DATE '2026-06-01'
), indicators AS (
    SELECT *, (row_number() OVER (ORDER BY column_no, category NULLS LAST) - 1)::INTEGER AS indicator
    FROM (SELECT DISTINCT column_no, category FROM cells WHERE snapshot_date <= DATE '2025-08-01')
)
SELECT customer_id, snapshot_date, (SELECT count(*) FROM indicators)::INTEGER AS width,
       coalesce(list(indicator ORDER BY indicator) FILTER (indicator IS NOT NULL), []) AS ones
FROM cells c LEFT JOIN indicators i ON c.column_no = i.column_no AND c.category IS NOT DISTINCT FROM i.category
GROUP BY customer_id, snapshot_date
