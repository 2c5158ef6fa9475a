WITH counted AS (
    SELECT model, step, threshold,
           count(*) FILTER (y = 1 AND p >= threshold) AS tp, count(*) FILTER (y = 0 AND p >= threshold) AS fp,
           count(*) FILTER (y = 0 AND p < threshold) AS tn, count(*) FILTER (y = 1 AND p < threshold) AS fn,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM $usable_scores,
         (SELECT (range + 1)::INTEGER AS step, 0.01::DOUBLE * range + 0.01::DOUBLE AS threshold FROM range(99))
    WHERE split = 'validation' GROUP BY model, step, threshold
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, step) = 1 AS is_best FROM counted
