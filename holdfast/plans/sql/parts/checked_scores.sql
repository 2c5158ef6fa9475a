-- Distinct log rows in which invalid scores and labels are null.
SELECT DISTINCT customer_id, snapshot_date, model, if(p BETWEEN 0 AND 1 AND NOT isnan(p), p, NULL) AS p,
       if(y IN (0, 1), y, NULL) AS y
FROM model_scores
