WITH scores AS (SELECT * FROM $usable_scores WHERE split IS NOT NULL),
points AS (
    SELECT model, split, p AS threshold, (sum(y) OVER w)::BIGINT AS tp, (sum(1 - y) OVER w)::BIGINT AS fp
    FROM scores WINDOW w AS (PARTITION BY model, split ORDER BY p DESC)
    UNION SELECT model, split, NULL, 0, 0 FROM scores
)
SELECT *, max(tp) OVER w AS positives, max(fp) OVER w AS negatives FROM points WINDOW w AS (PARTITION BY model, split)
