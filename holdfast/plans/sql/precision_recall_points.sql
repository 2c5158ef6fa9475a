SELECT model, split, tp, fp, threshold, if(threshold IS NULL, 1, tp / (tp + fp)) AS "precision",
       tp / positives AS recall, positives / (positives + negatives) AS base_rate
FROM $curve_points WHERE positives > 0
