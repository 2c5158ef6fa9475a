SELECT model, split, tp, fp, threshold, fp / negatives AS fpr, tp / positives AS tpr
FROM $curve_points WHERE positives > 0 AND negatives > 0
