SELECT model, max(roc_auc) FILTER (split = 'train') AS train_auc,
       max(roc_auc) FILTER (split = 'validation') AS validation_auc, max(roc_auc) FILTER (split = 'test') AS test_auc,
       train_auc - validation_auc AS validation_gap, train_auc - test_auc AS test_gap,
       CASE WHEN test_auc > 0.99 THEN 'severe' WHEN test_auc > 0.95 THEN 'review' WHEN test_auc > 0.80 THEN 'normal'
            ELSE 'weak' END AS leakage_status,
       CASE leakage_status WHEN 'severe' THEN 'stop' WHEN 'review' THEN 'inspect_features' WHEN 'normal' THEN 'proceed'
            ELSE 'add_features' END AS action,
       CASE WHEN abs(test_gap) < 0.02 AND train_auc > 0.99 THEN 'leakage' WHEN abs(test_gap) > 0.05 THEN 'overfit'
            ELSE 'stable' END AS gap_verdict
FROM $split_evaluation GROUP BY model HAVING count(roc_auc) = 3
