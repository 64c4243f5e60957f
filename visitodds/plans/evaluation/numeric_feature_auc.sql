WITH judged AS (SELECT feature AS segment, try_cast(value AS BIGINT) AS score, target FROM $training_values)
SELECT feature, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, roc_auc
FROM $feature_names LEFT JOIN $rank_sum_auc ON segment = feature
WHERE is_numeric
