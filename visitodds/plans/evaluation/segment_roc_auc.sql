WITH feature_rows AS $new_scores,
judged AS (
    SELECT {'feature': feature, 'value': value} AS segment, probability_of_1 AS score, target
    FROM $feature_values JOIN $feature_names USING (feature)
    WHERE NOT is_numeric
)
SELECT unnest(segment), n, positives, mean_score AS mean_probability, roc_auc FROM $rank_sum_auc
