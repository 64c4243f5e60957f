WITH judged AS (
    SELECT segment, target,
        1 / (1 + exp(-(intercept + list_sum(list_filter(contributions, lambda c, i: names[i] != segment))))) AS score
    FROM (SELECT *, unnest(names || ['nothing']) AS segment FROM $new_scores)
), left_out AS $rank_sum_auc
SELECT feature, (SELECT roc_auc FROM left_out WHERE segment = 'nothing') AS full_auc, roc_auc AS ablated_auc
FROM $feature_names LEFT JOIN left_out ON segment = feature
