-- How many training rows and new rows have each value of each feature.
WITH feature_rows AS $relearned_features
SELECT feature, value, count(*) FILTER (side = 'training') AS training_n, count(*) FILTER (side = 'new') AS new_n
FROM (
    SELECT 'training' AS side, feature, value FROM $training_values
    UNION ALL
    SELECT 'new', feature, value FROM $feature_values
)
GROUP BY ALL
