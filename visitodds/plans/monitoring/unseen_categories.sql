SELECT feature, value AS category, new_n AS n, new_n / (SELECT count(*) FROM new_sessions) AS share
FROM $values_on_both_sides JOIN $feature_names USING (feature)
WHERE training_n = 0 AND NOT is_numeric
