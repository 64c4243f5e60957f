SELECT (7 + row_number() OVER (ORDER BY place, value NULLS LAST))::INT AS slot,
    feature, value AS category, count(*) AS n
FROM $feature_names JOIN $training_values USING (feature)
WHERE NOT is_numeric
GROUP BY place, feature, value
