SELECT feature, count(value) AS n,
    coalesce(min(value::DOUBLE), 0) AS fill_value,
    coalesce(quantile_cont(value::DOUBLE, 0.25), 0) AS q1,
    coalesce(quantile_cont(value::DOUBLE, 0.5), 0) AS median,
    coalesce(quantile_cont(value::DOUBLE, 0.75), 0) AS q3,
    if(q3 = q1, 1, q3 - q1) AS scale
FROM $feature_names LEFT JOIN $training_values USING (feature)
WHERE is_numeric
GROUP BY feature
