-- The rows of `unscored` with their contributions, listed by feature name, and probability under `weights`.
WITH feature_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM unscored),
by_feature AS (
    SELECT row_id, v.feature,
        coalesce(sum(weight * CASE
            WHEN is_numeric THEN (coalesce(try_cast(value AS DOUBLE), fill_value) - center) / if(scale = 0, 1, scale)
            ELSE 1 END), 0) AS contribution
    FROM $feature_values v
    JOIN $feature_names USING (feature)
    LEFT JOIN weights ON weights.feature = v.feature AND (is_numeric OR category IS NOT DISTINCT FROM value)
    GROUP BY ALL
), by_row AS (
    SELECT row_id, list(feature ORDER BY feature) AS names, list(contribution ORDER BY feature) AS contributions
    FROM by_feature
    GROUP BY row_id
), with_intercept AS (
    SELECT *, (SELECT coalesce(sum(weight), 0) FROM weights WHERE feature = 'intercept') AS intercept
    FROM feature_rows JOIN by_row USING (row_id)
)
SELECT *,
    1 / (1 + exp(-(intercept + list_sum(contributions)))) AS probability_of_1,
    (probability_of_1 > 0.5)::INT AS prediction
FROM with_intercept
