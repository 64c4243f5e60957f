WITH shares AS (
    SELECT *,
        (training_n + 0.5) / (sum(training_n) OVER bins + 0.5 * count(*) OVER bins) AS training_share,
        (new_n + 0.5) / (sum(new_n) OVER bins + 0.5 * count(*) OVER bins) AS new_share
    FROM $values_on_both_sides
    WINDOW bins AS (PARTITION BY feature)
)
SELECT feature, count(new_n) AS bins,
    coalesce(sum((new_share - training_share) * ln(new_share / training_share)), 0) AS psi,
    coalesce(sum(new_n) FILTER (training_n = 0), 0)::BIGINT AS unseen_rows
FROM $feature_names LEFT JOIN shares USING (feature)
GROUP BY feature
