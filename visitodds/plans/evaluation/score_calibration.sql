SELECT least(floor(10 * probability_of_1), 9)::INT AS bin,
    count(*) AS n,
    count(*) FILTER (target = 1) AS positives,
    avg(probability_of_1) AS mean_probability,
    positives / n AS conversion_rate,
    avg(pow(probability_of_1 - target, 2)) AS brier_score
FROM $new_scores
WHERE target IS NOT NULL
GROUP BY bin
