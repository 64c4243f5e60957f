WITH placed AS (
    SELECT target, 1 + 10 * (rank() OVER (ORDER BY round(probability_of_1, 9) DESC) - 1) // count(*) OVER () AS decile
    FROM $new_scores
    WHERE target IS NOT NULL
), deciles AS (
    SELECT decile::INT AS decile, count(*) AS n, count(*) FILTER (target = 1) AS positives FROM placed GROUP BY ALL
)
SELECT *,
    positives / n / nullif(sum(positives) OVER () / sum(n) OVER (), 0) AS lift,
    sum(positives) OVER (ORDER BY decile) / nullif(sum(positives) OVER (), 0) AS captured_share
FROM deciles
