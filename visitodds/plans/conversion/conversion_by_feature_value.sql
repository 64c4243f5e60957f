WITH counted AS (
    SELECT feature, value, count(*) AS sessions, count(*) FILTER (target = 1) AS conversions
    FROM $training_values
    GROUP BY ALL
)
SELECT *, conversions / sessions AS conversion_rate,
    conversion_rate / nullif(sum(conversions) OVER () / sum(sessions) OVER (), 0) AS lift
FROM counted
