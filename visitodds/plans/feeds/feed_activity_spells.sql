WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (silence > 1800) OVER (PARTITION BY session_id ORDER BY arrived_at) AS spell
    FROM $arriving_hits
)
SELECT session_id, spell, min(arrived_at) AS first_at, max(arrived_at) AS last_at,
    count(*) AS n_hits, count(*) FILTER (is_goal) AS goal_hits
FROM numbered
GROUP BY session_id, spell
