WITH goals AS (
    SELECT session_id, event_action,
        count(DISTINCT event_action) OVER (PARTITION BY session_id) AS kinds,
        row_number() OVER (PARTITION BY session_id ORDER BY hit_number NULLS LAST, event_action) AS position
    FROM train_hits
    WHERE session_id IS NOT NULL AND event_action IN $goal_actions
)
SELECT event_action,
    count(session_id) AS hits,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (kinds = 1) AS sole_sessions,
    count(*) FILTER (position = 1) AS first_sessions
FROM $goal_actions LEFT JOIN goals USING (event_action)
GROUP BY event_action
