-- Every hit of the feed that has a session id, with the seconds since that session's previous hit arrived.
SELECT session_id, arrived_at, coalesce(event_action IN $goal_actions, false) AS is_goal,
    coalesce(arrived_at - lag(arrived_at) OVER (PARTITION BY session_id ORDER BY arrived_at), 0) AS silence
FROM hit_feed
WHERE session_id IS NOT NULL
