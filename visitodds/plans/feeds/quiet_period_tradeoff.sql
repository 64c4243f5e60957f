WITH hits AS (
    SELECT *, max(silence) OVER (PARTITION BY session_id ORDER BY arrived_at) AS longest FROM $arriving_hits
)
SELECT minutes AS quiet_minutes,
    count(DISTINCT session_id) AS n_sessions,
    count(DISTINCT session_id) FILTER (longest > 60 * minutes) AS cut_sessions,
    count(session_id) AS n_hits,
    count(*) FILTER (longest > 60 * minutes) AS late_hits,
    count(DISTINCT session_id) FILTER (is_goal) AS conversions,
    conversions - count(DISTINCT session_id) FILTER (is_goal AND longest <= 60 * minutes) AS missed_conversions
FROM $waiting_times LEFT JOIN hits ON true
GROUP BY minutes
