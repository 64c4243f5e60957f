WITH first_hits AS (
    SELECT session_id, min(arrived_at) AS hit_at, bool_or(is_goal) AS converted FROM $arriving_hits GROUP BY ALL
), first_rows AS (
    SELECT session_id, min(arrived_at) AS row_at FROM session_feed GROUP BY ALL
), waits AS (
    SELECT session_id, converted, row_at - hit_at AS waited FROM first_hits LEFT JOIN first_rows USING (session_id)
)
SELECT minutes AS wait_minutes, count(session_id) AS n_sessions,
    count(*) FILTER (waited > 60 * minutes) AS late_sessions,
    count(session_id) FILTER (waited IS NULL) AS rowless_sessions,
    count(*) FILTER (converted AND waited > 60 * minutes) AS lost_conversions
FROM $waiting_times LEFT JOIN waits ON true
GROUP BY minutes
