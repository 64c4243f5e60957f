-- The rows of `sessions` and `hits` by the status of their id.
WITH by_id AS (
    SELECT session_id, coalesce(s.n, 0) AS in_sessions, coalesce(h.n, 0) AS in_hits,
        CASE WHEN session_id IS NULL THEN 'null_id' WHEN h.n IS NULL THEN 'no_hits'
            WHEN s.n IS NULL THEN 'no_session' ELSE 'matched' END AS status
    FROM (SELECT session_id, count(*) AS n FROM sessions GROUP BY ALL) s
    FULL JOIN (SELECT session_id, count(*) AS n FROM hits GROUP BY ALL) h USING (session_id)
)
SELECT status,
    count(session_id) AS ids,
    count(session_id) FILTER (in_sessions > 1) AS repeated_ids,
    coalesce(sum(in_sessions), 0)::BIGINT AS session_rows,
    coalesce(sum(in_hits), 0)::BIGINT AS hit_rows,
    coalesce(max(in_hits) FILTER (session_id IS NOT NULL), 0) AS max_hits
FROM (VALUES ('matched'), ('no_hits'), ('no_session'), ('null_id')) AS statuses(status)
LEFT JOIN by_id USING (status)
GROUP BY status
