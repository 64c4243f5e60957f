WITH arrivals AS (
    SELECT 'session_feed' AS feed, arrived_at,
        row_number() OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (record_id, arrived_at))) ORDER BY arrived_at) AS sending
    FROM session_feed
    UNION ALL
    SELECT 'hit_feed', arrived_at,
        row_number() OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (record_id, arrived_at))) ORDER BY arrived_at)
    FROM hit_feed
), timed AS (
    SELECT *, count(*) OVER (PARTITION BY feed, arrived_at) AS in_second,
        nullif(arrived_at - lag(arrived_at) OVER (PARTITION BY feed ORDER BY arrived_at), 0) AS silence
    FROM arrivals
)
SELECT feed, floor(arrived_at / 3600)::BIGINT * 3600 AS hour_start, count(*) AS n_rows,
    count(*) FILTER (sending > 1) AS resent_rows, max(in_second) AS peak_rows, max(silence) AS longest_silence
FROM timed
GROUP BY ALL
