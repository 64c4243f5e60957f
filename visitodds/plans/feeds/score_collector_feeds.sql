WITH sessions AS (
    SELECT * EXCLUDE (record_id, arrived_at) FROM session_feed
    QUALIFY session_id IS NULL
        OR row_number() OVER (PARTITION BY session_id ORDER BY arrived_at DESC, record_id DESC) = 1
), hits AS (FROM hit_feed)
SELECT session_id, client_id, prediction, probability_of_1 FROM $saved_scores
