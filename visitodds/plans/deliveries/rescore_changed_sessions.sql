WITH sessions AS $upsert_session_deliveries,
hits AS (FROM new_hits UNION ALL BY NAME FROM $load_hits_csv)
SELECT session_id, client_id, prediction, probability_of_1,
    file_name IS NOT NULL
        OR EXISTS (FROM hits WHERE hits.session_id = scores.session_id AND hits.file_name IS NOT NULL) AS rescored
FROM $saved_scores scores
