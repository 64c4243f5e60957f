WITH sessions AS $load_sessions_csv, hits AS $load_hits_csv
SELECT file_name, line_no, session_id, client_id, prediction, probability_of_1 FROM $saved_scores
