SELECT kind, file_name, refused,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (loaded) AS loaded_lines,
    data_lines - loaded_lines AS quarantined_lines,
    count(*) FILTER (loaded AND is_short) AS short_lines,
    count(*) FILTER (loaded AND record['session_id'] IS NULL) AS null_ids,
    count(*) FILTER (loaded AND counter_text IS NOT NULL AND number IS NULL) AS bad_numbers
FROM (SELECT 'sessions' AS kind, * FROM $judged_session_lines UNION ALL SELECT 'hits', * FROM $judged_hit_lines)
GROUP BY kind, file_name, refused
