WITH last_lines AS (
    FROM $load_sessions_csv
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * EXCLUDE (utm_keyword, device_model) FROM new_sessions ANTI JOIN last_lines USING (session_id)
UNION ALL BY NAME
FROM last_lines
