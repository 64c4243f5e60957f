WITH lines AS (FROM hit_csv_lines),
declared AS (
    SELECT 'hit_number' AS counter, [
        'session_id', 'hit_date', 'hit_number', 'hit_type', 'hit_page_path', 'event_category', 'event_action'
    ] AS names
)
FROM $judged_lines
