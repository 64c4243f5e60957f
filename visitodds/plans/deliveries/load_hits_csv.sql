SELECT file_name, line_no,
    record['session_id'] AS session_id,
    record['hit_date'] AS hit_date,
    number AS hit_number,
    record['hit_type'] AS hit_type,
    record['hit_page_path'] AS hit_page_path,
    record['event_category'] AS event_category,
    record['event_action'] AS event_action
FROM $judged_hit_lines
WHERE loaded
