-- The rows of `hits` with what each says: whether it is a goal, its car and its valid date.
SELECT session_id, hit_number, event_action,
    coalesce(event_action IN $goal_actions, false) AS is_goal,
    nullif(regexp_extract(hit_page_path, '(?s)rental.example/cars/all/([^/]+)/([^/]+)', 1), '') AS brand,
    nullif(regexp_extract(hit_page_path, '(?s)rental.example/cars/all/([^/]+)/([^/]+)', 2), '') AS model,
    CASE WHEN regexp_full_match(hit_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND hit_date NOT LIKE '0000%'
        THEN try_cast(hit_date AS DATE) END AS hit_date
FROM hits
