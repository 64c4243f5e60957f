WITH outcomes AS (
    SELECT session_id,
        (count(*) FILTER (is_goal) > 0)::INT AS target,
        min(hit_number) FILTER (is_goal) AS first_goal
    FROM (SELECT *, event_action IN $goal_actions AS is_goal FROM train_hits)
    WHERE session_id IS NOT NULL
    GROUP BY session_id
), hits AS (
    SELECT train_hits.* FROM train_hits JOIN outcomes USING (session_id) WHERE target = 0 OR hit_number < first_goal
)
SELECT session_id, outcomes.target,
    coalesce(n_hits, 0) AS used_hits,
    coalesce(is_car_page, 0) AS is_car_page,
    hit_range,
    coalesce(brand, '(not set)') AS brand,
    coalesce(model, '(not set)') AS model,
    coalesce(n_unique_cars, 0) AS n_unique_cars
FROM outcomes LEFT JOIN $hit_rollup USING (session_id)
