WITH sessions AS (FROM train_sessions), hits AS (FROM train_hits)
SELECT visit_date,
    count(*) AS sessions,
    count(*) FILTER (is_car_page IS NULL) AS without_hits,
    count(*) FILTER (is_car_page = 1) AS car_sessions,
    count(*) FILTER (geo_city_new = 'other') AS other_city,
    coalesce(sum(hit_range), 0)::BIGINT AS hit_range_sum
FROM $saved_features
GROUP BY visit_date
