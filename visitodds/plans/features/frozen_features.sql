-- Every row of `sessions` with its behaviour from `hits`, under the given `lists` and the one row of `limits`.
SELECT s.* REPLACE (if(visit_number > visit_cap, visit_cap, visit_number) AS visit_number),
    target, is_car_page,
    if(hit_range > range_cap, range_cap, hit_range) AS hit_range,
    coalesce(brand, '(not set)') AS brand,
    coalesce(model, '(not set)') AS model,
    coalesce(n_unique_cars, 0) AS n_unique_cars
FROM $bucketed_sessions s
LEFT JOIN $hit_rollup USING (session_id), (
    SELECT try_cast(trunc(visit_number_threshold) + 1 AS BIGINT) AS visit_cap,
        try_cast(trunc(hit_range_threshold) + 1 AS BIGINT) AS range_cap
    FROM limits
)
