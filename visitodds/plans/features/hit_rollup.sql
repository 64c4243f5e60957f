-- Label and behaviour of each session in `hits`.
SELECT session_id,
    count(*) AS n_hits,
    max(is_goal)::INT AS target,
    max(brand IS NOT NULL)::INT AS is_car_page,
    try_cast(max(hit_number)::HUGEINT - min(hit_number) AS BIGINT) AS hit_range,
    coalesce(max(brand) FILTER (from_the_end = 1), '(not set)') AS brand,
    coalesce(max(model) FILTER (from_the_end = 1), '(not set)') AS model,
    count(DISTINCT brand || ' ' || model) AS n_unique_cars
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY session_id ORDER BY brand IS NULL, hit_number DESC NULLS FIRST, brand DESC, model DESC
    ) AS from_the_end
    FROM $described_hits
    WHERE session_id IS NOT NULL
)
GROUP BY session_id
