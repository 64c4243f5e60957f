WITH hits AS (FROM train_hits)
SELECT session_id, client_id, visit_number, target, is_car_page, hit_range, brand, model, n_unique_cars
FROM train_sessions JOIN $hit_rollup USING (session_id)
