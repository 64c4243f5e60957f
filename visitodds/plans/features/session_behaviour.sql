WITH hits AS (FROM train_hits)
SELECT session_id, is_car_page, hit_range, brand, model, n_unique_cars FROM $hit_rollup
