-- The rows of `unencoded` under the scaling and the one-hot layout of the training table.
WITH feature_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM unencoded),
layout AS $one_hot_categories,
entries AS (
    SELECT row_id, session_id, target, v.feature, slot,
        (coalesce(try_cast(value AS DOUBLE), fill_value) - median) / scale AS scaled
    FROM $feature_values v
    LEFT JOIN $robust_scaler_statistics s ON s.feature = v.feature
    LEFT JOIN layout ON layout.feature = v.feature AND category IS NOT DISTINCT FROM value
)
SELECT session_id, target, (SELECT 8 + count(*) FROM layout)::INT AS width,
    max(scaled) FILTER (feature = 'visit_number') AS visit_number_scaled,
    max(scaled) FILTER (feature = 'visit_hour') AS visit_hour_scaled,
    max(scaled) FILTER (feature = 'visit_date_month') AS visit_date_month_scaled,
    max(scaled) FILTER (feature = 'visit_date_dayofweek') AS visit_date_dayofweek_scaled,
    max(scaled) FILTER (feature = 'visit_date_day') AS visit_date_day_scaled,
    max(scaled) FILTER (feature = 'is_car_page') AS is_car_page_scaled,
    max(scaled) FILTER (feature = 'hit_range') AS hit_range_scaled,
    max(scaled) FILTER (feature = 'n_unique_cars') AS n_unique_cars_scaled,
    max(slot) FILTER (feature = 'utm_source') AS utm_source_slot,
    max(slot) FILTER (feature = 'utm_medium') AS utm_medium_slot,
    max(slot) FILTER (feature = 'utm_campaign') AS utm_campaign_slot,
    max(slot) FILTER (feature = 'utm_adcontent') AS utm_adcontent_slot,
    max(slot) FILTER (feature = 'device_category') AS device_category_slot,
    max(slot) FILTER (feature = 'device_browser') AS device_browser_slot,
    max(slot) FILTER (feature = 'device_brand_new') AS device_brand_new_slot,
    max(slot) FILTER (feature = 'device_os_new') AS device_os_new_slot,
    max(slot) FILTER (feature = 'resolution_class') AS resolution_class_slot,
    max(slot) FILTER (feature = 'geo_country_new') AS geo_country_new_slot,
    max(slot) FILTER (feature = 'geo_city_new') AS geo_city_new_slot,
    max(slot) FILTER (feature = 'brand') AS brand_slot,
    max(slot) FILTER (feature = 'model') AS model_slot
FROM entries
GROUP BY row_id, session_id, target
