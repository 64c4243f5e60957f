-- One row per row of `feature_rows` and feature, with the value as text.
FROM (
    SELECT * EXCLUDE (
        visit_number, utm_source, utm_medium, utm_campaign, utm_adcontent, device_category, device_browser,
        device_brand_new, device_os_new, resolution_class, visit_hour, visit_date_month, visit_date_dayofweek,
        visit_date_day, geo_country_new, geo_city_new, is_car_page, hit_range, brand, model, n_unique_cars
    ), COLUMNS(
        'visit_(number|hour|date_)|utm_|device_(category|browser)|_new|resolution_class|is_car_page|hit_range'
        || '|^brand|^model|n_unique_cars'
    )::VARCHAR
    FROM feature_rows
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    visit_number, utm_source, utm_medium, utm_campaign, utm_adcontent, device_category, device_browser,
    device_brand_new, device_os_new, resolution_class, visit_hour, visit_date_month, visit_date_dayofweek,
    visit_date_day, geo_country_new, geo_city_new, is_car_page, hit_range, brand, model, n_unique_cars
))
