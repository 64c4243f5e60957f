WITH sessions AS (FROM new_sessions), hits AS (FROM new_hits)
SELECT session_id, client_id,
    visit_number, utm_source, utm_medium, utm_campaign, utm_adcontent, device_category, device_browser,
    device_brand_new, device_os_new, resolution_class, visit_hour, visit_date_month, visit_date_dayofweek,
    visit_date_day, geo_country_new, geo_city_new, is_car_page, hit_range, brand, model, n_unique_cars
FROM $saved_features
