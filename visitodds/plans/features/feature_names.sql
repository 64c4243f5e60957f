-- The 21 features in the order of the feature vector.
SELECT feature, place, place <= 8 AS is_numeric
FROM unnest([
    'visit_number', 'visit_hour', 'visit_date_month', 'visit_date_dayofweek', 'visit_date_day',
    'is_car_page', 'hit_range', 'n_unique_cars',
    'utm_source', 'utm_medium', 'utm_campaign', 'utm_adcontent', 'device_category', 'device_browser',
    'device_brand_new', 'device_os_new', 'resolution_class', 'geo_country_new', 'geo_city_new', 'brand', 'model'
]) WITH ORDINALITY AS listed(feature, place)
