WITH lines AS (FROM session_csv_lines),
declared AS (
    SELECT 'visit_number' AS counter, [
        'session_id', 'client_id', 'visit_date', 'visit_time', 'visit_number', 'utm_source', 'utm_medium',
        'utm_campaign', 'utm_adcontent', 'device_category', 'device_os', 'device_brand',
        'device_screen_resolution', 'device_browser', 'geo_country', 'geo_city'
    ] AS names
)
FROM $judged_lines
