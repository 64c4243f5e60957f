SELECT file_name, line_no,
    record['session_id'] AS session_id,
    record['client_id'] AS client_id,
    record['visit_date'] AS visit_date,
    record['visit_time'] AS visit_time,
    number AS visit_number,
    record['utm_source'] AS utm_source,
    record['utm_medium'] AS utm_medium,
    record['utm_campaign'] AS utm_campaign,
    record['utm_adcontent'] AS utm_adcontent,
    record['device_category'] AS device_category,
    record['device_os'] AS device_os,
    record['device_brand'] AS device_brand,
    record['device_screen_resolution'] AS device_screen_resolution,
    record['device_browser'] AS device_browser,
    record['geo_country'] AS geo_country,
    record['geo_city'] AS geo_city
FROM $judged_session_lines
WHERE loaded
