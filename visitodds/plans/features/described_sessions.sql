-- The rows of `sessions` with the features that need no learned state.
WITH parsed AS (
    SELECT * REPLACE (
        coalesce(utm_source, '(none)') AS utm_source,
        coalesce(utm_medium, '(none)') AS utm_medium,
        coalesce(utm_campaign, '(none)') AS utm_campaign,
        coalesce(utm_adcontent, '(none)') AS utm_adcontent,
        CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND visit_date NOT LIKE '0000%'
            THEN try_cast(visit_date AS DATE) END AS visit_date
    ),
    CASE WHEN regexp_full_match(visit_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
        THEN try_cast(string_split(visit_time, ':') AS INT[]) END AS clock,
    CASE WHEN regexp_full_match(device_screen_resolution, ' *[+-]?[0-9]+ *x *[+-]?[0-9]+ *')
        THEN try_cast(string_split(device_screen_resolution, 'x') AS BIGINT[]) END AS sides
    FROM sessions
)
SELECT * EXCLUDE (clock, sides),
    CASE WHEN device_os IS NOT NULL THEN device_os
        WHEN device_brand = 'Apple' THEN if(device_category = 'desktop', 'Macintosh', 'iOS')
        WHEN device_category IS DISTINCT FROM 'desktop' AND device_brand IN (
            -- Makers of Android phones and tablets.
            'Samsung', 'Xiaomi', 'Huawei', 'Realme', 'OPPO', 'Vivo', 'OnePlus', 'Asus', 'Nokia', 'Sony', 'ZTE',
            'Google', 'Meizu'
        ) THEN 'Android'
        ELSE '(not set)' END AS device_os_new,
    try_cast(sides[1]::HUGEINT * sides[2] AS BIGINT) AS pixels,
    CASE WHEN pixels IS NULL THEN 'unknown' WHEN pixels < 384000 THEN 'low'
        WHEN pixels < 2073600 THEN 'medium' ELSE 'high' END AS resolution_class,
    CASE WHEN clock[1] < 24 AND clock[2] < 60 AND clock[3] < 60 THEN clock[1] END AS visit_hour,
    month(visit_date)::INT AS visit_date_month,
    (isodow(visit_date) - 1)::INT AS visit_date_dayofweek,
    day(visit_date)::INT AS visit_date_day
FROM parsed
