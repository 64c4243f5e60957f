-- The described rows of `sessions`, with the values that `lists` lacks replaced.
SELECT * REPLACE (
    if(utm_source IN (SELECT value FROM lists WHERE column_name = 'utm_source'), utm_source, 'other')
        AS utm_source,
    if(utm_medium IN (SELECT value FROM lists WHERE column_name = 'utm_medium'), utm_medium, 'other')
        AS utm_medium,
    if(utm_campaign IN (SELECT value FROM lists WHERE column_name = 'utm_campaign'), utm_campaign, 'other')
        AS utm_campaign,
    if(utm_adcontent IN (SELECT value FROM lists WHERE column_name = 'utm_adcontent'), utm_adcontent, 'other')
        AS utm_adcontent
),
    if(device_brand IN (SELECT value FROM lists WHERE column_name = 'device_brand'), device_brand, '(not set)')
        AS device_brand_new,
    if(geo_country IN (SELECT value FROM lists WHERE column_name = 'geo_country'), geo_country, 'other')
        AS geo_country_new,
    if(geo_city IN (SELECT value FROM lists WHERE column_name = 'geo_city'), geo_city, 'other')
        AS geo_city_new
FROM $described_sessions
