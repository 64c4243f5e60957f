-- The members of the seven lists in the one row of `limits`, a row of saved_state.
SELECT column_name, unnest(members) AS value
FROM (
    SELECT unnest(top_15_ad_features),
        device_brand_top AS device_brand, top_country AS geo_country, major_cities AS geo_city
    FROM limits
)
UNPIVOT (members FOR column_name IN (
    utm_source, utm_medium, utm_campaign, utm_adcontent, device_brand, geo_country, geo_city
))
