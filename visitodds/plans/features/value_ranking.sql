-- The values of the seven listed columns of `sessions` by frequency, and whether each is kept.
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM $described_sessions
    UNPIVOT (value FOR column_name IN (
        utm_source, utm_medium, utm_campaign, utm_adcontent, device_brand, geo_country, geo_city
    ))
    GROUP BY ALL
), ranked AS (
    SELECT *,
        row_number() OVER by_count AS position,
        sum(n) OVER by_count AS running_n,
        sum(n) OVER (PARTITION BY column_name) AS total_n
    FROM counts
    WINDOW by_count AS (PARTITION BY column_name ORDER BY n DESC, value)
)
SELECT *,
    CASE column_name WHEN 'geo_city' THEN 10 * running_n <= 9 * total_n
        WHEN 'geo_country' THEN position <= 10 ELSE position <= 15 END AS kept
FROM ranked
