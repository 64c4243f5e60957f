WITH sessions AS (FROM train_sessions), hits AS (FROM train_hits)
SELECT date_trunc('month', visit_date)::DATE AS visit_month, utm_source, utm_medium, utm_campaign,
    count(*) AS sessions,
    count(DISTINCT client_id) AS visitors,
    count(*) FILTER (is_car_page = 1) AS car_sessions,
    count(*) FILTER (target = 1) AS conversions,
    avg(target) AS conversion_rate
FROM $described_sessions JOIN $hit_rollup USING (session_id)
GROUP BY ALL
