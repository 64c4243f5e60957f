WITH hits AS (FROM train_hits)
SELECT h.brand, h.model,
    count(*) AS car_hits,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (target = 1) AS conversions,
    conversions / sessions AS conversion_rate,
    count(DISTINCT session_id) FILTER (h.brand = r.brand AND h.model = r.model) AS last_sessions,
    count(DISTINCT session_id) FILTER (h.brand = r.brand AND h.model = r.model AND target = 1) AS last_conversions
FROM $described_hits h JOIN $hit_rollup r USING (session_id)
WHERE h.brand IS NOT NULL
GROUP BY h.brand, h.model
