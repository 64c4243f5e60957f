WITH observed AS (
    SELECT feature, value FROM $labelled_sessions UNPIVOT INCLUDE NULLS (value FOR feature IN (visit_number, hit_range))
), sorted AS (
    SELECT feature, list(value::DOUBLE ORDER BY value) AS ascending, 99 * (count(*) - 1) AS hundredths
    FROM observed
    WHERE value IS NOT NULL
    GROUP BY feature
), limits AS (
    SELECT feature,
        ascending[hundredths // 100 + 1] AS below,
        coalesce(ascending[hundredths // 100 + 2], below) AS above,
        below + (above - below) * (hundredths % 100) / 100 AS threshold,
        try_cast(trunc(threshold) + 1 AS BIGINT) AS cap
    FROM (VALUES ('visit_number'), ('hit_range')) AS limited(feature) LEFT JOIN sorted USING (feature)
)
SELECT limits.feature, count(value) AS n, threshold,
    count(observed.feature) FILTER (value IS NULL OR value >= threshold) AS dropped_rows,
    cap,
    count(*) FILTER (value > cap) AS capped_rows
FROM limits LEFT JOIN observed ON limits.feature = observed.feature
GROUP BY ALL
