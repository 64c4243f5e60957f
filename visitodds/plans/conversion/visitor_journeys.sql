WITH sessions AS (FROM train_sessions WHERE client_id IS NOT NULL AND session_id IS NOT NULL),
visits AS (
    SELECT *, EXISTS (
        FROM train_hits WHERE train_hits.session_id = described.session_id AND event_action IN $goal_actions
    ) AS converted
    FROM $described_sessions AS described
    QUALIFY row_number() OVER (
        PARTITION BY client_id, session_id ORDER BY visit_date NULLS LAST, visit_number NULLS LAST, utm_source
    ) = 1
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY client_id ORDER BY visit_date NULLS LAST, visit_number NULLS LAST, session_id
    ) AS position
    FROM visits
)
SELECT client_id,
    count(*) AS visits,
    count(*) FILTER (converted) AS conversions,
    first(visit_date ORDER BY position) AS first_date,
    first(utm_source ORDER BY position) AS first_source,
    first(utm_source ORDER BY position) FILTER (converted) AS converting_source,
    min(position) FILTER (converted) AS visits_to_convert,
    (first(visit_date ORDER BY position) FILTER (converted) - first_date)::INT AS days_to_convert
FROM numbered
GROUP BY client_id
