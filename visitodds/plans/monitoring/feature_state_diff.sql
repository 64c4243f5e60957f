WITH sessions AS (FROM new_sessions),
limits AS $state_in_use,
ranking AS $value_ranking,
saved AS (SELECT DISTINCT column_name, value, true AS is_saved FROM $saved_lists WHERE value IS NOT NULL),
fresh AS (SELECT column_name, value, position::INT AS fresh_position FROM ranking WHERE kept)
SELECT column_name, value,
    CASE WHEN is_saved IS NULL THEN 'added' WHEN fresh_position IS NULL THEN 'dropped' ELSE 'kept' END AS status,
    coalesce(n, 0) AS n,
    fresh_position
FROM (FROM saved FULL JOIN fresh USING (column_name, value)) LEFT JOIN ranking USING (column_name, value)
