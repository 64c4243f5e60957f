-- The features of the new sessions under the state learned from the history.
WITH state AS $learn_feature_state,
lists AS (SELECT entry AS column_name, value FROM state),
limits AS (
    SELECT max(threshold) FILTER (entry = 'visit_number') AS visit_number_threshold,
        max(threshold) FILTER (entry = 'hit_range') AS hit_range_threshold
    FROM state
),
sessions AS (SELECT * EXCLUDE (utm_keyword, device_model) FROM new_sessions),
hits AS (FROM new_hits)
FROM $frozen_features
