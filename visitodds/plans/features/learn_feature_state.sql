WITH sessions AS (FROM train_sessions)
SELECT column_name AS entry, position::INT AS position, value, NULL::DOUBLE AS threshold FROM $value_ranking WHERE kept
UNION ALL
SELECT feature, 1, NULL, threshold FROM $outlier_limits
