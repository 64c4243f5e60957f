(WITH sessions AS (FROM train_sessions), hits AS (FROM train_hits) SELECT 'train' AS dataset, * FROM $reconciled_rows)
UNION ALL
(WITH sessions AS (FROM new_sessions), hits AS (FROM new_hits) SELECT 'new' AS dataset, * FROM $reconciled_rows)
