(WITH profiled AS (FROM train_sessions) SELECT 'train_sessions' AS table_name, * FROM $column_figures)
UNION ALL
(WITH profiled AS (FROM train_hits) SELECT 'train_hits' AS table_name, * FROM $column_figures)
