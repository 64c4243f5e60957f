WITH sessions AS (FROM train_sessions)
SELECT column_name, value, n, n / total_n AS share, position, running_n / total_n AS running_share
FROM $value_ranking
