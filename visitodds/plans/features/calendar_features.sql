WITH sessions AS (FROM train_sessions)
SELECT session_id, visit_date, visit_hour, visit_date_month, visit_date_dayofweek, visit_date_day
FROM $described_sessions
