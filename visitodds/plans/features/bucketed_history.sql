-- The history's sessions, bucketed by the lists learned from them.
WITH sessions AS (FROM train_sessions), lists AS (FROM $value_ranking WHERE kept)
FROM $bucketed_sessions
