WITH hits AS (FROM train_hits)
SELECT session_id, target FROM $hit_rollup
