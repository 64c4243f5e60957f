WITH hits AS (FROM new_hits UNION ALL BY NAME FROM $load_hits_csv)
FROM $hit_rollup
